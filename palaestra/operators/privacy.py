"""Erasure of personal data that soft deletion keeps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.functions import date_literal, key_text
from palaestra.functions.payload import as_integer, is_object, parse
from palaestra.plans.outputs import publish
from palaestra.sources.tables import club_tables

PERSONAL = ("last_name", "first_name", "middle_name", "birth_date", "phone", "email", "passport_data")
ERASE_BEFORE = "2025-04-01"
_FIELDS = "map<string, variant>"


def _left(before: str | _dt.date) -> Column:
    return F.coalesce(F.to_date("deleted_at") < date_literal(before), F.lit(False))


def _without_personal(fields: Column) -> Column:
    return F.map_filter(fields, lambda name, _: ~F.lower(F.trim(name)).isin(*PERSONAL))


def without_personal_data(payload: str) -> Column:
    """A JSON object without personal fields, also in the objects it holds; ``{}`` for any other text."""

    def inner(_, value: Column) -> Column:
        fields = F.try_variant_get(value, "$", _FIELDS)
        return F.when(fields.isNull(), value).otherwise(F.parse_json(F.to_json(_without_personal(fields))))

    fields = F.try_variant_get(F.try_parse_json(payload), "$", _FIELDS)
    cleaned = F.to_json(F.transform_values(_without_personal(fields), inner))
    return F.when(is_object(payload), F.coalesce(cleaned, F.lit("{}"))).otherwise(F.lit("{}"))


def requests_to_clean(
    members: DataFrame, service_requests: DataFrame, before: str | _dt.date = ERASE_BEFORE
) -> DataFrame:
    """The ``seq`` of every request that holds data of a member who left before a day.

    These are updates of such a member, registrations with the phone or passport
    of one, and requests whose payload is no JSON object: nobody can tell whose
    data those hold.
    """
    gone = members.where(_left(before))
    body = parse("payload", ["member_id", "phone", "passport_data"])
    calls = service_requests.select(
        "seq", F.lower(F.trim("method")).alias("method"), is_object().alias("readable"), body.alias("body")
    )
    readable = calls.where("readable")
    # One key for each way in which a request can name a member; each request meets a member's key once.
    named = F.when(
        F.col("method") == "update_member",
        F.array(F.struct(F.lit("id").alias("kind"), as_integer(F.col("body.member_id"))[0].cast("string").alias("value"))),
    ).when(
        F.col("method") == "register_member",
        F.array(
            F.struct(F.lit("phone").alias("kind"), key_text(F.col("body.phone")).alias("value")),
            F.struct(F.lit("passport").alias("kind"), key_text(F.col("body.passport_data")).alias("value")),
        ),
    )
    held = F.array(
        F.struct(F.lit("id").alias("kind"), F.col("member_id").cast("string").alias("value")),
        F.struct(F.lit("phone").alias("kind"), key_text("phone").alias("value")),
        F.struct(F.lit("passport").alias("kind"), key_text("passport_data").alias("value")),
    )
    matched = readable.select("seq", F.inline(named)).join(gone.select(F.inline(held)), ["kind", "value"], "left_semi")
    return calls.where("not readable").select("seq").union(matched.select("seq")).distinct()


def erased_members(members: DataFrame, before: str | _dt.date = ERASE_BEFORE) -> DataFrame:
    """The members table without the personal data of those who left before a day.

    Columns that are never null get placeholders; phone and passport stay unique
    to the member.
    """
    own = F.concat(F.lit("x"), F.col("member_id").cast("string"))
    blank = {
        "last_name": F.lit("erased"),
        "first_name": F.lit("erased"),
        "middle_name": F.lit(None),
        "birth_date": date_literal("1900-01-01"),
        "phone": own,
        "email": F.lit(None),
        "passport_data": own,
    }
    return members.select(
        *[F.when(_left(before), blank[c]).otherwise(F.col(c)).alias(c) if c in blank else F.col(c) for c in members.columns]
    )


def erased_requests(service_requests: DataFrame, to_clean: DataFrame) -> DataFrame:
    """The requests, those in ``to_clean`` without personal data in their payload."""
    marked = service_requests.join(to_clean.select("seq", F.lit(True).alias("_clean")), "seq", "left")
    payload = F.when(F.col("_clean"), without_personal_data("payload")).otherwise(F.col("payload"))
    return marked.withColumn("payload", payload).select(service_requests.columns)


def run_erase_member_data(spark: SparkSession, base: str) -> DataFrame:
    """Write cleaned members and requests; return which rows of them were cleaned."""
    t = club_tables(spark, base)
    to_clean = requests_to_clean(t.members, t.service_requests).checkpoint(eager=True)
    gone = t.members.where(_left(ERASE_BEFORE)).select(F.lit("members").alias("table_name"), F.col("member_id").alias("record_id"))
    cleaned = gone.distinct().union(to_clean.select(F.lit("service_requests"), "seq"))
    tables = {"members": erased_members(t.members), "service_requests": erased_requests(t.service_requests, to_clean)}
    return publish(base, "erase_member_data", cleaned, None, tables)
