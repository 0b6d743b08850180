"""Writing the results of the bulk jobs.

A job returns DataFrames; this module writes them. New rows are appended to
their table as new files (Parquet files are never rewritten in place),
updated tables are written whole to a new location, audit rows get log ids
above the current maximum of the audit log and are appended to it, and the
outcomes are written next to them. Each write is a plain Spark write of a
lazily planned DataFrame, so it runs in parallel and a failed task is simply
retried.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaestra.plans.keys import assign_keys, current_max
from palaestra.plans.load import write_table
from palaestra.schemas import SCHEMAS, SYSTEM_LOG
from palaestra.session import checkpoint_dir
from palaestra.sources.tables import table_path


def append_rows_to(df: DataFrame, base: str, table: str) -> None:
    """Append ``df`` (declared columns of ``table``) to the table under ``base``."""
    schema = SCHEMAS[table]
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode(
        "append"
    ).parquet(table_path(base, table))


def append_audit(audit: DataFrame, base: str) -> DataFrame:
    """Give audit rows log ids in call order and append them.

    Returns the rows as written.
    """
    keyed = _with_log_ids(audit, base)
    keyed.write.mode("append").parquet(table_path(base, "system_log"))
    return keyed


def _with_log_ids(audit: DataFrame, base: str) -> DataFrame:
    """Audit rows in the log's columns, with ids above those of the log under ``base``."""
    spark = audit.sparkSession
    path = table_path(base, "system_log")
    if _exists(spark, path):
        log = spark.read.schema(SYSTEM_LOG).parquet(path)
    else:
        log = spark.createDataFrame([], SYSTEM_LOG)
    return assign_keys(
        audit, ["seq", "ordinal"], "log_id", current_max(log, "log_id")
    ).select(*[F.col(f.name).cast(f.dataType) for f in SYSTEM_LOG.fields])


def publish(
    base: str,
    job: str,
    returned: DataFrame,
    new_rows: dict[str, DataFrame] | None = None,
    tables: dict[str, DataFrame] | None = None,
    audit: DataFrame | None = None,
    out: str | None = None,
    by_day: tuple[str, ...] = (),
) -> DataFrame:
    """Write what a job over the tables in ``base`` leads to, into a folder of its own.

    ``base`` itself is never changed. The folder ``out`` is by default a new one,
    ``runs/<job>-<id>`` under the shared checkpoint folder, and holds

    * ``new/<table>.parquet``: rows to add to a table, with their new keys; audit
      rows are in ``new/system_log.parquet``, their ids above those stored;
    * ``tables/<table>.parquet``: whole tables with changed rows;
    New rows of the tables in ``by_day`` are split into folders by day. The last file is

    * ``result.parquet``: what the job returns, which is read back and returned.
      A folder without it is of a job that stopped half way.
    """
    spark = returned.sparkSession
    out = out or f"{checkpoint_dir(spark).rstrip('/')}/runs/{job}-{uuid4().hex}"
    for table, rows in (new_rows or {}).items():
        if table in by_day:
            write_table(rows, table, f"{out}/new")
        else:
            rows.write.parquet(f"{out}/new/{table}.parquet")
    for table, rows in (tables or {}).items():
        rows.write.parquet(f"{out}/tables/{table}.parquet")
    if audit is not None:
        _with_log_ids(audit, base).write.parquet(f"{out}/new/system_log.parquet")
    returned.write.parquet(f"{out}/result.parquet")
    return spark.read.schema(returned.schema).parquet(f"{out}/result.parquet")


def write_result(result, base: str, outcomes_path: str, new_base: str | None = None) -> None:
    """Write a bulk job's results.

    New rows are appended to the tables under ``base``, audit rows to its
    audit log, and the outcomes go to ``outcomes_path``. Whole updated
    tables are written under ``new_base``, since a table cannot be
    overwritten while it is being read.
    """
    if result.tables and new_base is None:
        raise ValueError("this job updates whole tables; give new_base for them")
    for table, rows in result.rows.items():
        append_rows_to(rows, base, table)
    for table, df in result.tables.items():
        write_table_copy(df, table_path(new_base, table))
    if result.audit is not None:
        append_audit(result.audit, base)
    result.outcomes.write.mode("errorifexists").parquet(outcomes_path)


def write_table_copy(df: DataFrame, path: str) -> None:
    """Write an updated table whole to a new location (never over its own source)."""
    df.write.mode("errorifexists").parquet(path)


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
