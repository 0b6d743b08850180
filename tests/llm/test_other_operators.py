"""Licences, toxicity, archives, URL lists and nearest vectors on made-up rows."""

from datetime import date, datetime
from io import BytesIO

import numpy as np
import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from palaestra.llm.archives import arc_records, convert_to_warc, read_arc, read_warc
from palaestra.llm.licenses import find_licenses
from palaestra.llm.nearest import nearest_vectors
from palaestra.llm.scratch import Scratch
from palaestra.llm.toxicity import held_out, score_toxicity, train_toxicity, without_toxic
from palaestra.llm.url_lists import check_captures, validity_intervals


def test_licences_are_found_wherever_they_stand(spark):
    texts = [
        "Released under the MIT License. Again: mit-license!",
        "x Licensed under CC BY-NC 4.0.",
        "GNU General Public",
        "License",
        None,
        "",
        "the Apache\nLicense",
    ]
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").selectExpr("*", "1 as labels")
    got = sorted(tuple(r)[:7] for r in find_licenses(rows).collect())
    mit = (0, 8, 2, 3, 6, "mit", "mit")
    assert got == [
        mit,
        mit,
        (1, 8, 1, 3, 3, "cc-by", "cc-by,cc-by-nc"),
        (2, 3, 0, None, None, "", ""),
        (3, 1, 0, None, None, "", ""),
        (4, 0, 0, None, None, "", ""),
        (5, 0, 0, None, None, "", ""),
        (6, 3, 1, 1, 1, "apache", "apache"),
    ]
    assert find_licenses(rows.limit(0)).count() == 0


def test_toxicity_of_rows_that_were_held_out(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = train_toxicity(documents, labels.where(~held_out()))
    rows = score_toxicity(documents, model).join(labels, "doc_id").where(held_out()).toPandas()
    right = ((rows.predicted == 1) & (rows.toxic == 1)).sum()
    assert right / rows.predicted.sum() > 0.85
    assert right / rows.toxic.sum() > 0.8
    odd = spark.createDataFrame([(1, None, None), (None, "", "xx"), (1, None, None)], "doc_id long, text string, lang string")
    assert {r.predicted for r in score_toxicity(odd, model).collect()} == {0}
    assert without_toxic(odd.selectExpr("*", "1 as score"), model).count() == 3
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_every_labelled_text_trains_the_model(spark):
    # Made-up texts. Only the last 300 toxic ones, in the order of their hashes, hold the word "zorble".
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id").desc()))
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic")).withColumn("last", rank)
    word = F.when(F.col("toxic") == 0, "calm").when(F.col("last") <= 300, "zorble").otherwise("nasty")
    rows = rows.select("doc_id", "toxic", F.concat(F.lit("some words "), word).alias("text"), F.lit("en").alias("lang"))
    model = train_toxicity(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "some words calm", "en"), (2, "some words zorble", "en"), (3, "some words nasty", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.predicted for r in score_toxicity(new, model).collect()} == {1: 0, 2: 1, 3: 1}
    assert [r.doc_id for r in without_toxic(new, model).collect()] == [1]


def test_without_labels_there_is_a_model_all_the_same(spark):
    rows = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    model = train_toxicity(rows, spark.createDataFrame([(1, None), (2, 1)], "doc_id long, toxic int"))
    assert 0 <= score_toxicity(rows, model).first().score <= 1


# Made-up ARC files of both versions; the payloads hold what could pass for record ends and headers.
def _arc(version, pages):
    rest = b"200 - - 0 f.arc " if version == 2 else b""
    about = b"%d 0 x\nURL IP-address ...\n" % version
    out = b"filedesc://f.arc 0.0.0.0 20010203040506 text/plain %s%d\n%s\n" % (rest, len(about), about)
    for number, payload in pages:
        block = b"HTTP/1.1 200 OK\r\nX-Record-Number: %d\r\n\r\n%s" % (number, payload)
        out += b"http://a.example/ %d 192.0.2.1 20010203040506 text/html %s%d\n%s\n" % (number, rest, len(block), block)
    return out


def test_archives_round_trip(spark):
    pages = {1: b"one\r\n\r\nWARC/1.0\r\n", 2: b"", 3: b"two \xff\n", 4: b"one\r\n\r\nWARC/1.0\r\n", 5: b"", 6: b"one\r\n\r\nWARC/1.0\r\n"}
    folder = Scratch(spark, "test").folder
    files = [(_arc(v, [(n, p) for n, p in pages.items() if n % 2 == v % 2]).hex(), v) for v in (1, 2)]
    write = spark.createDataFrame(files, "content string, version int").selectExpr("cast(unhex(content) as string)", "version")
    write.write.partitionBy("version").option("lineSep", "\n").text(f"{folder}/arc")
    records = read_arc(spark, f"{folder}/arc/version=1", f"{folder}/arc/version=2")
    convert_to_warc(records, f"{folder}/warc", revisit_bytes=1)
    got = {r.number: (r.record_type, r.payload_bytes, r.refers_to) for r in read_warc(spark, f"{folder}/warc").collect()}
    size = len(pages[1])
    assert got == {
        1: ("revisit", size, 6),
        2: ("response", 0, None),
        3: ("response", 6, None),
        4: ("revisit", size, 6),
        5: ("response", 0, None),
        6: ("response", size, None),
    }


def test_damaged_archives_are_refused():
    whole = _arc(1, [(1, b"text")])
    with pytest.raises(ValueError, match="declared length"):
        list(arc_records(BytesIO(whole[:-3]), "f"))
    with pytest.raises(ValueError, match="header line"):
        list(arc_records(BytesIO(whole + b"no header\n"), "f"))


def test_captures_meet_the_entries_of_their_day(spark):
    changes = spark.createDataFrame(
        [
            ("spam", "bad.example", date(2024, 1, 10), True),
            ("spam", "bad.example", date(2024, 3, 5), False),
            ("spam", "bad.example", date(2024, 4, 1), True),
            ("adult", "Sub.bad.example.", date(2024, 2, 1), True),
            ("adult", None, date(2024, 2, 1), True),
        ],
        "list_name string, domain string, changed_on date, listed boolean",
    )
    assert validity_intervals(changes).count() == 3
    asked = [
        (1, "http://bad.example/x", datetime(2024, 1, 9, 23)),
        (2, "http://bad.example/x", datetime(2024, 1, 10)),
        (3, "https://SUB.bad.example:8080/", datetime(2024, 3, 4, 12)),
        (4, "https://sub.bad.example/", datetime(2024, 3, 5)),
        (5, "http://notbad.example/", datetime(2024, 5, 1)),
        (6, None, datetime(2024, 5, 1)),
        (7, "http://bad.example/", None),
        (8, "http://bad.example/", datetime(2025, 5, 1)),
        (8, "http://bad.example/", datetime(2025, 5, 1)),
    ]
    rows = spark.createDataFrame(asked, "page_id long, url string, fetched_at timestamp").selectExpr("*", "'x' as host", "1 as domain")
    got = {r.page_id: r.lists for r in check_captures(rows, changes).collect()}
    assert got == {1: "", 2: "spam", 3: "adult,spam", 4: "adult", 5: "", 6: "", 7: "", 8: "spam"}
    assert {r.allowed for r in check_captures(rows, changes.limit(0)).collect()} == {True}


def test_hosts_are_read_from_urls_that_are_not_well_formed(spark):
    changes = spark.createDataFrame(
        [("spam", "bad.example", date(2024, 1, 10), True)], "list_name string, domain string, changed_on date, listed boolean"
    )
    hosts = {
        "http://bad.example/a|b": "bad.example",
        "http://bad.example/?q={x}[0]": "bad.example",
        "https://bad.example/two words": "bad.example",
        "http://my_shop.bad.example/": "my_shop.bad.example",
        "BAD.example/path": "bad.example",
        "bad.example:8080/path": "bad.example",
        "//bad.example?q": "bad.example",
        "http://good.example@bad.example:80/": "bad.example",
        "http://good.example/?u=http://bad.example/": "good.example",
        "http://good.example/@bad.example": "good.example",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "mailto:someone@bad.example": None,
        "/bad.example": None,
        "": None,
    }
    rows = [(i, url, datetime(2024, 5, 1)) for i, url in enumerate(hosts)]
    got = check_captures(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp"), changes).collect()
    assert {r.url: r.host for r in got} == hosts
    assert {r.url: r.allowed for r in got} == {u: not (h or "").endswith("bad.example") for u, h in hosts.items()}


@pytest.mark.parametrize("scale", [1.0, 3e4])
def test_nearest_equal_brute_force(spark, scale):
    noise = np.random.default_rng(3)
    vectors = np.round(noise.normal(size=(900, 6)) * 3) / 3 * scale
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 6), (1100, [float("nan")] * 6), (1101, [float("inf")] * 6), (None, [1.0] * 6), (1200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as score", "2 as size")
    got = [tuple(r) for r in nearest_vectors(table, shard_rows=200, query_block=4).orderBy("query_id", "rank").collect()]
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = []
    for query in range(0, 900, 100):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(900), -scores)).tolist() if i != query][:10]
        want += [(query, rank, i, int(scores[i])) for rank, i in enumerate(order, 1)]
    assert got == want
    assert nearest_vectors(table.limit(0)).count() == 0
