"""Conversion of ARC web archives to WARC, and reading of WARC archives.

ARC files name their version in the first record; each record then has a header
line with as many fields as the version asks for, and as many bytes as the line
declares. WARC records need more than that, so identifiers, timestamps, types
and digests are derived from what the ARC record holds. Of records with equal
payloads only one keeps the payload; the others refer to it.
"""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from io import BytesIO
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.llm.scratch import Scratch

# Fields behind the URL in a record's header line, by ARC version.
ARC_FIELDS = {
    b"1": ("ip", "date", "content_type", "length"),
    b"2": ("ip", "date", "content_type", "status", "checksum", "location", "offset", "file", "length"),
}
NUMBER_HEADER = "X-Record-Number"
RECORDS_PER_FILE = 10_000
BATCH_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_ARC_COLUMNS = (
    "record_id string, number long, url string, ip string, captured_at string, kind string, "
    "content_type string, head_bytes int, payload_bytes long, payload_digest string, block binary"
)
_WARC_COLUMNS = (
    "record_id string, record_type string, number long, url string, captured_at string, "
    "refers_to_id string, payload_bytes long, payload_digest string"
)


def _open(content: pa.Scalar):
    """A stream over a file's content, unpacked if it is compressed."""
    data = content.as_buffer()
    stream = BytesIO(memoryview(data) if data is not None else b"")
    return gzip.GzipFile(fileobj=stream) if stream.getbuffer()[:2] == b"\x1f\x8b" else stream


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _split_http(block: bytes) -> int:
    """Length of the HTTP head of a captured response; 0 if it is something else."""
    if not block.startswith(b"HTTP/"):
        return 0
    end = block.find(b"\r\n\r\n")
    return len(block) if end < 0 else end + 4


def _head_value(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name.lower().encode():
            return value.strip().decode(errors="replace")
    return None


def _number(head: bytes, name: str) -> int | None:
    value = _head_value(head, name) or ""
    return int(value) if value.lstrip("-").isascii() and value.lstrip("-").isdigit() else None


def _timestamp(date: str) -> str | None:
    """WARC time of an ARC date, which has 14 digits or, in old files, fewer."""
    if not (date.isascii() and date.isdigit() and 8 <= len(date) <= 14):
        return None
    d = date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def arc_records(stream, name: str, number_header: str = NUMBER_HEADER) -> Iterator[tuple]:
    """The records of one ARC file, apart from the one that describes the file.

    Raises ``ValueError`` where a header line or a declared length does not fit,
    since what follows could not be told apart any more.
    """
    version, place = b"1", 0
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        fields = ARC_FIELDS[b"1" if line.startswith(b"filedesc:") else version]
        url, *values = line.rstrip(b"\r\n").rsplit(b" ", len(fields))
        if len(values) < len(fields) or not values[-1].isdigit():
            if not line.startswith(b"filedesc:"):
                raise ValueError(f"{name}: not an ARC header line: {line[:200]!r}")
            # The record that describes a version 2 file has the longer line too.
            fields = ARC_FIELDS[b"2"]
            url, *values = line.rstrip(b"\r\n").rsplit(b" ", len(fields))
        size = int(values[-1])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"{name}: a record ends before its declared length")
        if line.startswith(b"filedesc:"):
            version = block.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"{name}: unknown ARC version {version[:20]!r}")
            continue
        own = dict(zip(fields, (v.decode(errors="replace") for v in values)))
        url = url.decode(errors="replace")
        head = _split_http(block)
        payload = block[head:]
        place += 1
        yield (
            f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{name}#{place} {own['date']} {url}')}>",
            _number(block[:head], number_header),
            url,
            own["ip"],
            _timestamp(own["date"]),
            "response" if head else "resource",
            own["content_type"],
            head,
            len(payload),
            _digest(payload),
            block,
        )


def _batches(records: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of limited size; the last column of a record counts towards it."""
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += 200 + (len(record[-1]) if isinstance(record[-1], bytes) else 0)
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _schema(columns: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def read_arc(spark: SparkSession, *folders: str, number_header: str = NUMBER_HEADER) -> DataFrame:
    """The records of all ARC files in some folders, with what WARC needs to know of them."""
    schema = _schema(_ARC_COLUMNS)

    def run(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                name = path.rsplit("/", 1)[-1]
                yield from _batches(arc_records(_open(content), name, number_header), schema)

    files = spark.read.format("binaryFile").load(list(folders)).select("path", "content")
    return files.mapInArrow(run, _ARC_COLUMNS)


def convert_to_warc(records: DataFrame, folder: str, revisit_bytes: int = 0) -> None:
    """Write ARC records, as ``read_arc`` gives them, as WARC files into a new folder.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest number keeps its payload; the others become revisit records
    that name it. Files are compressed and hold a bounded number of records.
    """
    scratch = Scratch(records.sparkSession, "archives")
    kept = (
        records.where(F.col("payload_bytes") >= revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max(F.struct("number", "record_id")).alias("kept"))
        .select("payload_digest", F.col("kept.record_id").alias("kept_id"))
    )
    rows = records.join(scratch.keep(kept), "payload_digest", "left")
    revisits = F.col("kept_id").isNotNull() & (F.col("kept_id") != F.col("record_id"))
    block = F.when(revisits, F.substring("block", F.lit(1), F.col("head_bytes"))).otherwise(F.col("block"))

    def line(name: str, value) -> F.Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    http = F.col("kind") == "response"
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisits, "revisit").otherwise(F.col("kind"))),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.coalesce("captured_at", F.lit("1970-01-01T00:00:00Z"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Profile", F.when(revisits, _REVISIT_PROFILE)),
        line("WARC-Refers-To", F.when(revisits, F.col("kept_id"))),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The writer puts the line separator behind each row: the two line ends that close a WARC record.
    rows.select(F.concat(F.encode(head, "UTF-8"), block).cast("string").alias("value")).write.option(
        "lineSep", "\r\n\r\n"
    ).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(folder)


def warc_records(stream, name: str, number_header: str = NUMBER_HEADER) -> Iterator[tuple]:
    """The records of one WARC file, their digests worked out from the payloads."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: not the start of a WARC record: {line[:200]!r}")
        head = {}
        while (line := stream.readline()).strip():
            key, _, value = line.partition(b":")
            head[key.strip().lower().decode()] = value.strip().decode(errors="replace")
        size = int(head["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"{name}: a record ends before its declared length")
        http = _split_http(block)
        own = head["warc-type"] != "revisit"
        yield (
            head["warc-record-id"],
            head["warc-type"],
            _number(block[:http], number_header),
            head.get("warc-target-uri"),
            head.get("warc-date"),
            head.get("warc-refers-to"),
            size - http if own else None,
            _digest(block[http:]) if own else head.get("warc-payload-digest", "").removeprefix("sha1:"),
        )


def read_warc(spark: SparkSession, folder: str, number_header: str = NUMBER_HEADER) -> DataFrame:
    """What the WARC files in a folder hold, without the payloads.

    Returns ``record_id``, ``record_type``, ``number`` (from the header of that
    name, null without it), ``url``, ``captured_at``, ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in base 32, both of the full payload) and
    ``refers_to``: for revisits the number of the record that has the payload.
    """
    schema = _schema(_WARC_COLUMNS)

    def run(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from _batches(warc_records(_open(content), path, number_header), schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    records = Scratch(spark, "archives").keep(files.mapInArrow(run, _WARC_COLUMNS))
    full = records.where("record_type != 'revisit'").select(
        F.col("record_id").alias("refers_to_id"),
        F.col("number").alias("refers_to"),
        F.col("payload_bytes").alias("full_bytes"),
    )
    return records.join(full, "refers_to_id", "left").select(
        "record_id",
        "record_type",
        "number",
        "url",
        "captured_at",
        F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"),
        "payload_digest",
        "refers_to",
    )
