"""Web archives: writing captures as WARC files and assembling captures from any WARC files.

A capture is a request, a response (or a revisit that refers to an earlier one)
and a metadata record, which name one another through WARC-Concurrent-To.
Reading joins them again into one row per capture.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.context import checkpoint, fresh_folder

LEAST_REVISIT_BYTES = 0
ROWS_PER_FILE = 2_000
CAPTURED_AT = "1970-01-01T00:00:00Z"
#: What a revisit record says of its relation to the response: the payloads have one digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("record_id string, concurrent_to string, type string, uri string, refers_to string, payload_digest string, "
                 "payload_bytes long, content binary")

_END = "\r\n\r\n"
_HEADER = re.compile(rb"(?im)^([\w-]+):[ \t]*(.*?)[ \t]*\r?$")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, number: Column, block: Column, *headers: Column) -> Column:
    """The text of a record, without the blank lines that end it."""
    parts = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:capture:{kind}:"), number, F.lit(f">\r\nWARC-Date: {CAPTURED_AT}\r\n")]
    return F.concat(*parts, *headers, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(_END), block)


def write_captures(pages: DataFrame, folder: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write a request, a response or revisit, and a metadata record for each page (page_id, url, html).

    Of equal payloads of at least ``least_revisit_bytes``, that with the
    smallest page_id is the response and the others revisit it. A null html is
    an empty payload, a null url an empty target. Pages without an id are left
    out, as nothing could refer to them. The files are gzipped text that Spark
    writes, so any file system that Spark knows will do.
    """
    pages = pages.filter("page_id IS NOT NULL").select(
        F.col("page_id").cast("string").alias("number"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"), F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8")).alias("digest"),
        F.col("page_id").cast("long").alias("page_id"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    pages = pages.join(first, "digest", "left")
    revisits = (F.col("first") != F.col("page_id")) & (F.octet_length("html") >= least_revisit_bytes)

    number = F.col("number")
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    link = lambda kind, of: F.concat(F.lit(f"<urn:capture:{kind}:"), of.cast("string"), F.lit(">"))
    uri = header("WARC-Target-URI", F.col("url"))
    digest = header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32("digest")))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.octet_length("html").cast("string"), F.lit(_END))
    response = _record("response", number, F.concat(answer, F.col("html")), uri, digest)
    revisit = _record("revisit", number, answer, uri, digest, header("WARC-Refers-To", link("response", F.col("first"))),
                      F.lit(f"WARC-Profile: {SAME_PAYLOAD}\r\n"))
    kept = F.when(revisits, "revisit").otherwise("response")
    concurrent = header("WARC-Concurrent-To", F.concat(F.lit("<urn:capture:"), kept, F.lit(":"), number, F.lit(">")))
    request = _record("request", number, F.lit("GET / HTTP/1.1" + _END), uri, concurrent)
    metadata = _record("metadata", number, F.concat(F.lit("page: "), number), uri, concurrent)
    records = pages.select(F.concat_ws(_END, request, F.when(revisits, revisit).otherwise(response), metadata).alias("value"))
    records.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", ROWS_PER_FILE).text(folder)


def _base32(hex_digest: str) -> Column:
    """Base32 of a hexadecimal column of twenty bytes, five bits a letter."""
    halves = [F.lpad(F.conv(F.substring(hex_digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*halves), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an uncompressed archive."""
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        end = archive.find(b"\r\n\r\n", at)
        if end < 0:
            return
        headers = {m[1].decode().lower(): m[2].decode("utf-8", "replace") for m in _HEADER.finditer(archive, at, end)}
        at = end + 4 + int(headers.get("content-length", 0))
        yield headers, archive[end + 4:at]


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request, response, revisit and metadata record of the archives in a folder.

    ``payload_digest`` is computed from the response's payload; a revisit has
    that of its header, and the size that its HTTP headers give. An archive is
    read by one task, so archives should stay below some hundred megabytes.
    """
    import gzip

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 6 + [pa.int64(), pa.binary()]
        names = ["record_id", "concurrent_to", "type", "uri", "refers_to", "payload_digest", "payload_bytes", "content"]
        for batch in batches:
            for archive in batch.column(0):
                data, rows = archive.as_py(), []
                for headers, block in parse(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    kind, digest, size, content = headers.get("warc-type"), None, None, block
                    if kind in ("response", "revisit"):
                        http, _, content = block.partition(b"\r\n\r\n")
                        digest, size = base32_sha1(content), len(content)
                    if kind == "revisit":
                        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                        size = int(next((m[2] for m in _HEADER.finditer(http) if m[1].lower() == b"content-length"), 0))
                    if kind in ("request", "response", "revisit", "metadata"):
                        rows.append((headers.get("warc-record-id"), headers.get("warc-concurrent-to"), kind, headers.get("warc-target-uri"),
                                     headers.get("warc-refers-to"), digest, size, content))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``response`` (or revisit), ``request`` and ``metadata``, nested.

    Requests and metadata belong to the response they are concurrent to, also
    where the response is the one that names them. A response without the
    others is a capture with nulls; other records without a response are not.
    """
    part = F.struct("record_id", "uri", "content")
    answers = records.filter("type IN ('response', 'revisit')")
    others = records.filter("type IN ('request', 'metadata')")
    named = answers.filter("concurrent_to IS NOT NULL").select(F.col("concurrent_to").alias("record_id"), F.col("record_id").alias("capture"))
    back = others.join(named, "record_id")
    joined = others.withColumn("capture", F.col("concurrent_to")).unionByName(back.select(*others.columns, "capture"))
    pick = lambda kind: F.min(F.when(F.col("type") == kind, part)).alias(kind)
    sides = joined.filter("capture IS NOT NULL").groupBy("capture").agg(pick("request"), pick("metadata"))
    response = F.struct("record_id", "type", "uri", "refers_to", "payload_digest", "payload_bytes", "content").alias("response")
    return answers.select(F.col("record_id").alias("capture"), response).join(sides, "capture", "left")


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read these back and describe each page's capture."""
    folder = fresh_folder(spark, "warc")
    write_captures(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    described = read_records(spark, folder).withColumn("content", F.lit(None).cast("binary"))  # only digests are asked for
    records = checkpoint(described, "records")
    number = lambda c: F.regexp_extract(c, r":(-?\d+)>$", 1).cast("long")
    return captures(records).select(
        number("capture").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), number("response.refers_to").alias("refers_to"),
        F.col("request.record_id").alias("request_id"), F.col("metadata.record_id").alias("metadata_id"))
