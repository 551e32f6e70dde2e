"""Web archives: writing captures as WARC records, and putting captures together again.

A capture is up to three records: the request, the response (or a revisit of
an equal payload stored elsewhere) and metadata. They may lie in any order and
in any file; ``WARC-Concurrent-To`` names the response they belong to.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import ship_package

CRLF = "\r\n"
#: Payloads of fewer bytes are stored each time.
LEAST_REVISIT = 1000
RECORDS_PER_FILE = 20_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "headers map<string,string>, payload binary, payload_bytes long, payload_digest string"


def _record(kind: str, record_id: Column, content_type: str, block: Column, *fields: tuple[str, Column]) -> Column:
    """One record without the two line ends after it. Fields that are null are left out."""
    said = [("WARC-Type", F.lit(kind)), ("WARC-Record-ID", record_id), ("Content-Type", F.lit(content_type)), *fields]
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(CRLF)), F.lit(""))
             for name, value in said]
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), *lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"),
                    F.lit(CRLF * 2), block)


def write_archive(pages: DataFrame, key: str, url: str, payload: str, date: str, path: str) -> None:
    """Write a capture per row of ``pages`` as gzipped WARC files in the new folder ``path``.

    Of equal payloads of ``LEAST_REVISIT`` bytes or more, the one with the
    largest ``key`` is stored (each, if that key is repeated); the others become
    revisit records that name its digest. A null payload is an empty one.
    """
    page = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload")) \
        .withColumn("digest", F.sha1(F.col("payload").cast("binary"))).withColumn("bytes", F.octet_length("payload"))
    stored = page.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest").agg(F.max("key").alias("stored"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select("digest", "stored")
    new_id = F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
    page = page.join(stored, "digest", "left").withColumn("id", new_id)
    revisits = F.coalesce(F.col("stored").isNotNull() & ~F.col("key").eqNullSafe(F.col("stored")), F.lit(False))
    target, when = ("WARC-Target-URI", F.col("url")), ("WARC-Date", F.lit(date))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(CRLF * 2))
    http, belongs = "application/http; msgtype=response", ("WARC-Concurrent-To", F.col("id"))
    other_id = lambda part: F.concat(F.expr("substring(id, 1, length(id) - 1)"), F.lit(f"-{part}>"))
    answer = F.when(revisits, _record("revisit", F.col("id"), http, head, target, when, digest, ("WARC-Profile", F.lit(PROFILE)))) \
        .otherwise(_record("response", F.col("id"), http, F.concat(head, "payload"), target, when, digest))
    request = _record("request", other_id("request"), "application/http; msgtype=request",
                      F.concat(F.lit("GET "), F.regexp_replace(F.coalesce("url", F.lit("/")), r"\s", "%20"), F.lit(f" HTTP/1.1{CRLF * 2}")), target, when, belongs)
    metadata = _record("metadata", other_id("metadata"), "application/warc-fields",
                       F.coalesce(F.concat(F.lit("key: "), F.col("key").cast("string"), F.lit(CRLF)), F.lit("")), target, when, belongs)
    page.select(F.explode(F.array(request, answer, metadata)).alias("record")) \
        .write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Headers and payload of each record of a gzipped WARC file; an HTTP payload starts after the HTTP header."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = []
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b": ")
            headers.append((name.decode("utf-8", "replace"), value.decode("utf-8", "replace")))
        said = dict(headers)
        block = stream.read(int(said["Content-Length"]))
        yield list(said.items()), block.partition(b"\r\n\r\n")[2] if said["Content-Type"].startswith("application/http") else block


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``: headers, payload, and the length and SHA-1 (hex) of the payload as it was read."""
    ship_package(spark)
    types = [pa.map_(pa.string(), pa.string()), pa.binary(), pa.int64(), pa.string()]
    names = ["headers", "payload", "payload_bytes", "payload_digest"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for content in batch.column(0):
                for headers, payload in parse_records(content.as_py()):
                    rows.append((headers, payload, len(payload), hashlib.sha1(payload).hexdigest()))
                    held += len(payload) + 500
                    if held > 4 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit record: capture_id, response, request and metadata.

    Requests and metadata join through ``WARC-Concurrent-To``; a capture that
    lacks one has a null there. Of several records of a kind for one capture,
    each gives a row.
    """
    kind = F.col("headers")["WARC-Type"]
    fields = ["headers", "payload", "payload_bytes", "payload_digest"]

    def part(name: str, kinds: list[str], capture: str) -> DataFrame:
        return records.where(kind.isin(kinds)).select(F.col("headers")[capture].alias("capture_id"),
                                                      *(F.col(f).alias(f"{name}_{f}") for f in fields))

    joined = part("response", ["response", "revisit"], "WARC-Record-ID") \
        .join(part("request", ["request"], "WARC-Concurrent-To"), "capture_id", "left") \
        .join(part("metadata", ["metadata"], "WARC-Concurrent-To"), "capture_id", "left")
    nested = lambda name: F.struct(*(F.col(f"{name}_{f}").alias(f) for f in fields))
    where_found = lambda name: F.when(F.col(f"{name}_headers").isNotNull(), nested(name)).alias(name)
    # Nested only now, so that fields which nobody reads are not shuffled.
    return joined.select("capture_id", nested("response").alias("response"), where_found("request"), where_found("metadata"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Where each capture's payload is stored: key, kind, payload_bytes, payload_digest and refers_to.

    A revisit takes its size from the response with the same digest, whose key
    it refers to; without one in the archives both are null.
    """
    said = lambda name: F.col("response.headers")[name]
    keyed = captures.select(
        F.regexp_extract(F.col("metadata.payload").cast("string"), r"^key: (.*?)\r\n", 1).alias("key"), said("WARC-Type").alias("kind"),
        F.expr("substring(response.headers['WARC-Payload-Digest'], 6)").alias("said_digest"), "response.payload_bytes", "response.payload_digest")
    stored = keyed.where("kind = 'response'").groupBy(F.col("payload_digest").alias("said_digest")) \
        .agg(F.max(F.struct(F.expr("try_cast(key as long)").alias("key"), F.col("payload_bytes").alias("bytes"))).alias("stored"))
    revisit = F.col("kind") == "revisit"
    return keyed.join(stored, "said_digest", "left").select(
        "key", "kind", F.when(revisit, F.col("stored.bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("said_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.when(revisit, F.col("stored.key")).alias("refers_to"))
