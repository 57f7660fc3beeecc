"""Web archives without repeated payloads.

A page whose payload was already archived is written as a revisit record: it
names the record that holds the payload and carries headers only.  Just the
digests are shuffled to find first copies.  Archives are gzipped WARC files
of bounded size, written and read by Spark's own sources, so
any file system Spark reaches will do.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import bounded_broadcast

LEAST_BYTES = 100  # smaller payloads are stored each time: a revisit record would save nothing
# Payload bytes from which on an archive takes so many records: reading takes an archive as one value of under 2 GB.
RECORDS_PER_FILE = ((0, 5000), (1 << 17, 100), (1 << 23, 1))
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write one record per page to a new folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Among equal payloads of at least ``least_bytes`` bytes the one
    with the smallest ``page_id`` is the response, the others revisit it.  A
    NULL payload is empty.  Rows that share the smallest id, and pages without
    an id when no other has the payload, are all responses.
    """
    payload = F.coalesce("html", F.lit(""))
    records = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    headers = records.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    firsts = headers.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    firsts = firsts.where("copies > 1 AND first IS NOT NULL").drop("copies")
    resolved = records.join(bounded_broadcast(firsts), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _urn(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", _urn(F.col("first"))), line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    largest = records.agg(F.max(F.octet_length("payload"))).first()[0] or 0
    sizes = [least for least, _ in RECORDS_PER_FILE[1:]] + [1 << 31]
    for (least, most_records), below in zip(RECORDS_PER_FILE, sizes):
        if least == 0 or largest >= least:
            some = resolved.where((F.octet_length("payload") >= least) & (F.octet_length("payload") < F.lit(below)))
            writer = some.select(record.alias("value")).write.mode("append" if least else "errorifexists")
            writer = writer.option("lineSep", "\r\n\r\n").option("compression", "gzip")
            writer.option("maxRecordsPerFile", most_records).text(path)


def _page(urn: bytes | None) -> int | None:
    digits = urn[len(b"<urn:page:") : -1] if urn else b""
    return int(digits) if digits else None


def _records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Page, type, URI, stated digest, page referred to and payload of each record of one archive."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record doesn't start with its version")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.partition(b":")
            fields[name.lower()] = value.strip()
        payload = stream.read(int(fields[b"content-length"])).partition(b"\r\n\r\n")[2]
        stream.read(4)
        yield (
            _page(fields[b"warc-record-id"]),
            fields[b"warc-type"].decode(),
            fields.get(b"warc-target-uri", b"").decode(),
            fields[b"warc-payload-digest"].removeprefix(b"sha256:").decode(),
            _page(fields.get(b"warc-refers-to")),
            payload,
        )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "record_type", "url", "payload_digest", "refers_to", "payload"]
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            with gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())) as unpacked:
                for row in _records(io.BufferedReader(unpacked)):
                    rows.append(row)
                    size += len(row[-1])
                    if size > _BATCH_BYTES:
                        yield pack(rows)
                        rows, size = [], 0
            if rows:
                yield pack(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of archives, one row each, with the payload a record itself holds."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        _parse,
        "page_id long, record_type string, url string, payload_digest string, refers_to long, payload binary",
    )


def resolved_headers(records: DataFrame) -> DataFrame:
    """Each record with the size and digest of its full payload.

    Responses are measured; a revisit takes the figures of the response it
    refers to.  Payloads aren't moved.
    """
    size, digest = F.octet_length("payload").cast("long"), F.sha2("payload", 256)
    headers = records.select("page_id", size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to")
    responses = headers.where("record_type = 'response'")
    held = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").where("refers_to IS NOT NULL")
    revisits = headers.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    revisits = revisits.join(held.dropDuplicates(["refers_to"]), "refers_to", "left")
    return responses.unionByName(revisits)
