"""Web archives in which repeated payloads are stored once.

``write_archive`` writes pages as WARC 1.1 records in gzip files.  Headers alone are grouped by payload
digest: of equal payloads the page with the greatest id is a full response, the others
become revisit records that refer to it.  ``read_archive`` reads records back and resolves
revisits by a join with the responses they refer to.

A null payload is empty and a null address becomes the record's own id; rows that repeat a
page_id and its payload are each written in full; an empty table gives an empty archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.wordarrays import small_batches

END = "\r\n\r\n"
#: Files are about so large before compression: a task reads a whole one.
FILE_BYTES = 32 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_digest(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32: each five hexadecimal digits are four of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), page.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write pages (page_id, url, html) to a new folder of WARC files.

    Equal payloads of at least ``least_bytes`` are stored once.
    """
    small_batches(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", base32_digest(F.col("payload"))).withColumn("size", F.octet_length("payload"))
    # One key, since the join keeps a partitioning only if it has all its keys.
    key = F.concat_ws(" ", "page_id", "digest")
    headers = pages.select("page_id", "digest", "size")
    originals = headers.where(F.col("size") >= least_bytes).groupBy("digest", "size").agg(F.max("page_id").alias("original"))
    revisits = headers.join(originals, ["digest", "size"]).where("page_id <> original").select(
        key.alias("_key"), "original"
    ).distinct()
    total = headers.agg(F.sum("size")).first()[0] or 0
    files = 1 + total // FILE_BYTES
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema if f.name != "payload")
    joined = (
        pages.mapInArrow(_squeezed, f"{columns}, payload binary")
        .withColumn("_key", key)
        .repartition(files, "_key")
        .join(revisits.repartition(files, "_key"), "_key", "left")
        .drop("_key")
        .mapInArrow(_unsqueezed, f"{columns}, payload string, original long")
    )
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    stored = F.when(F.col("original").isNull(), F.col("payload")).otherwise("")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n")
    )
    address = F.coalesce(F.regexp_replace("url", "[\\r\\n]+", ""), _record_id(F.col("page_id")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("original").isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.coalesce(F.concat(line("WARC-Refers-To", _record_id(F.col("original"))), line("WARC-Profile", F.lit(_PROFILE))), F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", (F.octet_length("http") + F.octet_length("stored")).cast("string")),
        F.lit("\r\n"), F.col("http"), F.col("stored"),
    )
    joined.withColumn("http", http).withColumn("stored", stored).select(record).write.option("lineSep", END).option("compression", "gzip").text(path)


def _squeezed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Payloads cross the shuffle compressed."""
    for batch in batches:
        payloads = pa.array([zlib.compress(p.as_buffer(), 1) for p in batch.column("payload")], pa.binary())
        yield batch.drop_columns(["payload"]).append_column("payload", payloads)


def _unsqueezed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only full responses need their payload again."""
    for batch in batches:
        payloads = [None if o.is_valid else zlib.decompress(p.as_buffer()) for o, p in zip(batch.column("original"), batch.column("payload"))]
        at = batch.schema.get_field_index("payload")
        yield batch.set_column(at, "payload", pa.array(payloads, pa.binary()).cast(pa.string()))


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record in a WARC file."""
    at = 0
    while at < len(data):
        end = data.index(END.encode(), at)
        _, *lines = data[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        begin = end + len(END)
        at = begin + int(fields["Content-Length"])
        yield fields, data[begin:at]
        at += len(END)


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "record_type", "refers_to", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    page = lambda value: int(value[len("<urn:x-page:") : -1])
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for fields, block in records(gzip.decompress(content.as_buffer())):
                payload = block[block.index(END.encode()) + len(END) :]
                digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), "WARC-Refers-To" in fields
                if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                rows.append((page(fields["WARC-Record-ID"]), fields["WARC-Type"], page(fields["WARC-Refers-To"]) if revisit else None, digest, None if revisit else payload))
                size += len(payload)
                if size > 4 << 20 or len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: page_id, record_type, refers_to, payload_digest and payload.

    A revisit's payload is null; ``resolved`` fills it in.  A payload that doesn't have its
    digest raises an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    return files.select("content").mapInArrow(_parsed, "page_id long, record_type string, refers_to long, payload_digest string, payload binary")


def resolved(archive: DataFrame, *columns: Column) -> DataFrame:
    """Records with these columns of the response that each one is or refers to."""
    responses = archive.where("record_type = 'response'").select(F.col("page_id").alias("_page"), *columns).dropDuplicates(["_page"])
    source = F.coalesce("refers_to", "page_id")
    return archive.drop("payload").join(responses, source == F.col("_page")).drop("_page")
