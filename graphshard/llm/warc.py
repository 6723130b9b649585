"""WARC archives in which equal payloads are stored once.

Payload digests are shuffled without the payloads.  Of the pages with one digest the latest is
written as a response; the others become revisit records that refer to it.  All records get
fresh headers.  Archives are written by Spark's text writer, with the empty lines that close a
WARC record as line separator, and read back by their content lengths.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphshard.plans.workspace import new_folder

_END = "\r\n\r\n"
_RECORD = "urn:page:"
_READ = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _base32(hexadecimal: Column) -> Column:
    """A 40-digit hexadecimal number in base 32: five digits give four."""
    groups = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``sha1`` (of the payload), ``payload_bytes`` and ``original`` to pages.

    ``original`` is a struct (page_id, url) of the page with the same payload and the largest
    id, for all pages but that one whose payload has at least ``min_bytes`` bytes; else null.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.withColumns({"sha1": F.sha1(payload.cast("binary")), "payload_bytes": F.octet_length(payload).cast("long")})
    heads = pages.where(F.col("payload_bytes") >= min_bytes).where("page_id IS NOT NULL").select("page_id", "url", "sha1")
    latest = heads.groupBy("sha1").agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = heads.join(latest, "sha1").where("page_id < original.page_id").select("page_id", "sha1", "original").distinct()
    return pages.join(revisits, ["page_id", "sha1"], "left")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, records_per_file: int = 5000) -> None:
    """Write one WARC record per page into gzipped archives in the folder ``path``.

    ``pages`` has ``page_id`` (long), ``url`` and ``html``; a missing page is an empty one.  A page
    without an id is always a response, and no other refers to it.  Rows that repeat an id and a
    payload are written alike.  Line ends in urls are dropped.  Other columns are ignored.
    """
    page = resolve_revisits(pages.select("page_id", "url", "html"), min_bytes)
    revisit = F.col("original").isNotNull()
    clean = lambda url: F.regexp_replace(url, r"[\r\n]", "")
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit(_END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))))
    identity = lambda page_id: F.concat(F.lit(f"<{_RECORD}"), page_id.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(identity(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", clean(F.col("url"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.col("sha1")))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", identity(F.col("original.page_id"))),
        line("WARC-Refers-To-Target-URI", clean(F.col("original.url"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    page.select(record.alias("value")).write.option("lineSep", _END).option("maxRecordsPerFile", records_per_file).text(path, compression="gzip")


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive; revisits have no payload."""
    at = 0
    while at < len(data):
        head = data.index(_END.encode(), at)
        fields = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
        start, size = head + 4, int(fields["Content-Length"])
        block = data[start:start + size]
        http, _, payload = block.partition(_END.encode())
        number = lambda name: int(i[len(_RECORD) + 1:-1]) if (i := fields.get(name, "")).startswith(f"<{_RECORD}") else None
        revisit = fields["WARC-Type"] == "revisit"
        yield {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
               "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
               "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload}
        at = start + size + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in a folder: ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` (both of the full payload), ``refers_to`` and ``payload`` (null for revisits).

    The payload of every response is checked against its size and digest.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column("content"):
                records = []
                for record in parse_archive(gzip.decompress(content.as_py())):
                    payload = record["payload"]
                    if payload is not None and (len(payload) != record["payload_bytes"] or
                                                base64.b32encode(hashlib.sha1(payload).digest()).decode() != record["payload_digest"]):
                        raise ValueError(f"damaged record of page {record['page_id']}")
                    records.append(record)
                    if len(records) == 1000:
                        yield pa.RecordBatch.from_pylist(records, schema=schema)
                        records = []
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, _READ)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in a new folder and list the records as read back."""
    path = new_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path).drop("url", "payload")
