"""Web captures in WARC archives: writing them, reading them, and assembling their transactions.

A capture is three records: the request, the response (or a revisit, if an earlier response holds the same
payload) and metadata.  Request and metadata name the response's record in ``WARC-Concurrent-To``.  Reading
goes the other way: records are joined through those identifiers into one nested row per capture, and a
revisit finds its payload through the record that it refers to.

Archives are written by Spark's text writer with the records' own separator, so its commit protocol covers
lost executors; each file is gzipped as a whole.  Readers take an archive file at a time, plain or gzipped, and follow the records' lengths;
payloads may hold anything, also text that looks like a record.

Null payloads are empty, null addresses become ``urn:page``.  Equal rows give equal records, and a capture
for each.  Pages without an id come after all others when the first holder of a payload is chosen.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.session import new_work_dir
from intakeflow.sources.tables import read_table

SEPARATOR = "\r\n\r\n"
LEAST_REVISIT_BYTES = 100
BYTES_AT_ONCE = 1 << 23
RESPONSES = ("response", "revisit")

# Record fields that become columns, by their names in the archive.
FIELDS = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-concurrent-to": "concurrent_to",
    "warc-refers-to": "refers_to",
    "warc-target-uri": "url",
    "warc-date": "captured_at",
}
RECORD = ", ".join(f"{name} string" for name in FIELDS.values()) + ", head string, payload binary"


def record_id(kind: str, *parts: Column | str) -> Column:
    """A record identifier that follows from what the record holds."""
    digits = F.md5(F.to_json(F.struct(F.lit(kind).alias("kind"), *parts)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def record(kind: Column | str, fields: dict[str, Column], block: Column) -> Column:
    """A record's text, without the separator behind it; fields without a value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in {"WARC-Type": kind, **fields}.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit(SEPARATOR), block)


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least_revisit_bytes: int = LEAST_REVISIT_BYTES,
) -> None:
    """Write the three records of every page below ``path``."""
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col(url_column), F.lit("urn:page")), r"[\x00-\x20\x7f]", "%20")
    rows = pages.select(F.col(id_column).alias("page_id"), url.alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))

    rank = F.struct(F.col("page_id").isNull().alias("without_id"), "page_id", "url")
    large = rows.filter(F.octet_length("payload") >= least_revisit_bytes)
    shared = large.groupBy("digest").agg(F.min(rank).alias("first"), F.max("page_id").alias("last"))
    shared = shared.filter(~F.col("last").eqNullSafe(F.col("first.page_id"))).select(F.col("digest").alias("shared"), "first")
    rows = rows.join(shared.checkpoint(), F.col("digest") == F.col("shared"), "left")

    revisit = F.col("shared").isNotNull() & ~F.col("first.page_id").eqNullSafe(F.col("page_id"))
    response_id = record_id("response", "page_id", "url", "digest")
    first_id = record_id("response", F.col("first.page_id").alias("page_id"), F.col("first.url").alias("url"), "digest")
    common = {"WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    target = {**common, "WARC-Target-URI": F.col("url")}
    host = F.regexp_extract("url", "^[a-z]+://([^/?#]*)", 1)
    size = F.octet_length("payload").cast("string")
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(SEPARATOR)
    )
    request = record(
        "request",
        {
            **target,
            "WARC-Record-ID": record_id("request", "page_id", "url", "digest"),
            "WARC-Concurrent-To": response_id,
            "Content-Type": F.lit("application/http; msgtype=request"),
        },
        F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(SEPARATOR)),
    )
    response = record(
        F.when(revisit, "revisit").otherwise("response"),
        {
            **target,
            "WARC-Record-ID": response_id,
            "WARC-Refers-To": F.when(revisit, first_id),
            "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.when(revisit, head).otherwise(F.concat(head, F.col("payload"))),
    )
    metadata = record(
        "metadata",
        {
            **target,
            "WARC-Record-ID": record_id("metadata", "page_id", "url", "digest"),
            "WARC-Concurrent-To": response_id,
            "Content-Type": F.lit("application/warc-fields"),
        },
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
    )
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("record"))
    records.write.option("lineSep", SEPARATOR).option("compression", "gzip").text(path)


def parse_archive(content: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """(fields with lower-case names, block) of every record of an archive."""
    separator, whole, at = SEPARATOR.encode(), content.obj if isinstance(content.obj, bytes) else bytes(content), 0
    while at < len(whole):
        end = whole.find(separator, at)
        version, *lines = whole[at:end].decode("utf-8", "replace").split("\r\n")
        if end < 0 or not version.startswith("WARC/"):
            raise ValueError(f"no archive record at byte {at}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, size = end + len(separator), int(fields["content-length"])
        yield fields, content[start : start + size]
        at = start + size + len(separator)


def read_records(spark: SparkSession, path: str, kinds: tuple[str, ...]) -> DataFrame:
    """The records of some kinds: their fields, the text in front of the payload, and the payload."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in RECORD.split(", ")]
        types = [pa.string()] * (len(names) - 1) + [pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for content in batch.column(0):
                content = content.as_py()
                content = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
                rows, size = [], 0
                for fields, block in parse_archive(memoryview(content)):
                    if fields.get("warc-type") not in kinds:
                        continue
                    head, payload = b"", bytes(block)
                    if fields.get("content-type", "").startswith("application/http"):
                        head, _, payload = payload.partition(SEPARATOR.encode())
                    rows.append((*map(fields.get, FIELDS), head.decode("utf-8", "replace"), payload))
                    size += len(payload)
                    if size > BYTES_AT_ONCE:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture: the response's or revisit's own fields and payload, and its request and metadata.

    Where several requests or metadata records name the same response, the one with the smallest record id
    is taken; where none does, the field is null.
    """

    def beside(kind: str) -> DataFrame:
        records = read_records(spark, path, (kind,))
        nested = F.struct("record_id", "head", F.col("payload").cast("string").alias("content"))
        return records.groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min(nested).alias(kind))

    responses = read_records(spark, path, RESPONSES).drop("concurrent_to")
    return responses.join(beside("request"), "record_id", "left").join(beside("metadata"), "record_id", "left")


def payload_report(captures: DataFrame) -> DataFrame:
    """Per capture: page, kind, and size and digest of its full payload; revisits also name the first page.

    ``request_id`` is the record id of the request that was joined to the capture.
    """
    page = F.regexp_extract("metadata.content", r"page-id: (-?\d+)", 1).try_cast("long")
    rows = captures.select(
        page.alias("page_id"),
        "record_id",
        "record_type",
        "refers_to",
        F.col("request.record_id").alias("request_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    ).checkpoint()
    originals = rows.filter(F.col("record_type") == "response").select(
        F.col("record_id").alias("original"),
        F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").alias("full"),
    )
    referred = rows.select(F.col("refers_to").alias("original")).filter("original is not null").distinct()
    originals = originals.dropDuplicates(["original"]).join(referred, "original", "left_semi").checkpoint()
    found = rows.join(originals, F.col("refers_to") == F.col("original"), "left")
    return found.select(
        "page_id",
        F.coalesce("full.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("full.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("full.refers_to").alias("refers_to"),
        "request_id",
    )


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write archives of all pages to the shared work folder and report the captures they hold."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return payload_report(read_captures(spark, path))
