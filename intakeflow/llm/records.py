"""Token ids in files of length-delimited binary records, with an index for reads in any order.

A record file is a row of frames, one per document, in ascending id order over all files:

    length of the payload         8 bytes
    masked checksum of those 8    4 bytes
    payload: document id (8 bytes), width of a token id (1 byte), the token ids (2 or 4 bytes each)
    masked checksum of the payload  4 bytes
    line feed                     1 byte

All numbers are little-endian.  A masked checksum is the CRC-32, rotated right by 15 bits, plus a
constant, so that checksums of data that holds checksums stay useful.  Spark's file commit places the
files, so a lost executor leaves no half-written ones.  The index, a Parquet table beside the records,
gives each frame's file, offset and length, so a shuffled read takes only the frames it needs.

Null and empty texts give a record with the end id alone.  Rows without an id come first and keep a
null id; rows with equal ids each have their record, ordered by text.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from intakeflow.llm.tokens import WORD_TOKENIZER, as_bytes, encoder, share_definition, tokenizer_file
from intakeflow.session import new_work_dir
from intakeflow.sources.tables import read_table

END_ID = 1
MASK = 0xA282EAD8
NO_ID = -(1 << 63)
HEAD_BYTES, CHECKSUM_BYTES = 12, 4
INDEX = "file string, offset long, length long, id long, first long, n_tokens long, ids_crc32 long"


def masked_checksum(data: bytes) -> int:
    value = crc32(data)
    return ((value >> 15 | value << 17) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record, without the line feed behind it."""
    length = len(payload).to_bytes(8, "little")
    return length + struct.pack("<I", masked_checksum(length)) + payload + struct.pack("<I", masked_checksum(payload))


def read_frame(content: memoryview, offset: int) -> memoryview:
    """The payload of the record at ``offset``; damaged records raise an error."""
    length, checksum = struct.unpack_from("<QI", content, offset)
    start = offset + HEAD_BYTES
    if checksum != masked_checksum(content[offset : offset + 8]):
        raise ValueError(f"damaged record length at byte {offset}")
    payload = content[start : start + length]
    if struct.unpack_from("<I", content, start + length)[0] != masked_checksum(payload):
        raise ValueError(f"damaged record at byte {offset}")
    return payload


def read_payload(payload: memoryview) -> tuple[int | None, np.ndarray]:
    """(document id, token ids) of a record."""
    number, width = struct.unpack_from("<qB", payload)
    return None if number == NO_ID else number, np.frombuffer(payload[9:], f"<u{width}").astype("<u4")


def write_records(
    docs: DataFrame, path: str, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID
) -> None:
    """Write the token ids of ``docs`` below ``path``: record files in ``records``, their index in ``index``."""
    spark = docs.sparkSession
    definition = share_definition(spark, tokenizer_path)
    width = 2 if max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) < 1 << 16 else 4
    end = as_bytes([end_id])

    def payload(number: int | None, ids: bytes) -> bytes:
        head = struct.pack("<qB", NO_ID if number is None else number, width)
        return head + np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1))
            framed = (frame(payload(number, encode(text.as_py()) + end)) for number, text in rows)
            yield pa.RecordBatch.from_arrays([pa.array(framed, pa.binary())], ["record"])

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    records = ordered.mapInArrow(frames, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\n").text(f"{path}/records")
    spark.read.format("binaryFile").load(f"{path}/records").select("path", "content").mapInArrow(
        index_rows, INDEX
    ).write.parquet(f"{path}/index")


def index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One index row per record of whole record files, each record checked."""
    for batch in batches:
        for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            content, offset, first, rows = memoryview(content.as_buffer()), 0, 0, []
            while offset < len(content):
                payload = read_frame(content, offset)
                length = HEAD_BYTES + len(payload) + CHECKSUM_BYTES
                number, ids = read_payload(payload)
                rows.append((file, offset, length, number, first, len(ids), crc32(ids.tobytes())))
                offset += length + 1
                first += len(ids)
            names, kinds = zip(*(column.split() for column in INDEX.split(", ")))
            kinds = [pa.string() if kind == "string" else pa.int64() for kind in kinds]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], list(names))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index of the records below ``path``, with ``start``: all tokens in the records before."""
    index = spark.read.parquet(f"{path}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    return index.join(files, "file").withColumn("start", F.col("file_start") + F.col("first")).drop("file_start", "first")


def read_sequences(picked: DataFrame, path: str) -> DataFrame:
    """(id, ids) of the records that ``picked``, rows of the index, names; each file is opened once."""

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, offsets in zip(batch.column(0), batch.column(1).to_pylist()):
                content = memoryview(content.as_buffer())
                numbers, ids = zip(*(read_payload(read_frame(content, offset)) for offset in offsets))
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    files = picked.sparkSession.read.format("binaryFile").load(f"{path}/records").select(F.col("path").alias("file"), "content")
    offsets = picked.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    return files.join(offsets, "file").select("content", "offsets").mapInArrow(slices, "id long, ids array<int>")


def document_records(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token records of all documents to the shared work folder and report what they hold."""
    path = new_work_dir(spark, "token-records")
    write_records(read_table(spark, folder, "documents"), path, tokenizer_file(WORD_TOKENIZER, tokenizer_folder))
    return read_index(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
