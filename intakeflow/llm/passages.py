"""Removal of passages that repeat word for word from documents with smaller ids.

A window is a run of ``size`` consecutive words of one document.  Every word that lies in a window
whose words also start somewhere in a document with a smaller id is removed.

* Reference blocks: each document is cut into blocks of half a window, without overlap.  Any window
  holds at least one whole block of the document it repeats.
* Probes: every rolling run of block length is looked up among the blocks.  A run found in a smaller
  document is a hit.
* Extension: the windows around each hit, and around the blocks that were hit, are compared with each
  other at full window length.  Overlapping repeated windows add up to maximal exact repeats.

Both look-ups deal hashes into buckets, packed by column and bucket, so a word costs less than ten shuffled
bytes, and hits return in the same way to the partition of texts that they came from.  A bucket's task holds its distinct reference hashes and streams the probes past them; only the
smallest document of each hash is kept, so a passage in very many documents never makes pairs.

Words are addressed by their position among all words of their task, and each task sends a list of its
documents along, by which positions become rows and places again.

Windows count in the input as it stands, not in what is left of it.  Null texts have no words.  Rows
without an id come after all others, in an order that follows from their texts.  Rows that share an id do
not repeat each other, but each text among them loses only its own repeats.  Rows that are equal in id (or
lack of one) and text are copies of one document and stay alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.words import run_starts, split_words, window_hashes, word_hashes
from intakeflow.sources.tables import read_table

WINDOW_WORDS = 50
WORDS_AT_ONCE = 1 << 20
PROBE_BITS = 32  # besides the bucket; a chance match is found out when windows are compared
DOCUMENTS, REFERENCE, PROBE, HITS = range(4)
PACKED = "bucket int, kind int, origin int, size int, columns array<binary>"
FOUND = "origin int, kind int, size int, columns array<binary>"
PLACES = "key long, places array<int>"


def pack(column: np.ndarray) -> bytes:
    """Compress a column of integers with equal bytes of all values side by side."""
    planes = np.ascontiguousarray(column.view(np.uint8).reshape(len(column), -1).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, size * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def pack_positions(positions: np.ndarray) -> bytes:
    """Compress ascending positions by their distances."""
    return pack(np.diff(positions, prepend=0))


def unpack_positions(packed: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpack(packed, size, np.int64))


@dataclass
class WordGroup:
    """The words of some documents of a task, end to end."""

    words: np.ndarray
    starts: np.ndarray  # of the documents in ``words``, and the end
    offset: int  # words of the task before these
    keys: np.ndarray  # one per distinct id and text
    without_id: np.ndarray
    ids: np.ndarray  # the key, where there is no id
    others: list[tuple]  # further columns

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and document of every window that lies within one document."""
        hashes = window_hashes(self.words, size)
        owners = np.repeat(np.arange(len(self.keys)), np.diff(self.starts))[: len(hashes)]
        inside = np.flatnonzero(np.arange(len(hashes)) + size <= self.starts[1:][owners])
        return hashes[inside], inside, owners[inside]

    def document_row(self, buckets: int) -> pa.RecordBatch:
        """Keys and positions of the documents that have words."""
        filled = np.diff(self.starts) > 0
        columns = [pack(self.keys[filled]), pack_positions(self.starts[:-1][filled] + self.offset)]
        origin = TaskContext.get().partitionId()
        return packed_rows([origin % buckets], DOCUMENTS, [int(filled.sum())], [columns])

    def bucket_rows(self, kind: int, hashes: np.ndarray, at: np.ndarray, owners: np.ndarray, buckets: int, bits: int) -> pa.RecordBatch:
        """One row per bucket with the packed hashes, ids and positions that fall into it; ``at`` ascends."""
        bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
        order = np.argsort(bucket, kind="stable")
        starts = run_starts(bucket[order])
        parts = np.split(order, starts[1:]) if len(starts) else []
        hashes = hashes & np.uint64((1 << bits) - 1)
        columns = [
            [pack(hashes[part]), pack(self.without_id[owners[part]]), pack(self.ids[owners[part]]), pack_positions(at[part] + self.offset)]
            for part in parts
        ]
        return packed_rows(bucket[order[starts]], kind, [len(part) for part in parts], columns)


def packed_rows(bucket: np.ndarray | list[int], kind: int, sizes: list[int], columns: list[list[bytes]]) -> pa.RecordBatch:
    """Rows of this task on their way to the buckets."""
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.asarray(bucket, np.int32)),
            pa.array(np.full(len(sizes), kind, np.int32)),
            pa.array(np.full(len(sizes), TaskContext.get().partitionId(), np.int32)),
            pa.array(sizes, pa.int32()),
            pa.array(columns, pa.list_(pa.binary())),
        ],
        ["bucket", "kind", "origin", "size", "columns"],
    )


def word_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[WordGroup]:
    """The rows (key, id, text, further columns), about a million words at a time."""
    held: list[tuple] = []
    count = offset = 0

    def group() -> WordGroup:
        words, keys, ids, *others = zip(*held)
        without_id = np.array([number is None for number in ids])
        numbers = np.array([key if number is None else number for key, number in zip(keys, ids)], np.int64)
        starts = np.cumsum([0, *map(len, words)])
        return WordGroup(np.concatenate(words), starts, offset, np.array(keys, np.int64), without_id, numbers, others)

    for batch in batches:
        for key, number, text, *others in zip(*batch.columns):
            held.append((word_hashes(text.as_py()), key.as_py(), number.as_py(), *others))
            count += len(held[-1][0])
            if count >= WORDS_AT_ONCE:
                yield group()
                offset += count
                held, count = [], 0
    if held:
        yield group()


class References:
    """The first document of every reference hash in one bucket, with its positions and its origin."""

    def __init__(self, parts: list[tuple[np.ndarray, ...]]):
        hashes, without_id, ids, positions, origins = map(np.concatenate, zip(*parts))
        order = np.lexsort((ids, without_id, hashes))
        hashes, without_id, ids = hashes[order], without_id[order], ids[order]
        first = run_starts(hashes)
        self.hashes, self.without_id, self.ids = hashes[first], without_id[first], ids[first]
        run = np.repeat(np.arange(len(first)), np.diff(first, append=len(hashes)))
        keep = (ids == self.ids[run]) & (without_id == self.without_id[run])
        self.run, self.positions, self.origins = run[keep], positions[order][keep], origins[order][keep]
        self.hit = np.zeros(len(first), bool)

    def seen_before(self, hashes: np.ndarray, without_id: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether each probe's hash is in an earlier document."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        earlier = np.where(self.without_id[at] == without_id, self.ids[at] < ids, without_id)
        seen = (self.hashes[at] == hashes) & earlier
        self.hit[at[seen]] = True
        return seen


def found_row(origin: int, kind: int, size: int, columns: list[bytes]) -> pa.RecordBatch:
    """Hits or a list of documents on the way back to the task that they came from."""
    numbers = [pa.array([number], pa.int32()) for number in (origin, kind, size)]
    return pa.RecordBatch.from_arrays([*numbers, pa.array([columns], pa.list_(pa.binary()))], ["origin", "kind", "size", "columns"])


def place_rows(documents: list[tuple[np.ndarray, np.ndarray]], hits: list[np.ndarray]) -> pa.RecordBatch:
    """One row per document that was hit, with all its places."""
    keys, starts = map(np.concatenate, zip(*documents))
    order = np.argsort(starts)
    keys, starts = keys[order], starts[order]
    positions = np.sort(np.concatenate(hits))
    owners = np.searchsorted(starts, positions, side="right") - 1
    first = run_starts(owners)
    places = pa.array((positions - starts[owners]).astype(np.int32))
    lists = pa.ListArray.from_arrays(pa.array([*first, len(owners)], pa.int32()), places)
    return pa.RecordBatch.from_arrays([pa.array(keys[owners[first]]), lists], ["key", "places"])


def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect the hits of each origin into one row per document."""
    current, documents, hits = None, [], []
    for batch in batches:
        for origin, kind, size, columns in zip(*(column.to_pylist() for column in batch.columns)):
            if origin != current:
                if hits:
                    yield place_rows(documents, hits)
                current, documents, hits = origin, [], []
            if kind == DOCUMENTS:
                documents.append((unpack(columns[0], size, np.int64), unpack_positions(columns[1], size)))
            else:
                hits.append(unpack_positions(columns[0], size))
    if hits:
        yield place_rows(documents, hits)


def look_up(packed: DataFrame, with_references: bool) -> DataFrame:
    """Places of the probes that are in an earlier document; with their references' places, if wanted."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts, known = None, [], None
        for batch in batches:
            for number, kind, origin, size, columns in zip(*(column.to_pylist() for column in batch.columns)):
                if kind == DOCUMENTS:
                    yield found_row(origin, DOCUMENTS, size, columns)
                    continue
                if number != bucket:
                    if known and with_references:
                        yield from reference_hits(known)
                    bucket, parts, known = number, [], None
                hashes, without_id, ids = (unpack(c, size, k) for c, k in zip(columns, (np.uint64, np.bool_, np.int64)))
                positions = unpack_positions(columns[3], size)
                if kind == REFERENCE:
                    parts.append((hashes, without_id, ids, positions, np.full(size, origin, np.int32)))
                    continue
                if parts:
                    known, parts = References(parts), []
                if known:
                    seen = known.seen_before(hashes, without_id, ids)
                    if seen.any():
                        yield found_row(origin, HITS, int(seen.sum()), [pack_positions(positions[seen])])
        if known and with_references:
            yield from reference_hits(known)

    def reference_hits(known: References) -> Iterator[pa.RecordBatch]:
        hit = known.hit[known.run]
        for origin in np.unique(known.origins[hit]):
            own = np.sort(known.positions[hit & (known.origins == origin)])
            yield found_row(int(origin), HITS, len(own), [pack_positions(own)])

    found = packed.repartition("bucket").sortWithinPartitions("bucket", "kind").mapInArrow(rows, FOUND)
    placed = found.repartition("origin").sortWithinPartitions("origin").mapInArrow(by_document, PLACES)
    return placed.groupBy("key").agg(F.flatten(F.collect_list("places")).alias("places"))


def covered(places: np.ndarray, before: int, after: int, length: int) -> np.ndarray:
    """Mark the positions from ``before`` ahead of each place to ``after`` behind it, within ``length``."""
    marks = np.zeros(length + 1, np.int64)
    np.add.at(marks, np.clip(places - before, 0, length), 1)
    np.add.at(marks, np.clip(places + after + 1, 0, length), -1)
    return np.cumsum(marks)[:length] > 0


def repeated_windows(texts: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(key, places) of the windows in ``texts`` (key, id, text) that also start in an earlier document.

    Rows are read in the order of their keys, so a repeated task finds the same positions.
    """
    block = size // 2
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks_and_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in word_groups(batches):
            hashes, at, owners = group.windows(block)
            whole = (at - group.starts[owners]) % block == 0
            yield group.document_row(buckets)
            yield group.bucket_rows(REFERENCE, hashes[whole], at[whole], owners[whole], buckets, PROBE_BITS)
            yield group.bucket_rows(PROBE, hashes, at, owners, buckets, PROBE_BITS)

    def windows_at_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in word_groups(batches):
            hashes, at, owners = group.windows(size)
            windows = np.maximum(np.diff(group.starts) - size + 1, 0)
            near = np.concatenate([covered(hit.values.to_numpy(), size - block, 0, n) for hit, n in zip(group.others[0], windows)])
            hashes, at, owners = hashes[near], at[near], owners[near]
            order = np.lexsort((group.ids[owners], group.without_id[owners], hashes))
            first = np.sort(order[run_starts(hashes[order])])
            yield group.document_row(buckets)
            yield group.bucket_rows(REFERENCE, hashes[first], at[first], owners[first], buckets, 64)
            yield group.bucket_rows(PROBE, hashes, at, owners, buckets, 64)

    hits = look_up(texts.sortWithinPartitions("key").mapInArrow(blocks_and_probes, PACKED), with_references=True)
    near = texts.join(hits, "key").sortWithinPartitions("key")
    return look_up(near.mapInArrow(windows_at_hits, PACKED), with_references=False)


def without_windows(text: str | None, places: np.ndarray | None, size: int) -> tuple[str | None, int, int]:
    """(text without the words in the windows at ``places``, its words before, words removed)."""
    pieces = list(split_words((text or "").encode()))
    total = sum(map(len, pieces))
    if places is None:
        return text, total, 0
    removed, kept, start = covered(places, 0, size - 1, total), [], 0
    for words in pieces:
        kept.extend(compress(words, ~removed[start : start + len(words)]))
        start += len(words)
    return b" ".join(kept).decode(), total, int(removed.sum())


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and the columns n_words (before) and n_removed.

    Texts that lose words have one space between those left; others stay as they are.  Columns of
    ``docs`` that are named like the two new ones are replaced.
    """

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = [without_windows(text, place, size) for text, place in zip(texts, places)]
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    dealt = docs.withColumn("_repeat_key", F.xxhash64(id_column, text_column)).repartition("_repeat_key")
    number = F.col(id_column).cast("long")
    windows = repeated_windows(dealt.select(F.col("_repeat_key").alias("key"), number.alias("id"), F.col(text_column).alias("text")), size)
    marked = dealt.join(windows.withColumnsRenamed({"key": "_repeat_key", "places": "_repeat_places"}), "_repeat_key", "left")
    result = marked.withColumn("_repeat_cut", cut(text_column, "_repeat_places"))
    new = {text_column: "text", "n_words": "n_words", "n_removed": "n_removed"}
    names = [*docs.columns, *(name for name in new if name not in docs.columns)]
    return result.select(*(F.col(f"_repeat_cut.{new[n]}").alias(n) if n in new else F.col(f"`{n}`") for n in names))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the words removed as repeats, and a digest of the words left."""
    docs = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
