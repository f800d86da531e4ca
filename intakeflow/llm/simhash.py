"""Near-duplicate documents by SimHash fingerprints, linked through the anchors of a covering code.

A document's fingerprint has 64 bits: each is the majority of that bit over the hashes of the
document's word shingles.  Documents whose fingerprints differ in at most four bits are linked, and
linked documents form a component, directly or through chains.

Finding the links without comparing all pairs:

* The 64 bits are cut into six blocks.  However four differing bits fall, one of six fixed block
  triples holds at most one of them, so it is enough to find fingerprints that differ in at most one
  bit within a triple.
* In each triple, 31 bits are covered by the perfect Hamming code of that length: every value is at
  most one bit from exactly one code word, its nearest anchor.  Two values one bit apart are then both
  within two bits of the anchor nearest to either of them.  As one of the two has even parity, only
  even values are copied to all anchors within two bits; odd ones go to their nearest anchor alone.
  That makes about 50 copies of 16 bytes per distinct fingerprint, at any number of documents.
* Fingerprints that meet at an anchor are compared in full.  Large groups are searched outwards from
  one member, which removes all it reaches, so a group of near copies costs no all-pairs comparison
  and gives one link per member.

Only distinct fingerprints take part, so any number of exact copies counts once.  A task holds the
distinct fingerprints of one anchor, eight bytes each, at a time.

Null and empty texts have the fingerprint 0 and are linked like any other.  Rows with equal or null
ids keep their own row; a component's id is its smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from intakeflow.llm.words import split_words
from intakeflow.operators.graph import connected_components
from intakeflow.sources.tables import read_table

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASHES_AT_ONCE = 1 << 16

# First bit and width of the six blocks, and the triples of which one has at most one of any four differing bits.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
TRIPLES = ((0, 1, 2), (0, 1, 3), (0, 4, 5), (1, 4, 5), (2, 3, 4), (2, 3, 5))
CODE_BITS = 31
SMALL_GROUP = 16


def shingle_hashes(text: str | None, size: int) -> Iterator[np.ndarray]:
    """Hashes of the space-joined word shingles of a text, A-Z in lower case, some thousands at a time."""
    rest: list[bytes] = []
    short = True
    for words in split_words((text or "").encode().lower()):
        words = rest + words
        for at in range(0, len(words) - size + 1, HASHES_AT_ONCE):
            short = False
            part = words[at : at + HASHES_AT_ONCE + size - 1]
            joined = b" ".join(part)
            ends = list(accumulate(map(len, part), lambda end, length: end + 1 + length))
            starts = [0, *(end + 1 for end in ends)]
            spans = zip(starts, ends[size - 1 :])
            yield np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        rest = words[max(len(words) - size + 1, 0) :]
    if short and rest:
        yield np.array([xxh64_intdigest(b" ".join(rest), SEED)], np.uint64)


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of a text's shingle hashes; 0 without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, size):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def triple_bits(prints: np.ndarray, triple: tuple[int, ...]) -> np.ndarray:
    """The first 31 bits of a block triple."""
    bits, width = np.zeros_like(prints), 0
    for first, size in (BLOCKS[block] for block in triple):
        bits |= ((prints >> np.uint64(first)) & np.uint64((1 << size) - 1)) << np.uint64(width)
        width += size
    return bits & np.uint64((1 << CODE_BITS) - 1)


def syndromes(bits: np.ndarray) -> np.ndarray:
    """For 31-bit values, the 1-based place of the bit that leads to the nearest code word; 0 for code words."""
    found = np.zeros(len(bits), np.int64)
    for power in range(5):
        mask = sum(1 << (place - 1) for place in range(1, CODE_BITS + 1) if place >> power & 1)
        found |= (np.bitwise_count(bits & np.uint64(mask)).astype(np.int64) & 1) << power
    return found


def anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the value, code word) for the anchors to which 31-bit values are copied."""
    flips = np.array([0, *(1 << place for place in range(CODE_BITS))], np.uint64)
    places = syndromes(bits)
    nearest = bits ^ flips[places]
    index, words = [np.arange(len(bits))], [nearest]
    spread = np.flatnonzero((places > 0) & (np.bitwise_count(bits) % 2 == 0))
    for one in range(1, CODE_BITS + 1):  # two flips lead to a code word where the places combine to the syndrome
        other = places[spread] ^ one
        chosen = spread[other > one]
        index.append(chosen)
        words.append(bits[chosen] ^ flips[one] ^ flips[places[chosen] ^ one])
    return np.concatenate(index), np.concatenate(words)


def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy every fingerprint to its anchors in each block triple."""
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for number, triple in enumerate(TRIPLES):
            index, words = anchors(triple_bits(prints, triple))
            keys = (words | np.uint64(number << CODE_BITS)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[index].view(np.int64))], ["anchor", "print"])


def links_of_group(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the linked members of one large group: from each part's first member to the others."""
    while len(prints) > 1:
        first, prints, frontier = prints[:1], prints[1:], [prints[0]]
        while frontier and len(prints):
            near = np.bitwise_count(prints ^ frontier.pop()) <= distance
            if near.any():
                reached, prints = prints[near], prints[~near]
                frontier.extend(reached)
                yield np.repeat(first, len(reached)), reached


def links_at_anchors(keys: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints at the same anchor; rows are ordered by anchor."""
    edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
    sizes = np.diff(edges)
    for start, size in zip(edges[:-1][sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        yield from links_of_group(prints[start : start + size], distance)
    small = np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes)
    keys, prints = keys[small], prints[small]
    for step in range(1, SMALL_GROUP):
        linked = (keys[step:] == keys[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= distance)
        if linked.any():
            yield prints[:-step][linked], prints[step:][linked]


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(anchor, fingerprint) columns of ordered batches, cut so that no anchor is split."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1][0][-1] != keys[-1]):
            held.append((keys[:cut], prints[:cut]))
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
        elif cut:
            yield keys[:cut], prints[:cut]
        held.append((keys[cut:], prints[cut:]))
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(hi, lo) links that connect all distinct fingerprints of the one column that differ in few bits."""
    if not 0 <= distance <= 4:
        raise ValueError("the block triples find fingerprints that differ in at most four bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in whole_groups(batches):
            for one, other in links_at_anchors(keys, values, distance):
                one, other = one.view(np.int64), other.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.maximum(one, other)), pa.array(np.minimum(one, other))], ["hi", "lo"]
                )

    copies = prints.distinct().mapInArrow(to_anchors, "anchor long, print long")
    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(link, "hi long, lo long").distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Per row of ``docs``: its id, its fingerprint in hexadecimal and its component's smallest id.

    ``text_hash`` tells rows with equal ids apart when the result is joined back to ``docs``.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    marked = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), prints_of(text_column).alias("print")
    ).checkpoint()
    stars = connected_components(fingerprint_links(marked.select("print"), distance))
    firsts = marked.groupBy("print").agg(F.min("id").alias("first"))
    parts = firsts.join(stars, firsts["print"] == stars["hi"], "left").select(
        "print", "first", F.coalesce("lo", "print").alias("part")
    )
    smallest = parts.groupBy("part").agg(F.min("first").alias("component_id"))
    components = parts.join(smallest, "part").select("print", "part", "component_id").checkpoint()
    return marked.join(components, "print").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
        F.lower(F.hex("part")).alias("component_print"),
        "text_hash",
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the one with the smallest id stays."""
    found = near_duplicates(docs, id_column, text_column)
    rank = F.struct(F.col(id_column).isNull().alias("without_id"), F.col(id_column).alias("id"), "text_hash")
    chosen = found.groupBy("component_print").agg(F.min(rank).alias("chosen")).select("chosen.id", "chosen.text_hash")
    same = docs[id_column].eqNullSafe(chosen["id"]) & (F.xxhash64(docs[text_column]) == chosen["text_hash"])
    return docs.join(chosen, same, "left_semi").dropDuplicates([id_column, text_column])


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")
