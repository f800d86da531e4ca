"""Near-duplicate documents by the similarity of their word shingles, found through bottom-k sketches.

Two documents are linked if their sets of distinct word shingles have a Jaccard similarity of at least 0.8;
linked documents form a component, directly or through chains.

* One hash function orders all shingles.  A set's sketch is its 64 smallest hashes, and the smallest of two
  sketches together are a fair sample of the union of both sets.
* An inverted list holds the sets that retain a value among their 32 smallest.  Linked sets have at least 12 of
  those in common, but for a chance of about one in fifty million at a similarity of just 0.8, and far less
  above.  So each set can leave its 11 most frequent values out and still meets the other in a list.  Values of
  common passages are thus met only by documents that mostly consist of frequent text.  Of lists with the
  same members one is kept.
* Within a list, members are compared by the share of the union sketch that both hold.  A search outwards
  from one member removes all that it reaches, so a group of near copies costs no all-pairs comparison.
  Lists that share members form clusters, of which no link leads out.
* Within a cluster, the same search compares whole shingle sets and gives the links that count.

Lists and clusters that are too large for one task are dealt into blocks, and every two blocks meet in a
task of their own; nothing is dropped.

Documents with equal sets take part as one.  Texts without words have an empty set and are linked with
nothing; texts with fewer words than a shingle are one shingle.  Rows with equal or null ids keep their own
row; a component's id is its smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from intakeflow.llm.words import window_hashes, word_hashes
from intakeflow.operators.graph import connected_components
from intakeflow.session import materialise
from intakeflow.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
KEPT_HASHES, SHARED_HASHES = 64, 32  # linked sets share so many of the smallest hashes of their union
LISTED_HASHES, SHARED_LISTED = 32, 12
SKETCHES_AT_ONCE = 1 << 15
SHINGLES_AT_ONCE = 1 << 23
BROADCAST_HASHES = 1 << 20  # about 30 MB
LINKS = "hi binary, lo binary"

Links = Iterator[tuple[np.ndarray, np.ndarray]]


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text as ordered 64-bit hashes, A-Z in lower case."""
    words = word_hashes((text or "").encode().lower().decode())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def sketch_texts(texts: pd.Series, size: int) -> pd.DataFrame:
    """Per text: a key that equal shingle sets share, the size of the set and its smallest hashes."""
    sets = [shingle_set(text, size) for text in texts]
    return pd.DataFrame({
        "node": [xxh3_128_digest(found.tobytes()) if len(found) else None for found in sets],
        "n_shingles": [len(found) for found in sets],
        "sketch": [found[:KEPT_HASHES].view(np.int64) for found in sets],
    })


class Sets:
    """Sets of hashes laid end to end, for counting what one of them shares with all others."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        distinct, self.places = np.unique(values, return_inverse=True)
        self.marks = np.zeros(len(distinct), np.int32)

    def members(self, one: int) -> np.ndarray:
        return self.places[self.starts[one] : self.starts[one] + self.sizes[one]]

    def linked_sets(self, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Which of ``others`` have at least the given Jaccard similarity to set ``one``."""
        size = self.sizes[one]
        near = (100 * np.minimum(self.sizes[others], size) >= percent * np.maximum(self.sizes[others], size))
        found = np.zeros(len(others), bool)
        if near.any():
            chosen = others[near]
            sizes = self.sizes[chosen]
            ends = np.cumsum(sizes)
            inside = np.arange(ends[-1]) + np.repeat(self.starts[chosen] - (ends - sizes), sizes)
            self.marks[self.members(one)] = 1
            shared = np.add.reduceat(self.marks[self.places[inside]], ends - sizes)
            self.marks[self.members(one)] = 0
            found[near] = 100 * shared >= percent * (sizes + size - shared)
        return found


class Sketches:
    """Sketches of one inverted list, each in ascending order and filled up to equal length."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        distinct, places = np.unique(values, return_inverse=True)
        self.ranks = np.full(len(distinct) + 1, -1, np.int32)
        self.places = np.full((len(sizes), sizes.max()), len(distinct))
        self.places[np.arange(sizes.max()) < sizes[:, None]] = places

    def linked_sketches(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` share enough of the union sketch with sketch ``one``."""
        own = self.places[one, : self.sizes[one]]
        self.ranks[own] = np.arange(len(own))
        ranks = self.ranks[self.places[others]]
        self.ranks[own] = -1
        both = ranks >= 0
        before = np.cumsum(both, axis=1)
        in_union = ranks + np.arange(ranks.shape[1]) - before + 1  # place among the hashes of both
        found = (both & (in_union < KEPT_HASHES)).sum(axis=1)
        union = np.minimum(self.sizes[others] + self.sizes[one] - before[:, -1], KEPT_HASHES)
        return KEPT_HASHES * found >= SHARED_HASHES * union


def search_outwards(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Links:
    """Links that join the linked ones of ``count`` members: from each part's first member to the others."""
    left = np.arange(count)
    while len(left) > 1:
        first, left, frontier = left[0], left[1:], [left[0]]
        while frontier and len(left):
            near = linked(frontier.pop(), left)
            if near.any():
                reached, left = left[near], left[~near]
                frontier.extend(reached)
                yield np.repeat(first, len(reached)), reached


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of the rows with one group number each, from batches that are ordered by their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch.column(0).to_numpy()
        if not len(groups):
            continue
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        for start, end in zip(edges, edges[1:]):
            if held and held[-1].column(0)[-1].as_py() != groups[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def group_links(groups: DataFrame, search: Callable[[np.ndarray, np.ndarray], Links]) -> DataFrame:
    """(hi, lo) links found by ``search`` within each cell of (cell long, node binary, hashes array<long>)."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            if len(group) == 1:
                continue
            nodes = group.column("node").combine_chunks()
            hashes = group.column("hashes").combine_chunks()
            for first, other in search(hashes.flatten().to_numpy(), np.diff(hashes.offsets.to_numpy())):
                yield pa.RecordBatch.from_arrays([nodes.take(pa.array(other)), nodes.take(pa.array(first))], ["hi", "lo"])

    spread = groups.select("cell", "node", "hashes").repartition("cell").sortWithinPartitions("cell", "node")
    return spread.mapInArrow(links, LINKS).distinct()


def in_cells(rows: DataFrame, group: str, blocks: F.Column) -> DataFrame:
    """``rows`` with the ``cell`` in which they are compared; rows of ``blocks`` blocks go to a cell per block that they meet."""
    own = F.pmod(F.xxhash64("node"), blocks)
    meets = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    rows = rows.withColumn("own", own).withColumn("other", meets)
    return rows.withColumn("cell", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))


def inverted_lists(sets: DataFrame) -> DataFrame:
    """(value, length, node) of the lists in which linked sets meet, from distinct (node, sketch)."""
    listed = F.slice("sketch", 1, LISTED_HASHES)
    needed = F.ceil(F.size(listed) * (SHARED_LISTED / LISTED_HASHES)).cast("int")
    postings = sets.select("node", needed.alias("needed"), F.explode(listed).alias("value"))
    lengths = postings.groupBy("value").agg(F.count("node").alias("length")).filter("length > 1")
    met = postings.join(lengths, "value").groupBy("node", "needed")
    met = met.agg(F.sort_array(F.collect_list(F.struct("length", "value"))).alias("met"))
    kept = F.slice("met", F.lit(1), F.greatest(F.size("met") - F.col("needed") + 1, F.lit(0)))
    kept = materialise(met.select("node", F.explode(kept).alias("at")).select("node", "at.value"), "postings")
    lists = kept.groupBy("value").agg(F.count("node").alias("length"), F.bit_xor(F.xxhash64("node")).alias("members"))
    lists = lists.filter("length > 1").groupBy("members", "length").agg(F.min("value").alias("value"))
    return kept.join(lists.select("value", "length"), "value")


def sketch_links(sets: DataFrame) -> DataFrame:
    """Links that join all sets whose sketches are alike, from distinct (node, sketch)."""

    def search(values: np.ndarray, sizes: np.ndarray) -> Links:
        sketches = Sketches(values.view(np.uint64), sizes)
        return search_outwards(len(sizes), sketches.linked_sketches)

    lists = inverted_lists(sets).join(sets.withColumnRenamed("sketch", "hashes"), "node")
    return group_links(in_cells(lists, "value", F.floor(F.col("length") / SKETCHES_AT_ONCE) + 1), search)


def confirmed_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all sets of the given similarity, from (cluster, node, hashes) and all hashes in the cluster."""

    def search(values: np.ndarray, sizes: np.ndarray) -> Links:
        whole = Sets(values, sizes)
        return search_outwards(len(sizes), lambda one, others: whole.linked_sets(one, others, percent))

    return group_links(in_cells(sets, "cluster", F.floor(F.col("cluster_hashes") / SHINGLES_AT_ONCE) + 1), search)


def similar_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Per row of ``docs``: its id, the size of its shingle set and its component's smallest id."""
    if not SIMILARITY_PERCENT <= percent <= 100:
        raise ValueError("the sketches find sets with a similarity of 80 percent or more")

    @F.pandas_udf("node binary, n_shingles long, sketch array<long>")
    def sketches_of(texts: pd.Series) -> pd.DataFrame:
        return sketch_texts(texts, shingle_words)

    @F.pandas_udf("array<long>")
    def sets_of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, shingle_words).view(np.int64) for text in texts])

    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marked = named.select("id", F.xxhash64("text").alias("text_hash"), sketches_of("text").alias("found"))
    marked = materialise(marked.select("id", "text_hash", "found.*"), "sketches")
    chosen = [F.min("id").alias("first"), *(F.first(name).alias(name) for name in ("text_hash", "n_shingles", "sketch"))]
    sets = materialise(marked.filter("n_shingles > 0").groupBy("node").agg(*chosen), "sets")

    clusters = connected_components(sketch_links(sets.select("node", "sketch")))
    centres = clusters.select(F.col("lo").alias("node"), F.col("lo").alias("cluster")).distinct()
    members = clusters.select(F.col("hi").alias("node"), F.col("lo").alias("cluster")).unionByName(centres)
    members = materialise(sets.select("node", "text_hash", "n_shingles").join(members, "node"), "clusters")
    members = members.join(members.groupBy("cluster").agg(F.sum("n_shingles").alias("cluster_hashes")), "cluster")
    wanted = members.select("text_hash").distinct()
    if wanted.count() <= BROADCAST_HASHES:  # else all texts are shuffled
        wanted = F.broadcast(wanted)
    texts = named.select(F.xxhash64("text").alias("text_hash"), "text").join(wanted, "text_hash", "left_semi")
    texts = texts.join(members, "text_hash")
    texts = texts.groupBy("node").agg(*(F.first(name).alias(name) for name in ("text", "cluster", "cluster_hashes")))
    links = confirmed_links(texts.select("node", "cluster", "cluster_hashes", sets_of("text").alias("hashes")), percent)
    stars = connected_components(links)

    parts = sets.select("node", "first").join(stars, sets["node"] == stars["hi"], "left")
    parts = parts.select("node", "first", F.coalesce("lo", "node").alias("part"))
    smallest = parts.groupBy("part").agg(F.min("first").alias("smallest"))
    components = parts.join(smallest, "part").select("node", "smallest")
    alone = F.when(F.col("n_shingles") == 0, F.col("id"))
    return marked.join(components, "node", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("smallest", alone).alias("component_id")
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of similar texts, by shingles of four words; the first of each is kept."""
    found = similar_documents(read_table(spark, folder, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
