"""Compression of vectors to a few bytes by a codebook per part, fitted by Lloyd's rounds over cover trees.

Vectors of whole numbers are cut into equal parts.  Each part has a codebook; a part's code is the index of the
nearest entry by squared Euclidean distance, ties going to the lower index.  A codebook starts as the parts of
the vectors with the smallest ids.  Each round assigns all parts and moves every entry to the mean of its
parts, rounded down; unused entries stay.

Parts are not compared with all entries one by one.  Each partition is cut into groups of at most 8,192 vectors,
and each group keeps a cover tree per part: a node has a centre, a radius that covers its members, and children
whose centres are over half that radius apart.  Members lie next to each other, so cumulative sums give the
sum of any subtree at once.  By the triangle inequality, a subtree whose centre is closer to one entry than
to any other by over twice its radius belongs to that entry as a whole.  Only other nodes pass the question
on to their children, and only members of ambiguous leaves are compared exactly.  The trees are built once and
stored; a round reads them and the codebooks, and returns sums per entry.

Vectors that are null or empty, or hold a null, are left out, as are vectors of another length than the one with
the smallest id.  Null ids come last; vectors with equal ids count separately, in the order of their components.
With fewer vectors than entries, codebooks are as small as the table.  If the length can't be divided evenly, the
first parts are one longer.  Distances are exact while components stay below about four million.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.topk import whole_numbers
from intakeflow.session import materialise
from intakeflow.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
VECTORS_PER_TREE = 8192
LEAF_MEMBERS = 16
SLACK = 1e-6  # above the error of square roots, so that ties are always compared exactly
NODE = 5  # numbers per node: centre, first member, end of the members, first child, end of the children
TREES = "array<struct<members: array<int>, nodes: array<int>, radii: array<double>>>"
SUMS = "part int, entry int, place int, total long"


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """From each point to each entry; doubles hold whole numbers up to 2^53 exactly."""
    return (points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)


def places_of(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class CoverTree:
    """Nodes over the rows of ``points``; row 0 of ``nodes`` is the root."""

    def __init__(self, points: np.ndarray, members: np.ndarray, nodes: np.ndarray, radii: np.ndarray):
        self.members, self.nodes, self.radii = members, nodes.reshape(-1, NODE), radii
        self.points, self.centres = points[members], points[self.nodes[:, 0]]
        self.sums = np.concatenate([np.zeros((1, points.shape[1])), np.cumsum(self.points, axis=0)])

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Split from the root down; the first member that no child covers is the next child's centre."""

        def away(rows: np.ndarray, centre: int) -> np.ndarray:
            return np.sqrt(squared_distances(points[rows], points[centre : centre + 1])[:, 0])

        members = np.arange(len(points))
        distances = away(members, 0)
        nodes, radii = [[0, 0, len(points), 0, 0]], []
        for node in nodes:  # children are appended on the way
            centre, start, end, *_ = node
            left, apart = members[start:end].copy(), distances[start:end].copy()
            radii.append(apart.max())
            if len(left) <= LEAF_MEMBERS or not radii[-1]:
                continue
            node[3] = len(nodes)
            while len(left):
                near = apart <= radii[-1] / 2
                stop = start + int(near.sum())
                members[start:stop], distances[start:stop] = left[near], apart[near]
                nodes.append([centre, start, stop, 0, 0])
                start, left = stop, left[~near]
                if len(left):
                    centre = int(left[0])
                    apart = away(left, centre)
            node[4] = len(nodes)
        return cls(points, members, np.array(nodes), np.array(radii))

    def assign(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(first member, end, entry) of ranges that cover all members once."""
        asked = np.zeros(1, np.int64)
        while len(asked):
            apart = np.sqrt(np.maximum(squared_distances(self.centres[asked], entries), 0))
            best = apart.argmin(1)
            closest = apart[np.arange(len(asked)), best]
            apart[np.arange(len(asked)), best] = np.inf
            sure = apart.min(1) > closest + 2 * self.radii[asked] + SLACK
            yield self.nodes[asked[sure], 1], self.nodes[asked[sure], 2], best[sure]
            _, starts, ends, children, last = self.nodes[asked[~sure]].T
            leaves = children == 0
            exact = places_of(starts[leaves], ends[leaves])
            yield exact, exact + 1, squared_distances(self.points[exact], entries).argmin(1)
            asked = places_of(children[~leaves], last[~leaves])

    def sums_by_entry(self, entries: np.ndarray) -> np.ndarray:
        """Per entry the sum of its members and, last, their number."""
        found = np.zeros((len(entries), self.points.shape[1] + 1))
        for starts, ends, chosen in self.assign(entries):
            np.add.at(found, chosen, np.column_stack([self.sums[ends] - self.sums[starts], ends - starts]))
        return found.astype(np.int64)

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance to it) of every point in the original order."""
        chosen = np.empty(len(self.members), np.int64)
        for starts, ends, found in self.assign(entries):
            chosen[places_of(starts, ends)] = np.repeat(found, ends - starts)
        errors = ((self.points - entries[chosen]) ** 2).sum(1)
        order = np.argsort(self.members)
        return chosen[order], errors[order].astype(np.int64)


def parts_of(vectors: pa.ListArray, parts: int) -> list[np.ndarray]:
    """The vectors' parts as matrices of doubles."""
    whole = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return np.array_split(whole, parts, axis=1)


def plant_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """One row per group of vectors: its ``rows`` and their cover ``trees``, a tree per part."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_PER_TREE):
                group = batch.slice(start, VECTORS_PER_TREE)
                trees = [CoverTree.build(points) for points in parts_of(group.column("vector"), parts)]
                trees = [{"members": t.members, "nodes": t.nodes.ravel(), "radii": t.radii} for t in trees]
                kind = pa.list_(pa.struct({"members": pa.list_(pa.int32()), "nodes": pa.list_(pa.int32()), "radii": pa.list_(pa.float64())}))
                rows = pa.ListArray.from_arrays(pa.array([0, len(group)], pa.int32()), group.to_struct_array())
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees], kind)], ["rows", "trees"])

    columns = ", ".join(f"`{name}`: {kind}" for name, kind in vectors.dtypes)
    return materialise(vectors.mapInArrow(plant, f"rows array<struct<{columns}>>, trees {TREES}"), "cover-trees")


def groups_of(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.StructArray, list[CoverTree]]]:
    """(rows, trees) of every stored group."""
    for batch in batches:
        for rows, trees in zip(batch.column("rows"), batch.column("trees")):
            points = parts_of(rows.values.field("vector"), parts)
            fields = [[tree[name].values.to_numpy() for name in ("members", "nodes", "radii")] for tree in trees]
            yield rows.values, [CoverTree(part, *arrays) for part, arrays in zip(points, fields)]


def entry_sums(groups: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Per part, entry and place within it, the sum over all assigned parts; their number stands behind the last place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for _, trees in groups_of(batches, len(codebooks)):
            for total, tree, book in zip(totals, trees, codebooks):
                total += tree.sums_by_entry(book)
        for part, total in enumerate(totals):
            entry, place = np.divmod(np.arange(total.size, dtype=np.int32), total.shape[1])
            columns = np.full(total.size, part, np.int32), entry, place, total.ravel()
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["part", "entry", "place", "total"])

    return groups.mapInArrow(add, SUMS).groupBy("part", "entry", "place").agg(F.sum("total").alias("total"))


def moved(codebooks: list[np.ndarray], sums: DataFrame) -> list[np.ndarray]:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
    for part, entry, place, total in sums.collect():  # as many rows as the codebooks have numbers
        totals[part][entry, place] = total
    used = [total[:, -1:] > 0 for total in totals]
    return [np.where(u, total[:, :-1] // np.maximum(total[:, -1:], 1), book) for u, total, book in zip(used, totals, codebooks)]


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` of (id, vector array<long>, ...) with ``code`` and ``error`` in place of the vector, and the codebooks."""
    if not 0 < entries <= 256:
        raise ValueError("an entry's index has to fit one byte")
    whole = vectors.filter((F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
    first = whole.select("vector", F.size("vector").alias("length")).orderBy(F.asc_nulls_last(whole["id"]), "vector").limit(entries)
    first = first.collect()
    length = first[0].length if first else 0
    start = np.array([row.vector for row in first if row.length == length], np.float64, ndmin=2)
    codebooks = np.array_split(start, parts, axis=1)
    groups = plant_trees(whole.filter(F.size("vector") == length), parts)
    for _ in range(rounds):
        codebooks = [book.astype(np.float64) for book in moved(codebooks, entry_sums(groups, codebooks))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, trees in groups_of(batches, parts):
            codes, errors = zip(*(tree.codes(book) for tree, book in zip(trees, codebooks)))
            texts = [bytes(code).hex() for code in np.column_stack(codes).astype(np.uint8)]
            batch = pa.RecordBatch.from_struct_array(rows).drop_columns(["vector"])
            yield batch.append_column("code", pa.array(texts)).append_column("error", pa.array(sum(errors)))

    columns = [f"`{name}` {kind}" for name, kind in vectors.dtypes if name != "vector"]
    return groups.mapInArrow(encode, ", ".join([*columns, "code string", "error long"])), codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """Digest of all numbers in the codebooks, joined by commas."""
    return sha256(",".join(str(int(x)) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all embeddings, with the summed error of their label."""
    embeddings = read_table(spark, folder, "embeddings")
    found, codebooks = compress(whole_numbers(embeddings, keep=["label"]))
    found = materialise(found, "codes")
    labels = found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return found.join(labels, found["label"].eqNullSafe(labels["of_label"])).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
