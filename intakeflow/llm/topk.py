"""Exact search for the vectors with the highest inner products, by the threshold algorithm.

Within a block of vectors there is a list per dimension, sorted by that component.  A query walks all lists
at once from the end that suits its sign, and scores every vector it meets.  A vector not met yet can score
no more than the components at which the lists stand would give together, so the walk ends when that bound
is below the kth best score.  It doubles its depth with each step.

Vectors are dealt into blocks of bounded size, and each block is sorted once.  The queries, which are far fewer,
are copied to every block and stream through it; the best of the blocks are ranked.  Scores are integers, ties
go to the smaller id.

Vectors that are null or empty, or have a null component, take no part; queries meet vectors of their own
length.  Rows with equal ids count as separate vectors, but a query never meets its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.sources.tables import read_table

BEST = 10
VECTORS_PER_BLOCK = 8192
SCALE = 1024
MATCH = "query_id long, vec_id long, score long"
VECTOR, QUERY = 0, 1


class SortedLists:
    """A block of vectors with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")

    def best(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``count`` best vectors but the query's own, best first."""
        up, down = np.flatnonzero(query < 0), np.flatnonzero(query >= 0)
        total, depth = len(self.ids), 4 * count
        met = self.ids == query_id  # never scored
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while True:
            depth = min(depth, total)
            new = np.zeros(total, bool)
            new[self.order[:depth, up]] = True
            new[self.order[total - depth :, down]] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.vectors[new] @ query])
            first = np.lexsort((rows, -scores))[:count]
            rows, scores = rows[first], scores[first]
            bound = self.vectors[self.order[depth - 1, up], up] @ query[up]
            bound += self.vectors[self.order[total - depth, down], down] @ query[down]
            if depth == total or len(rows) == count and scores[-1] > bound:
                return self.ids[rows], scores
            depth *= 2


def matches(lists: SortedLists, queries: pa.RecordBatch, count: int) -> pa.RecordBatch:
    """The best vectors of a block for each query."""
    numbers = queries.column("id").to_numpy()
    ids, scores = zip(*(lists.best(number, query, count) for number, query in zip(numbers, matrix(queries))))
    columns = np.repeat(numbers, list(map(len, ids))), np.concatenate(ids), np.concatenate(scores)
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])


def matrix(rows: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, which have one length."""
    return rows.column("vector").flatten().to_numpy().reshape(rows.num_rows, -1)


def top_k(queries: DataFrame, vectors: DataFrame, count: int = BEST) -> DataFrame:
    """(query_id, rank, vec_id, score) from two frames of (id long, vector array<long>)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, lists = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(name).to_numpy() for name in ("length", "block", "kind")])
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                *own, kind = keys[start].tolist()
                part = batch.slice(start, end - start)
                if own != block:
                    block, parts, lists = own, [], None
                if kind == VECTOR:
                    parts.append((part.column("id").to_numpy(), matrix(part)))
                elif parts or lists:
                    if parts:
                        lists, parts = SortedLists(*map(np.concatenate, zip(*parts))), []
                    yield matches(lists, part, count)

    blocks = vectors.count() // VECTORS_PER_BLOCK + 1

    def dealt(frame: DataFrame, kind: int, block: Column) -> DataFrame:
        usable = (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()) & F.col("id").isNotNull()
        length = F.size("vector").alias("length")
        return frame.filter(usable).select(length, block.alias("block"), F.lit(kind).alias("kind"), "id", "vector")

    own = dealt(vectors, VECTOR, F.pmod(F.xxhash64("id"), F.lit(blocks)))
    asked = dealt(queries, QUERY, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))))
    met = own.unionByName(asked).repartition("length", "block").sortWithinPartitions("length", "block", "kind")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.mapInArrow(search, MATCH)
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def whole_numbers(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", keep: list[str] = ()
) -> DataFrame:
    """(id, vector) and the columns in ``keep``, with each component scaled and rounded down; vectors with a component that is not finite are left out."""
    vector = F.col(vector_column).cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x * SCALE).cast("long"))
    return vectors.filter(~odd).select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"), *keep)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = whole_numbers(read_table(spark, folder, "embeddings"))
    return top_k(vectors.filter(F.col("id") % 100 == 0), vectors)
