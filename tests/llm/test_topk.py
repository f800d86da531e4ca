"""Top-k search against scoring every pair."""

from __future__ import annotations

import math
import random

import pytest

from intakeflow.llm import topk


def plain_best(vectors, queries, count):
    for query_id, query in queries:
        scored = [(-sum(a * b for a, b in zip(query, v)), n) for n, v in vectors if n != query_id and len(v) == len(query)]
        for rank, (score, number) in enumerate(sorted(scored)[:count], 1):
            yield query_id, rank, number, -score


def usable(rows):
    for number, vector in rows:
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            yield number, [math.floor(1024 * x) for x in vector]


def test_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = list(usable(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()))
    got = sorted(map(tuple, topk.embedding_neighbours(spark, folder).collect()))
    assert got == sorted(plain_best(rows, [row for row in rows if row[0] % 100 == 0], 10))


@pytest.mark.parametrize("per_block", [8192, 20])
def test_ties_and_odd_vectors(spark, monkeypatch, per_block):
    monkeypatch.setattr(topk, "VECTORS_PER_BLOCK", per_block)
    chance = random.Random(1)
    rows = [(n, [chance.choice([-0.5, 0.0, 0.25]) for _ in range(3)]) for n in range(150)]
    rows += [(200, None), (201, []), (202, [None, 1.0, 1.0]), (203, [math.nan, 1.0, 1.0]), (204, [math.inf, 0.0, 0.0]), (205, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = topk.whole_numbers(table)
    known = list(usable(rows))
    got = topk.top_k(vectors.filter("id % 10 = 0"), vectors, 7)
    assert sorted(map(tuple, got.collect())) == sorted(plain_best(known, [row for row in known if row[0] % 10 == 0], 7))


def test_fewer_vectors_than_wanted(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    vectors = topk.whole_numbers(table)
    assert sorted(map(tuple, topk.top_k(vectors, vectors).collect())) == [(0, 1, 1, 2 * 1024**2), (1, 1, 0, 2 * 1024**2)]
    assert topk.top_k(vectors.limit(0), vectors).count() == 0
