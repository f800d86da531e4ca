"""Vector codes against plain rounds that compare every part with every entry."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from intakeflow.llm import codebooks

TABLE = "vec_id long, embedding array<float>, label int"


def plain_codes(vectors, entries, rounds=4, parts=4):
    """(codes, errors, codebooks) of integer vectors that are ordered by id"""
    books, codes, errors = [], [], []
    for part in np.array_split(vectors, parts, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            apart = ((part[:, None] - book[None]) ** 2).sum(2)
            chosen = apart.argmin(1)
            for entry in range(len(book)):
                if step < rounds and (chosen == entry).any():
                    book[entry] = part[chosen == entry].sum(0) // (chosen == entry).sum()
        books.append(book)
        codes.append(chosen)
        errors.append(apart.min(1))
    return ["".join(f"{code:02x}" for code in row) for row in zip(*codes)], sum(errors).tolist(), books


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in clusters, with copies, ties and outliers."""
    chance = np.random.default_rng(4)
    centres = chance.integers(-500, 500, (12, 10))
    near = centres[chance.integers(0, 12, 1500)] + chance.integers(-20, 21, (1500, 10))
    return np.concatenate([near, near[:200], chance.integers(-2, 3, (200, 10)), chance.integers(-9000, 9000, (30, 10))])


@pytest.mark.parametrize(("count", "entries"), [(1930, 40), (1930, 256), (30, 256), (1, 4)])
def test_codes_equal_plain_rounds(spark, vectors, count, entries):
    rows = [(n, vector.tolist(), f"v{n}") for n, vector in enumerate(vectors[:count])]
    table = spark.createDataFrame(rows, "id long, vector array<long>, code_name string").repartition(3)
    found, books = codebooks.compress(table, entries=entries)
    codes, errors, want = plain_codes(vectors[:count], entries)
    assert all((book == plain).all() for book, plain in zip(books, want))
    got = sorted(found.collect())
    assert [tuple(row) for row in got] == [(n, f"v{n}", codes[n], errors[n]) for n in range(count)]


def test_subtrees_are_assigned_whole(vectors):
    tree = codebooks.CoverTree.build(vectors.astype(float))
    for node, (centre, start, end, child, last) in enumerate(tree.nodes):
        apart = np.sqrt(((vectors[tree.members[start:end]] - vectors[centre]) ** 2).sum(1))
        assert apart.max() <= tree.radii[node] + 1e-9
        if child:
            assert tree.nodes[child, 1] == start and tree.nodes[last - 1, 2] == end
    ranges = [(start, end) for found in tree.assign(vectors[::150].astype(float)) for start, end, _ in zip(*found)]
    assert sorted(place for start, end in ranges for place in range(start, end)) == list(range(len(vectors)))
    assert max(end - start for start, end in ranges) > 50


def test_embeddings_with_odd_rows(spark, tmp_path):
    chance = np.random.default_rng(1)
    rows = [(n, chance.normal(size=8).tolist(), n % 3 or None) for n in range(50)]
    odd = [(60, None, 1), (61, [None] * 8, 1), (62, [float("nan")] * 8, 1), (63, [float("inf")] * 8, 1), (64, [], 1), (65, [1.0], 1)]
    twins = [(7, rows[7][1], 5), (None, rows[8][1], None)]
    spark.createDataFrame(rows + odd + twins, TABLE).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = codebooks.embedding_codes(spark, str(tmp_path)).collect()
    kept = sorted(rows + twins, key=lambda row: (row[0] is None, row[0] or 0))
    vectors = np.array([np.floor(np.array(vector, np.float32).astype(float) * 1024) for _, vector, _ in kept], np.int64)
    codes, errors, books = plain_codes(vectors, 256)
    by_label = {label: sum(e for e, row in zip(errors, kept) if row[2] == label) for _, _, label in kept}
    digest = sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    want = [(row[0], code, error, by_label[row[2]], digest) for row, code, error in zip(kept, codes, errors)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_an_empty_table(spark):
    found, _ = codebooks.compress(spark.createDataFrame([], "id long, vector array<long>"))
    assert found.collect() == []
