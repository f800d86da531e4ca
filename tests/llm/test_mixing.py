"""Source targets, uses and training order of the mix."""

from __future__ import annotations

from collections import defaultdict

import pytest

from intakeflow.llm import mixing


def plain_targets(sizes):
    """Targets by sharing again and again what is above a source's limit."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: (5, 2, 1)[number % 3] for number, name in enumerate(names)}
    target, open_names = {}, set(names)
    rest = 1.5 * sum(sizes.values())
    while open_names:
        level = rest / sum(weight[name] for name in open_names)
        full = {name for name in open_names if level * weight[name] > 2 * sizes[name]}
        if not full:
            return target | {name: level * weight[name] for name in open_names}
        target |= {name: 2.0 * sizes[name] for name in full}
        rest -= sum(2 * sizes[name] for name in full)
        open_names -= full
    return target


def check(mixed):
    rows = mixed.collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        assert row.size == len((row.text or "").encode().split()) and 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
    want = plain_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(want[row.source])
    assert all(abs(taken[name] - want[name]) <= 1 for name in sizes)
    return rows


def test_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    first = check(mixing.mix_sources(docs))
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in first) == sorted((r.doc_id, r.taken) for r in again)


def test_documents_come_in_order_of_first_use(spark, data_root):
    rows = mixing.document_mix(spark, f"{data_root}/sf0.01").collect()
    first = [row.positions[0] if row.positions else 2 for row in rows]
    assert first == sorted(first) and first[0] < 0.01
    assert all(bool(row.positions) == (row.taken > 0) for row in rows)


def test_odd_sources(documents):
    rows = [(n, "w " * (n % 7), "abc"[n % 3] if n % 5 else None) for n in range(90)]
    rows += [(1, "same row", "a")] * 3 + [(None, "x y z", "é"), (200, None, "empty"), (201, "v " * 5000, "b")]
    check(mixing.mix_sources(documents(rows)))


def test_training_order(documents):
    docs = documents([(n, f"a{n} b{n} c{n}", "pq"[n % 2]) for n in range(400)])
    mixed = mixing.mix_sources(docs)
    rows = mixing.training_order(mixed).select("text", "source", "use.position").collect()
    positions = [row.position for row in rows]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] < 1
    assert sum(len(row.text.split()) for row in rows) == sum(row.taken for row in mixed.collect())
    early = sum(row.source == "p" for row in rows if row.position < 0.5) / sum(row.source == "p" for row in rows)
    assert early == pytest.approx(0.625, abs=0.02)  # the integral of a weight that falls from 1.5 to 0.5


def test_empty_table(documents):
    assert mixing.mix_sources(documents([])).count() == 0
