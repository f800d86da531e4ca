"""Estimates from summaries against exact results, and the files that filters read."""

from __future__ import annotations

import random

import numpy as np
import pytest

from intakeflow.operators import summaries


def test_months_are_compared_from_summaries(spark):
    chance = random.Random(2)
    keys = {f"2024-{month:02}": {f"k{chance.randrange(9000)}" for _ in range(200 * month**2)} for month in range(1, 8)}
    rows = [(month, key) for month, found in keys.items() for key in found] * 2 + [("2024-01", None), (None, "k1"), ("2024-08", None)]
    stored = summaries.key_summaries(spark.createDataFrame(rows, "month string, key string").repartition(5), "month", "key")
    again = summaries.key_summaries(spark.createDataFrame(rows[:50], "month string, key string"), "month", "key")
    found = summaries.compare_months(stored.unionByName(again)).collect()
    assert {(row.from_month, row.to_month) for row in found} == {(a, b) for a in keys for b in keys if a < b}
    for row in found:
        a, b = keys[row.from_month], keys[row.to_month]
        for name, exact in {"from_keys": a, "to_keys": b, "kept": a & b, "lost": a - b, "gained": b - a}.items():
            assert abs(row[name] - len(exact)) <= 0.02 * len(exact) + 0.001 * len(a | b)


def test_drift_is_the_largest_difference(spark):
    chance = np.random.default_rng(3)
    uploads = {  # (upload, month): amounts
        (1, "2024-01"): chance.lognormal(8, 1, 9000), (2, "2024-01"): chance.lognormal(8, 1, 40), (3, "2024-02"): chance.lognormal(8, 1, 5000),
        (4, "2024-02"): 100 * chance.lognormal(8, 1, 700), (5, "2024-03"): np.full(30, 2000.0), (6, "2024-03"): np.array([-1.0]),
        (7, "2024-03"): np.round(chance.lognormal(8, 1, 3000), -3),
    }
    rows = [(*upload, float(value)) for upload, values in uploads.items() for value in values]
    rows += [(8, "2024-03", None), (9, None, 5.0)]
    table = spark.createDataFrame(rows, "file_id long, month string, cost double")
    found = {row.file_id: row for row in summaries.drift_from_earlier(table, ["file_id"], "month", "cost").collect()}
    assert set(found) == {3, 4, 5, 6, 7}
    for (number, month), values in uploads.items():
        before = [amounts for (_, other), amounts in uploads.items() if other < month]
        if before:
            before = np.sort(np.concatenate(before))
            at = np.union1d(values, before)
            shares = [np.searchsorted(np.sort(part), at, side="right") / len(part) for part in (values, before)]
            row = found[number]
            assert (row.expense_rows, row.earlier_rows) == (len(values), len(before))
            assert row.rank_difference == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=0.02)


def test_filters_on_either_column_read_few_files(spark):
    chance = random.Random(4)
    rows = [
        ("big" if chance.random() < 0.19 else chance.choice([None, *(f"s{n}" for n in range(30))]), f"{chance.randrange(1930, 2020)}-01-01", n % 50)
        for n in range(6000)
    ]
    table = spark.createDataFrame(rows, "state string, born string, n int")
    cells = summaries.spread_in_grid(table, "born", "state", 64).collect()
    assert sorted(map(str, (row[:3] for row in cells))) == sorted(map(str, rows))
    files = {}
    for row in cells:
        files.setdefault(row.cell, []).append(row)
    assert len(files) == 64 and max(map(len, files.values())) <= 2 * 6000 / 64
    for name in ("state", "born"):
        ranges = [(min(known), max(known)) for part in files.values() if (known := [row[name] for row in part if row[name]])]
        values = {row[name] for row in cells if row[name]}
        assert sum(low <= value <= high for value in values for low, high in ranges) <= len(values) * 64 / 3


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "file_id long, month string, key string, cost double")
    assert summaries.compare_months(summaries.key_summaries(empty, "month", "key")).count() == 0
    assert summaries.drift_from_earlier(empty, ["file_id"], "month", "cost").count() == 0
    assert summaries.spread_in_grid(empty, "month", "key", 64).count() == 0
