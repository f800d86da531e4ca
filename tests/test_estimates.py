"""Approximate reports stay within their stated error on the test tables."""

from __future__ import annotations

import os

from intakeflow.operators import reports
from intakeflow.operators.cleanse import cleanse_people
from intakeflow.plans.uploads import raw_rows


def test_expense_quantiles_within_rank_error(spark, sf001):
    raw = raw_rows(spark, sf001, trace=False)
    exact = {}
    for r in raw.select("state", "healthcare_expenses").collect():
        if r.healthcare_expenses is not None:
            exact.setdefault(r.state, []).append(r.healthcare_expenses)
    got = reports.expense_quantiles(raw).collect()
    assert {r.state for r in got} == set(exact)
    for r in got:
        vals = sorted(exact[r.state])
        n = len(vals)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n
