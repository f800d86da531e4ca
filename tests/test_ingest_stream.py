"""Incremental ingest scenarios on a small made-up landing folder."""

from __future__ import annotations

import os
import time

import pytest

from intakeflow.operators.mapping import Rule
from intakeflow.plans.intake import read_raw
from intakeflow.session import new_work_dir

RULES = [Rule("id", "string", "id", "string"), Rule("n", "long", "n", "bigint")]


def _put(root, rel, text, age_days=0):
    path = os.path.join(root, "patients", rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    t = time.time() - age_days * 86400
    os.utime(path, (t, t))


def test_few_lines_are_numbered_like_many(spark):
    from intakeflow.sources.landing import number_few_lines, number_lines, scan_text

    root = new_work_dir(spark, "t-landing")
    _put(root, "intake_month=2024-01/a.csv", "id,n\na,1\na,1\n\nb,2\n")
    _put(root, "intake_month=2024-02/b c.csv", "N,other,ID\n3,x,c\n")
    _put(root, "intake_month=2024-02/header only.csv", "id,n\n")
    columns = ["path", "intake_month", "line_no", "header", "line", "_width", "_places"]
    few, many = (
        sorted(tuple(r) for r in number(scan_text(spark, root), root, ["id", "n"]).select(columns).collect())
        for number in (number_few_lines, number_lines)
    )
    assert few == many and len(few) == 8
