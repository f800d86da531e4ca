"""Golden records, likely duplicates and the research extract against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random

import pytest

from intakeflow.functions.dates import parse_day
from intakeflow.operators import graph
from intakeflow.operators.deidentify import deidentify
from intakeflow.sources.tables import PATIENT_RAW_COLUMNS, raw_ddl
from intakeflow.sources.uploads import nth_upload_id


def patients(spark, rows):
    """Made-up patients from dicts; columns not given are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in PATIENT_RAW_COLUMNS) for r in rows], raw_ddl())


def lines(spark, rows):
    data = [(1, n, *[r.get(c) for c in PATIENT_RAW_COLUMNS]) for n, r in enumerate(rows)]
    return spark.createDataFrame(data, f"file_id bigint, line_no int, {raw_ddl()}")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_golden_record_takes_the_last_known_value_of_a_linked_group(spark):
    rows = [
        {"id": "A", "social_sec_num": "1", "city": "old", "lat": 1.0},
        {"id": None, "social_sec_num": "1", "drivers": "D", "city": "new"},
        {"id": " b ", "drivers": "D", "social_sec_num": "000-00-0000", "suffix": "null"},
        {"id": "c", "social_sec_num": "000-00-0000"},
        {"passport": "keyless"}, {},
    ]
    got = {r.cluster_id: r for r in graph.golden_records(lines(spark, rows)).collect()}
    assert set(got) == {"a", "c"}
    a = got["a"]
    assert (a.cluster_keys, a.lines, a.social_sec_num, a.city, a.lat, a.suffix, a.drivers) == (2, 3, "1", "new", 1.0, "null", "D")
    assert (got["c"].cluster_keys, got["c"].lines, got["c"].social_sec_num) == (1, 1, None)


def test_extract_withholds_small_groups_and_keys_pseudonyms(spark):
    rows = [{"id": f"a{n}", "birth_date": "1987-05-05", "gender": "fF"[n % 2], "healthcare_coverage": 1.0 * n} for n in range(5)]
    rows += [{"id": f"b{n}", "birth_date": "never", "gender": "M", "state": "X"} for n in range(4)]
    got = deidentify(patients(spark, rows), "secret").collect()
    assert {(r.birth_decade, r.gender, r.state) for r in got} == {(1980, "F", None)}
    want = {hmac.new(b"secret", r["id"].encode(), hashlib.sha256).hexdigest(): r["healthcare_coverage"] for r in rows[:5]}
    assert {r.pseudonym: r.healthcare_coverage for r in got} == want
    with pytest.raises(ValueError):
        deidentify(patients(spark, rows), "")


def test_days(spark):
    texts = ["1987-02-28", "12/31/1999", "1987-02-30", "13/01/1999", "0000-01-01", " 1987-02-28", "1987-02-28\n", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day("t")).collect()
    assert [r[0] for r in got] == [dt.date(1987, 2, 28), dt.date(1999, 12, 31)] + [None] * 7


def test_nth_upload(spark):
    ids = sorted([-5, -(1 << 62), 0, 3, 3, 70_000, (1 << 62) + 1, (1 << 62) + 2])
    files = spark.createDataFrame([(i,) for i in ids], "file_id bigint")
    assert [nth_upload_id(files, n + 1) for n in range(len(ids))] == ids
