"""Keyed history and identity clusters against brute-force Python on small made-up rows."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from intakeflow.operators import graph
from intakeflow.sources.tables import PATIENT_RAW_SCHEMA

VALUE_COLUMNS = [c for c, _ in PATIENT_RAW_SCHEMA if c != "id"]
SCHEMA = ", ".join(["file_id bigint", "line_no int"] + [f"{c} {t}" for c, t in PATIENT_RAW_SCHEMA])


def _lines(spark, n=300, seed=7):
    """Made-up raw lines: few keys (one hot), repeats, corrections, blank and padded ids, NULLs."""
    rng = random.Random(seed)
    ids = ["A", " a ", "b", "B", "c", "", None, "hot", "hot", "hot", "hot"]
    rows = []
    for file_id in range(1, 9):
        for line_no in range(1, n // 8 + 1):
            values = {c: None for c, _ in PATIENT_RAW_SCHEMA}
            values["id"] = rng.choice(ids)
            values["suffix"] = rng.choice([None, "Jr.", "III"])
            values["state"] = rng.choice(["X", "Y"])
            values["healthcare_expenses"] = rng.choice([None, 1.5, 2.5])
            values["postal_code"] = rng.choice([None, 2134])
            values["social_sec_num"] = rng.choice([None, "000-00-0000", "111", "222", "333"])
            values["drivers"] = rng.choice([None, "D1", "D2", "D3"])
            values["passport"] = rng.choice([None, "P1", "P9"])
            rows.append((file_id, line_no, *[values[c] for c, _ in PATIENT_RAW_SCHEMA]))
    return rows, spark.createDataFrame(rows, SCHEMA)


def _key(v):
    if v is None:
        return None
    k = v.strip(" ").lower()
    return k or None


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_identity_clusters_match_union_find(spark, seed):
    rows, df = _lines(spark, seed=seed)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    names = [c for c, _ in PATIENT_RAW_SCHEMA]
    for r in rows:
        v = dict(zip(names, r[2:]))
        nodes = []
        if _key(v["id"]):
            nodes.append(("k", _key(v["id"])))
        if v["social_sec_num"] is not None and v["social_sec_num"] != "000-00-0000":
            nodes.append(("s", v["social_sec_num"]))
        if v["drivers"] is not None:
            nodes.append(("d", v["drivers"]))
        if v["passport"] is not None:
            nodes.append(("p", v["passport"]))
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            union(nodes[0], n)
    keys = [n for n in parent if n[0] == "k"]
    members = {}
    for k in keys:
        members.setdefault(find(k), []).append(k[1])
    want = {k[1]: (min(members[find(k)]), len(members[find(k)])) for k in keys}
    got = {r.id: (r.cluster_id, r.cluster_keys) for r in graph.identity_clusters(df.drop("file_id", "line_no")).collect()}
    assert got == want


def test_long_chain_converges(spark):
    """60 keys chained through keyless rows (SSN to licence) end in one cluster."""
    names = [c for c, _ in PATIENT_RAW_SCHEMA]
    rows = []
    for i in range(60):
        key_row = {c: None for c in names}
        key_row.update(id=f"k{i:03d}", social_sec_num=f"s{i}", drivers=f"d{i - 1}" if i else None)
        bridge = {c: None for c in names}
        bridge.update(social_sec_num=f"s{i}", drivers=f"d{i}")
        rows += [tuple(key_row[c] for c in names), tuple(bridge[c] for c in names)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in PATIENT_RAW_SCHEMA))
    out = graph.identity_clusters(df).agg(
        F.countDistinct("cluster_id").alias("n"), F.max("cluster_keys").alias("m"), F.min("cluster_id").alias("c")
    ).first()
    assert (out.n, out.m, out.c) == (1, 60, "k000")
