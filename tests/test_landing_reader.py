"""Reading landing objects: header binding, quoting, malformed lines and line numbers."""

from __future__ import annotations

import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from intakeflow.operators.schema import infer_types
from intakeflow.sources.landing import attach_file_ids, list_objects, read_landing_lines
from intakeflow.sources.tables import PATIENT_LANDING_COLUMNS


def _land(root: str, files: dict[str, str]) -> None:
    for rel, content in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(content)


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path / f"landing-{uuid.uuid4().hex[:8]}")


def test_fields_bind_by_header_name(spark, root):
    _land(root, {
        "patients/intake_month=2024-01/a.csv": "id,x\n1,a\n2,b\n",
        "patients/intake_month=2024-02/b.csv": "X,ID,y\nc,3,z\n",
    })
    rows = read_landing_lines(spark, root, columns=["id", "x", "y"]).orderBy("path", "line_no").collect()
    assert [(r.path, r.intake_month, r.line_no, r.id, r.x, r.y) for r in rows] == [
        ("patients/intake_month=2024-01/a.csv", "2024-01", 1, "1", "a", None),
        ("patients/intake_month=2024-01/a.csv", "2024-01", 2, "2", "b", None),
        ("patients/intake_month=2024-02/b.csv", "2024-02", 1, "3", "c", "z"),
    ]


def test_quoting_spaces_and_malformed_lines(spark, root):
    content = (
        "id,address,name\n"
        '1,"x ""y"", z", Ann \n'          # quoted field with doubled quotes and a comma; padding kept
        '2,"Apt ""12""",\n'               # empty last field
        '3,"unterminated,Bob\n'           # unbalanced quote
        "4,too,many,fields\n"             # too many fields
        "###junk###\n"                    # junk
        ',,\n'                            # all empty
    )
    _land(root, {"patients/intake_month=2024-03/q.csv": content})
    rows = {r.line_no: r for r in read_landing_lines(spark, root, columns=["id", "address", "name"]).collect()}
    assert (rows[1].id, rows[1].address, rows[1].name, rows[1].raw_line) == ("1", 'x "y", z', " Ann ", None)
    assert (rows[2].address, rows[2].name) == ('Apt "12"', "")
    for n in (3, 4, 5):
        assert rows[n].raw_line is not None and rows[n].id is None
    assert rows[6].raw_line is None and rows[6].id == ""


def test_header_only_and_zero_byte_objects(spark, root):
    _land(root, {
        "patients/intake_month=2024-04/h.csv": "id,x\n",
        "patients/intake_month=2024-04/z.csv": "",
        "patients/intake_month=2024-04/d.csv": "id,x\n9,q\n",
    })
    lines = read_landing_lines(spark, root, columns=["id", "x"])
    assert [(r.id, r.x) for r in lines.collect()] == [("9", "q")]
    listed = sorted(r.path for r in list_objects(spark, root).collect())
    assert listed == [f"patients/intake_month=2024-04/{n}.csv" for n in ("d", "h", "z")]


def test_line_numbers_across_file_splits(spark, root):
    """An object read in many splits still gets consecutive line numbers and its own header."""
    lines = ["id,n"] + [f"{i},{'x' * (i % 7)}" for i in range(1, 2001)]
    _land(root, {
        "patients/intake_month=2024-05/big.csv": "\n".join(lines) + "\n",
        "patients/intake_month=2024-05/small.csv": "n,id\nq,77\n",
    })
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        df = read_landing_lines(spark, root, columns=["id", "n"])
        rows = df.filter(F.col("path").endswith("big.csv")).select("line_no", "id").collect()
        small = df.filter(F.col("path").endswith("small.csv")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.line_no, r.id) for r in rows) == [(i, str(i)) for i in range(1, 2001)]
    assert [(r.line_no, r.id, r.n) for r in small] == [(1, "77", "q")]


def test_no_line_is_lost_when_parallelism_changes(spark, root):
    """Files split differently between making the DataFrame and running it; every line still comes back."""
    _land(root, {"patients/intake_month=2024-06/big.csv": "id,n\n" + "".join(f"{i},x\n" for i in range(200_000))})
    _land(root, {f"patients/intake_month=2024-06/s{k}.csv": f"n,id\nq,{k}\n" for k in range(20)})
    name = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(name, "2")
        lines = read_landing_lines(spark, root, columns=["id", "n"])
        spark.conf.set(name, "7")
        assert lines.filter("raw_line is null").agg(F.count_distinct("path", "line_no", "id")).first()[0] == 200_020
    finally:
        spark.conf.unset(name)


def test_generated_code_is_short_enough_for_the_jvm_to_compile(spark, root, capsys):
    _land(root, {"patients/intake_month=2024-01/a.csv": "id,city\n1,Rome\n"})
    capsys.readouterr()
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        lines = read_landing_lines(spark, root)
        for result in (lines, infer_types(lines, PATIENT_LANDING_COLUMNS)):
            result.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # longer methods are only interpreted


def test_lines_stay_where_they_were_read_however_many_objects_there_are(spark, root):
    """Joined in a shuffle, all lines of a large object would go to one task."""
    _land(root, {f"patients/intake_month=2024-01/{k}.csv": f"id\n{k}\n" for k in range(3)})
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if no table were small enough
    try:
        uploads = spark.createDataFrame([(k, f"patients/intake_month=2024-01/{k}.csv") for k in range(3)], "file_id bigint, path string")
        lines = attach_file_ids(read_landing_lines(spark, root, columns=["id"]), uploads)
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.file_id, r.line_no, r.id) for r in lines.collect()) == [(0, 1, "0"), (1, 1, "1"), (2, 1, "2")]
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2
