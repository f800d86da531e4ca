"""Writers, catalog registration and the shape of the clean job's plan."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from intakeflow.operators import catalog, sinks
from intakeflow.operators.cleanse import cleanse_people
from intakeflow.plans.intake import read_raw, raw_schema
from intakeflow.operators.mapping import PATIENT_RULES
from intakeflow.session import new_work_dir


def _rows(spark, n, start=0):
    return spark.range(start, start + n).select(F.col("id").cast("string").alias("id"), (F.col("id") % 3).alias("g"))


def test_overwrite_keeps_old_rows_when_new_result_fails(spark):
    path = new_work_dir(spark, "t-overwrite")
    sinks.overwrite_parquet(_rows(spark, 10), path)
    failing = _rows(spark, 5).withColumn("g", F.when(F.col("g") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("g")))
    with pytest.raises(Exception):
        sinks.overwrite_parquet(failing, path)
    assert spark.read.parquet(path).count() == 10
    assert sinks.overwrite_parquet(_rows(spark, 4, 100), path).count() == 4


def test_overwrite_puts_the_old_folder_back_when_the_swap_fails(spark):
    path = new_work_dir(spark, "t-swap")
    sinks.overwrite_parquet(_rows(spark, 10), path)
    with pytest.raises(Exception, match="missing"):
        sinks.replace_folder(spark, f"{path}-missing", path)
    assert spark.read.parquet(path).count() == 10
    assert sinks.overwrite_parquet(spark.read.parquet(path).limit(3), path).count() == 3


def test_append_keeps_earlier_rows(spark):
    path = new_work_dir(spark, "t-append")
    sinks.append_parquet(_rows(spark, 3), path)
    sinks.append_parquet(_rows(spark, 3), path)
    assert spark.read.parquet(path).count() == 6


def test_publish_formats_gives_equal_copies(spark):
    root = new_work_dir(spark, "t-publish")
    out = sinks.publish_formats(_rows(spark, 7), root, ["parquet", "orc"])
    counts = {r.format: r["count"] for r in out.groupBy("format").count().collect()}
    assert counts == {"parquet": 7, "orc": 7}
    again = sinks.publish_formats(_rows(spark, 2), root, ["parquet", "orc"])
    assert again.count() == 4


def test_delta_without_connector_writes_nothing(spark):
    if sinks.delta_available(spark):
        pytest.skip("a Delta connector is installed")
    path = new_work_dir(spark, "t-delta")
    with pytest.raises(sinks.DeltaUnavailable):
        sinks.overwrite_delta(_rows(spark, 2), path)
    assert not os.path.exists(path)
    with pytest.raises(sinks.DeltaUnavailable):
        sinks.read_delta(spark, path)


def test_save_table_twice_replaces(spark):
    db = f"t_{uuid.uuid4().hex[:8]}"
    sinks.save_table(_rows(spark, 5), db, "people")
    assert sinks.save_table(_rows(spark, 5), db, "people").count() == 5


def test_save_table_over_a_leftover_folder(spark):
    db = f"t_{uuid.uuid4().hex[:8]}"
    sinks.ensure_database(spark, db)
    location = spark.catalog.getDatabase(db).locationUri
    _rows(spark, 9).write.parquet(f"{location}/people")
    for _ in range(2):
        assert sinks.save_table(_rows(spark, 5), db, "people").count() == 5
        assert spark.catalog.getTable(f"{db}.people").tableType == "MANAGED"


def test_read_raw_of_missing_folder_is_empty_with_schema(spark):
    df = read_raw(spark, new_work_dir(spark, "t-missing"))
    assert df.count() == 0 and df.schema.simpleString() == spark.createDataFrame([], raw_schema(PATIENT_RULES)).schema.simpleString()


def test_register_and_refresh_partitions(spark, tmp_path):
    root = str(tmp_path / "landing")
    for month, body in (("2024-01", "id,x\n1,a\n"), ("2024-02", "ID,X\n2,b\n")):
        os.makedirs(f"{root}/patients/intake_month={month}")
        with open(f"{root}/patients/intake_month={month}/o.csv", "w") as fh:
            fh.write(body)
    db = f"t_{uuid.uuid4().hex[:8]}"
    table = catalog.register_table(spark, root, db, "test", [("id", "bigint"), ("x", "string")])
    assert table == f"{db}.test_patients"
    assert sorted((r.id, r.x, r.intake_month) for r in catalog.scan_table(spark, table).collect()) == [
        (1, "a", "2024-01"), (2, "b", "2024-02"),
    ]
    os.makedirs(f"{root}/patients/intake_month=2024-03")
    with open(f"{root}/patients/intake_month=2024-03/o.csv", "w") as fh:
        fh.write("x,id\nc,3\n")
    assert catalog.scan_table(spark, table).count() == 2
    catalog.refresh_partitions(spark, table)
    assert catalog.scan_table(spark, table).count() == 3
    with pytest.raises(ValueError):
        catalog.table_name("bad-prefix")


def test_cleanse_plan_is_one_native_stage(spark):
    path = new_work_dir(spark, "t-plan")
    spark.createDataFrame([], raw_schema(PATIENT_RULES)).write.parquet(path)
    plan = cleanse_people(read_raw(spark, path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    read_schema = plan[plan.index("ReadSchema: struct<"):].split("\n")[0]
    assert sorted(f.split(":")[0] for f in read_schema[len("ReadSchema: struct<"):].rstrip(">").split(",")) == sorted(
        ["id", "birth_date", "first_name", "surname", "social_sec_num", "suffix"]
    )
