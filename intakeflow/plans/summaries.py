"""Jobs over converted rows that work from small summaries, or store the rows for two kinds of filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.functions.text import patient_key
from intakeflow.operators import summaries
from intakeflow.operators.mapping import apply_mapping, rules_from_table
from intakeflow.session import new_work_dir
from intakeflow.sources.tables import read_table
from intakeflow.sources.uploads import intake_tables, parseable, upload_lines


def raw_with_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the current uploads, converted, with their upload and intake month."""
    lines = parseable(upload_lines(*intake_tables(spark, folder)))
    return apply_mapping(lines, rules_from_table(read_table(spark, folder, "mapping_rules")), keep=["file_id", "path", "intake_month"])


def returning_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated patients kept, lost and gained between any two intake months, from one stored summary per month."""
    path = new_work_dir(spark, "patient-summaries")
    keyed = raw_with_source(spark, folder).select("intake_month", patient_key("id").alias("key"))
    summaries.key_summaries(keyed, "intake_month", "key").write.parquet(path)
    return summaries.compare_months(spark.read.parquet(path))


def value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each upload's healthcare expenses are from those of all earlier months."""
    rows = raw_with_source(spark, folder)
    return summaries.drift_from_earlier(rows, ["file_id", "path"], "intake_month", "healthcare_expenses")


def clustered_raw_layout(spark: SparkSession, folder: str, files: int = 64) -> DataFrame:
    """Raw stored so that a filter on state and a filter on birth date each skip most files, and read back."""
    rows = raw_with_source(spark, folder).drop("file_id", "path", "intake_month")
    path = new_work_dir(spark, "raw-clustered")
    cells = summaries.spread_in_grid(rows, "birth_date", "state", files)
    cells.repartition("cell").sortWithinPartitions("cell", "state", "birth_date").write.partitionBy("cell").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)
