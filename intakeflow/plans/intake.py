"""The intake pipeline over a landing folder: crawl and register, convert to raw, cleanse and publish.

    landing CSV objects --crawl--> catalog table --convert--> raw (Snappy Parquet, append)
    raw --cleanse (full refresh)--> clean/<format> (overwrite) --> audits

Each step takes paths and names as arguments and returns DataFrames.  The conversion scans the
landing objects once: the parsed lines are stored in the shared work folder, and both the typed raw rows
and the quarantined malformed lines are written from there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.functions.numbers import normalise_type
from intakeflow.operators.audit import distinct_value_count
from intakeflow.operators.catalog import crawl, register_table, table_lines
from intakeflow.operators.cleanse import cleanse_people
from intakeflow.operators.mapping import PATIENT_RULES, Rule, apply_mapping, keep_new_columns
from intakeflow.operators.sinks import append_parquet, publish_formats, read_format, save_table
from intakeflow.session import materialise, passing_stages
from intakeflow.sources.landing import attach_file_ids
from intakeflow.sources.tables import CLEAN_COLUMNS, LANDING_PREFIX

CRAWL_SCHEMA = "column_name string, position int, data_type string, is_partition boolean"
# Where a row came from: the landing object, its upload and the line.
SOURCE_LINE = {"path": "string", "file_id": "bigint", "line_no": "int"}
QUARANTINE_COLUMNS = ["file_id", "path", "line_no", "raw_line"]


def crawl_and_register(spark: SparkSession, root: str, current: DataFrame, database: str, prefix: str,
                       base: str = LANDING_PREFIX) -> tuple[str, DataFrame]:
    """Crawl the landing folder, (re)register ``<prefix>_<base>`` in ``database``; return (table, columns)."""
    with passing_stages(spark):
        rows = crawl(spark, root, current, base).orderBy("position").collect()
    data_cols = [(r.column_name, r.data_type) for r in rows if not r.is_partition]
    table = register_table(spark, root, database, prefix, data_cols, base)
    return table, spark.createDataFrame([tuple(r) for r in rows], CRAWL_SCHEMA)


def raw_schema(rules: list[Rule]) -> str:
    return ", ".join(f"`{r.target}` {normalise_type(r.target_type)}" for r in rules)


def read_raw(spark: SparkSession, path: str, rules: list[Rule] = PATIENT_RULES, trace: bool = False) -> DataFrame:
    """The raw layer read by its own path, with the mapping's columns (empty when nothing was written).

    Columns that older files lack are NULL there.  ``trace`` adds the source of each row, ``SOURCE_LINE``,
    in front; it is NULL for rows that were written without it.
    """
    lead = list(SOURCE_LINE) if trace else []
    schema = ", ".join([*[f"{c} {SOURCE_LINE[c]}" for c in lead], raw_schema(rules)])
    try:
        return spark.read.schema(schema).parquet(path).select(*lead, *[r.target for r in rules])
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def convert_to_raw(spark: SparkSession, table: str, rules: list[Rule], raw_path: str, quarantine_path: str,
                   current: DataFrame | None = None, trace: bool = False) -> DataFrame:
    """Convert the landing table's lines into typed raw rows and append them to ``raw_path``.

    Lines are read through the catalog table and mapped by ``rules``; malformed lines go to
    ``quarantine_path`` (file_id, path, line_no, raw_line) and never fail the run.  ``trace`` stores the
    source with each raw row: object, upload (from ``current``) and line.  Returns all rows of ``raw_path``.
    """

    def with_upload(rows: DataFrame) -> DataFrame:
        if current is None:
            return rows.withColumn("file_id", F.lit(None).cast("bigint"))
        return attach_file_ids(rows, current)

    with passing_stages(spark):
        lines = materialise(table_lines(spark, table), "parsed-lines")
        good, bad = lines.filter(F.col("raw_line").isNull()), with_upload(lines.filter(F.col("raw_line").isNotNull()))
        raw = apply_mapping(with_upload(good), rules, keep=list(SOURCE_LINE)) if trace else apply_mapping(good, rules)
        append_parquet(raw, raw_path)
        append_parquet(bad.select(*QUARANTINE_COLUMNS), quarantine_path)
    return read_raw(spark, raw_path, rules, trace)


def convert_keeping_new_columns(spark: SparkSession, table: str, rules: list[Rule], raw_path: str,
                                quarantine_path: str, current: DataFrame | None = None) -> DataFrame:
    """Convert like ``convert_to_raw``, and keep every landing column that the rules do not know, as text.

    The raw layer only widens: rows from before a column appeared have NULL there, and columns that
    landing objects no longer have stay.  Returns all rows of ``raw_path`` with all columns it ever had.
    """
    landing = [c.name for c in spark.catalog.listColumns(table) if not c.isPartition]
    convert_to_raw(spark, table, keep_new_columns(rules, landing), raw_path, quarantine_path, current)
    rows = spark.read.option("mergeSchema", "true").parquet(raw_path)
    mapped = [r.target for r in rules]
    return rows.select(*mapped, *[c for c in rows.columns if c not in mapped])


def cleanse_and_publish(spark: SparkSession, raw_path: str, clean_root: str, formats: list[str],
                        rules: list[Rule] = PATIENT_RULES, trace: bool = False) -> DataFrame:
    """Rebuild the clean layer from all of raw and publish it as every format under ``clean_root``.

    Always a full refresh: raw is read whole, the result is evaluated once and each
    ``<clean_root>/<format>`` is replaced.  ``trace`` carries the source stored with the raw rows.
    Returns the published rows with their format.
    """
    clean = cleanse_people(read_raw(spark, raw_path, rules, trace), keep=list(SOURCE_LINE) if trace else [])
    return publish_formats(clean, clean_root, formats)


def row_lineage(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Each traced clean row with its source line and the names and suffix it had in raw."""
    before = raw.select("file_id", "line_no", *[F.col(c).alias(f"raw_{c}") for c in ("first_name", "surname", "suffix")])
    return clean.join(before, ["file_id", "line_no"]).select(
        *SOURCE_LINE, *CLEAN_COLUMNS, "raw_first_name", "raw_surname", "raw_suffix"
    )


def audit_notebook(spark: SparkSession, raw_path: str, clean_root: str, formats: list[str],
                   bronze_path: str, database: str) -> DataFrame:
    """Raw count, a bronze copy saved as a table, its key counts and every published copy's count.

    Writes the cleansed rows to ``bronze_path`` and as managed table ``bronze_patients``, and the
    Parquet copy as ``patients_clean``.  Returns one row per metric.
    """
    raw = read_raw(spark, raw_path)
    bronze = cleanse_people(raw)
    bronze.write.mode("overwrite").parquet(bronze_path)
    save_table(spark.read.parquet(bronze_path), database, "bronze_patients")
    table = spark.table(f"`{database}`.`bronze_patients`")
    metrics = [
        raw.agg(F.count(F.lit(1)).alias("value")).select(F.lit("raw_rows").alias("metric"), "value"),
        table.agg(distinct_value_count(["id"]).alias("value")).select(F.lit("distinct_id").alias("metric"), "value"),
        spark.sql(
            f"SELECT id, first_name, last_name, birth_date, social_sec_num FROM `{database}`.`bronze_patients`"
        ).agg(F.count(F.lit(1)).alias("value")).select(F.lit("selected_rows").alias("metric"), "value"),
        table.agg(distinct_value_count(["social_sec_num"]).alias("value")).select(
            F.lit("distinct_ssn").alias("metric"), "value"
        ),
    ]
    for fmt in formats:
        copy = read_format(spark, f"{clean_root.rstrip('/')}/{fmt}", fmt)
        metrics.append(copy.agg(F.count(F.lit(1)).alias("value")).select(F.lit(f"copy_rows_{fmt}").alias("metric"), "value"))
    save_table(spark.read.parquet(f"{clean_root.rstrip('/')}/parquet"), database, "patients_clean")
    out = metrics[0]
    for m in metrics[1:]:
        out = out.unionByName(m)
    return out.select("metric", F.col("value").cast("bigint"))
