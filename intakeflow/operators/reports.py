"""Reports over landing lines and raw rows: keys, duplicates, suffixes, names, states, coordinates.

Every report is a grouped aggregate.  Spark aggregates partially in each task before the shuffle, so
a key, state or placeholder value that holds a large share of all rows costs one partial row per
task, not a hot reducer.  Distinct counts inside groups are planned in two phases keyed by
(group, value) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.numbers import DOUBLE_PATTERN
from intakeflow.functions.text import patient_key, strip_non_ascii, trim_spaces, trim_to_null
from intakeflow.sources.tables import PATIENT_RAW_COLUMNS

PLACEHOLDER_SSN = "000-00-0000"
OTHER_COLUMNS = [c for c in PATIENT_RAW_COLUMNS if c != "id"]


def duplicate_ids(raw_lines: DataFrame) -> DataFrame:
    """Patient keys on two or more lines: lines, distinct versions and spellings, first and last upload.

    ``raw_lines`` are converted rows with their ``file_id``.  The key is the id with spaces trimmed,
    lower-cased; blank or NULL ids have none.  A version is a distinct tuple of the 24 other columns.
    """
    keyed = raw_lines.withColumn("_key", patient_key("id")).filter(F.col("_key").isNotNull())
    return (
        keyed.groupBy(F.col("_key").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(F.struct(*OTHER_COLUMNS)).alias("versions"),
            F.count_distinct(F.struct("id")).alias("spellings"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
        .filter(F.col("lines") >= 2)
    )


def shared_ssns(raw: DataFrame) -> DataFrame:
    """SSNs (exact text, placeholders included) found with two or more distinct patient keys."""
    keyed = raw.filter(F.col("social_sec_num").isNotNull()).withColumn("_key", patient_key("id"))
    return (
        keyed.groupBy("social_sec_num")
        .agg(
            F.count_distinct("_key").alias("patient_keys"),
            F.count(F.lit(1)).alias("lines"),
            F.min("_key").alias("min_key"),
            F.max("_key").alias("max_key"),
        )
        .filter(F.col("patient_keys") >= 2)
    )


def exact_duplicates(raw: DataFrame, columns: list[str] = PATIENT_RAW_COLUMNS) -> DataFrame:
    """Distinct rows occurring at least twice (NULL equal to NULL), with their occurrence count."""
    return raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") >= 2)


def suffix_census(raw: DataFrame) -> DataFrame:
    """Per cleansed suffix (NULL as one group): rows, and distinct raw spellings (NULL counts as one)."""
    return raw.groupBy(trim_to_null("suffix").alias("suffix")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("suffix")).alias("raw_variants"),
    )


def ascii_collisions(raw: DataFrame, columns: tuple[str, ...] = ("first_name", "surname")) -> DataFrame:
    """Stripped name forms reached by two or more distinct original texts, with the originals.

    Originals are first made distinct per (column, text), so each group holds one row per distinct
    spelling; the array is sorted by code point.
    """
    parts = [
        raw.select(F.lit(c).alias("column_name"), F.col(c).alias("original"))
        .filter(F.col("original").isNotNull())
        .distinct()
        for c in columns
    ]
    names = parts[0]
    for p in parts[1:]:
        names = names.unionByName(p)
    return (
        names.groupBy("column_name", strip_non_ascii("original").alias("stripped"))
        .agg(F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list("original")).alias("originals"))
        .filter(F.col("variants") >= 2)
    )


def patients_by_state(raw: DataFrame) -> DataFrame:
    """Per state (NULL as one group): rows, distinct patient keys, total non-NULL expenses."""
    return raw.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(patient_key("id")).alias("patient_keys"),
        F.sum("healthcare_expenses").alias("expenses"),
    )


def expense_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per state: exact count and approximate p50, p90, p99 of healthcare expenses.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges partial summaries;
    with accuracy 10 000 the rank error is at most n/10 000, well inside 1% of rank.
    """
    q = F.percentile_approx("healthcare_expenses", [0.5, 0.9, 0.99], accuracy)
    return (
        raw.filter(F.col("healthcare_expenses").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("state", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def coordinate_status(text_col: str, limit: float) -> F.Column:
    t = trim_spaces(text_col)
    value = t.try_cast("double")
    return (
        F.when(F.col(text_col).isNull() | (F.col(text_col) == ""), F.lit("missing"))
        .when(~t.rlike(DOUBLE_PATTERN), F.lit("unparseable"))
        .when(F.abs(value) > limit, F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )


def coordinate_issues(lines: DataFrame) -> DataFrame:
    """Parseable lines whose lat or lon is missing, unparseable or out of range."""
    checked = lines.filter(F.col("raw_line").isNull()).select(
        "file_id", "line_no",
        coordinate_status("lat", 90.0).alias("lat_status"),
        coordinate_status("lon", 180.0).alias("lon_status"),
    )
    return checked.filter((F.col("lat_status") != "ok") | (F.col("lon_status") != "ok"))
