"""The upload log: every landing upload and every line of it, from the intake tables.

``landing_files`` lists each uploaded object (a rewrite of a path is a new upload with a greater
file_id) and ``patient_records`` holds each data line of each upload, fields by name.  Together they
describe the landing folder at any moment, rewrites included, which a plain folder listing cannot.

The line frame produced here has the same shape as the one the landing CSV reader produces:
``file_id, path, intake_month, line_no, header, <landing fields>, raw_line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.sources.tables import PATIENT_LANDING_COLUMNS, read_table

INTAKE_MONTH_PATTERN = r"intake_month=([^/]+)/"


def intake_month(path_col) -> F.Column:
    """The 'YYYY-MM' partition value of an object path, or NULL outside a partition folder."""
    m = F.regexp_extract(path_col, INTAKE_MONTH_PATTERN, 1)
    return F.when(m != "", m)


def upload_inventory(files: DataFrame) -> DataFrame:
    """Every upload with its partition and whether it is the current object of its path.

    The current object of a path is its upload with the greatest file_id (a later upload to the same
    path replaces the object in place).  One shuffle by path.
    """
    by_path = Window.partitionBy("path")
    return files.select(
        "file_id",
        "path",
        "header",
        "size_bytes",
        "modified_at",
        "etag",
        intake_month(F.col("path")).alias("intake_month"),
        (F.col("file_id") == F.max("file_id").over(by_path)).alias("is_current"),
        (F.col("file_id") == F.min("file_id").over(by_path)).alias("is_first"),
    )


def current_uploads(files: DataFrame) -> DataFrame:
    return upload_inventory(files).filter("is_current")


def nth_upload_id(files: DataFrame, n: int) -> int:
    """The file_id of the n-th upload (counted from 1) in file_id order.

    Found 16 bits at a time: each pass counts the uploads per value of the next bits, so at most
    65,536 counts reach the driver, however many uploads there are.
    """
    left, found = files.select("file_id"), 0
    for shift in (48, 32, 16, 0):
        prefix = F.shiftright("file_id", shift)
        for value, uploads in sorted(map(tuple, left.groupBy(prefix).count().collect())):
            if n <= uploads:
                break
            n -= uploads
        found = value
        left = left.filter(prefix == found)
    return found


def upload_ranges(files: DataFrame, batches: int) -> list[F.Column]:
    """Conditions that cut the upload log into contiguous ranges of file_id, in order.

    Cut points come from an approximate percentile, so only a few numbers reach the driver.
    """
    fractions = [k / batches for k in range(1, batches)]
    cuts = files.agg(F.percentile_approx("file_id", fractions, 10_000).alias("c")).first().c if fractions else []
    bounds = [None, *sorted(set(cuts or [])), None]
    ranges = []
    for low, high in zip(bounds, bounds[1:]):
        inside = F.lit(True) if low is None else F.col("file_id") > low
        ranges.append(inside if high is None else inside & (F.col("file_id") <= high))
    return ranges


def upload_lines(
    files: DataFrame,
    records: DataFrame,
    which: str = "current",
    columns: list[str] = PATIENT_LANDING_COLUMNS,
) -> DataFrame:
    """Lines of uploads, with their object's path and header.

    ``which`` picks the uploads: 'current' (per path the greatest file_id: what a folder scan
    sees), 'first' (per path the smallest: what a path-tracking incremental ingest sees) or 'all'.
    The join is on file_id; Spark picks broadcast or shuffle from the inventory's real size, and
    adaptive skew handling splits an object that holds a large share of all lines.
    """
    inv = upload_inventory(files)
    if which == "current":
        inv = inv.filter("is_current")
    elif which == "first":
        inv = inv.filter("is_first")
    elif which != "all":
        raise ValueError(f"unknown upload selection {which!r}")
    inv = inv.select("file_id", "path", "intake_month", "header")
    lines = records.select("file_id", "line_no", *columns, "raw_line")
    return lines.join(inv, "file_id").select(
        "file_id", "path", "intake_month", "line_no", "header", *columns, "raw_line"
    )


def parseable(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("raw_line").isNull())


def malformed(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("raw_line").isNotNull())


def intake_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(landing_files, patient_records) of an intake table folder."""
    return read_table(spark, folder, "landing_files"), read_table(spark, folder, "patient_records")
