"""Writers for the raw and clean layers and the managed tables.

* Appends add Snappy Parquet files and never touch files already there.
* Overwrites write the new result beside the old folder and then swap the two by renaming, so a failing
  job leaves the old rows in place.  The replaced folder is kept as ``<path>.replaced-<id>``.
* Publishing several formats evaluates the result once and copies it to every format.
* Delta needs its connector on the classpath; without it the Delta calls fail with a clear error
  and nothing is written.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.session import materialise, new_work_dir, passing_stages, path_exists


class DeltaUnavailable(RuntimeError):
    """The Delta Lake connector is not installed in this Spark session."""


def append_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> None:
    """Append ``df`` to a Parquet folder as Snappy files; existing files stay as they are."""
    writer = df.write.mode("append").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def rename_folder(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a folder another name in the same file system."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (path, new_path))
    if not old.getFileSystem(spark._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"cannot rename {path} to {new_path}")


def replace_folder(spark: SparkSession, new: str, path: str) -> None:
    """Put the folder ``new`` in the place of ``path``; what was there stays beside it under another name.

    Both steps only rename.  If the second one fails, the old folder is put back.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    old = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.replaced-{uuid.uuid4().hex[:12]}")
    had_old = files.exists(target)
    if had_old and not files.rename(target, old):
        raise OSError(f"cannot set aside {path}")
    try:
        moved = files.rename(spark._jvm.org.apache.hadoop.fs.Path(new), target)
    finally:
        if had_old and not files.exists(target):
            files.rename(old, target)
    if not moved:
        raise OSError(f"cannot move {new} to {path}")


def overwrite_folder(df: DataFrame, path: str, fmt: str, **options: str) -> None:
    """Replace a folder's contents with ``df``; until the new files are complete, the old ones are untouched."""
    path = path.rstrip("/")
    new = f"{path}.new-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).options(**options).save(new)
    replace_folder(df.sparkSession, new, path)


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace a Parquet folder's contents with ``df``, which may read from that folder."""
    overwrite_folder(df, path, "parquet", compression="snappy")
    return df.sparkSession.read.parquet(path)


def read_parquet_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a Parquet folder, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def delta_available(spark: SparkSession) -> bool:
    """True when the Delta data source can be resolved in this session."""
    probe = new_work_dir(spark, "delta-probe")
    try:
        spark.read.format("delta").load(probe)
    except AnalysisException as err:
        return "DATA_SOURCE_NOT_FOUND" not in str(err)
    except Exception as err:  # a missing table folder is fine: the source itself resolved
        return "DATA_SOURCE_NOT_FOUND" not in str(err)
    return True


def _require_delta(spark: SparkSession) -> None:
    if not delta_available(spark):
        raise DeltaUnavailable(
            "the Delta Lake connector is not on this session's classpath; install delta-spark and "
            "enable its session extension to read or write Delta tables"
        )


def overwrite_delta(df: DataFrame, path: str) -> DataFrame:
    """Replace a Delta table's contents as one new version (one atomic commit)."""
    spark = df.sparkSession
    _require_delta(spark)
    df.write.format("delta").mode("overwrite").save(path)
    return spark.read.format("delta").load(path)


def read_delta(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed snapshot of a Delta table; never falls back to reading plain Parquet."""
    _require_delta(spark)
    return spark.read.format("delta").load(path)


def write_format(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "delta":
        _require_delta(df.sparkSession)
        df.write.format(fmt).mode("overwrite").save(path)
    else:
        overwrite_folder(df, path, fmt)


def read_format(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "delta":
        return read_delta(spark, path)
    return spark.read.format(fmt).load(path)


def publish_formats(df: DataFrame, root: str, formats: list[str]) -> DataFrame:
    """Write one result to ``<root>/<format>`` for every format and return all copies read back.

    The result is materialised once, so every copy holds the same rows; each copy replaces its
    folder's old contents.  Any failing copy fails the run.  Output: ``format`` plus the columns.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    with passing_stages(spark):
        staged = materialise(df, "publish-stage")
        for fmt in formats:
            write_format(staged, f"{root}/{fmt}", fmt)
    copies = [
        read_format(spark, f"{root}/{fmt}", fmt).select(F.lit(fmt).alias("format"), *df.columns)
        for fmt in formats
    ]
    out = copies[0]
    for c in copies[1:]:
        out = out.unionByName(c)
    return out


def default_formats(spark: SparkSession) -> list[str]:
    """Parquet and Delta; ORC stands in for Delta where the connector is missing."""
    return ["parquet", "delta" if delta_available(spark) else "orc"]


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` if absent, with its own fresh location in the shared work folder.

    A fresh location means managed tables never collide with folders left behind by earlier runs.
    """
    if not spark.catalog.databaseExists(database):
        location = new_work_dir(spark, f"warehouse-{database}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def save_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Create or replace the managed table ``database.name`` from ``df``; running twice gives the same table.

    A folder that an earlier run left in the table's place is kept under another name beside it.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    full = f"`{database}`.`{name}`"
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name.lower()}"
    if not spark.catalog.tableExists(full) and path_exists(spark, folder):
        rename_folder(spark, folder, f"{folder}.left-{uuid.uuid4().hex[:12]}")
    df.write.mode("overwrite").format("parquet").saveAsTable(full)
    return spark.table(full)
