"""Compaction of the raw folder: many small appended files rewritten as few files near a target size.

The compacted copy is written to a new folder; readers that address the raw layer through its
catalog view switch from the old file set to the new one in a single catalog update, so they see
either the old files or the new ones, never a mix.  The old folder is left in place for its owner's
retention policy.  Rows, columns and types are unchanged.  The landing checkpoint of the ingest
stream is not touched, so later runs still append only new objects, into the new folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.operators.mapping import PATIENT_RULES, Rule
from intakeflow.plans.intake import read_raw
from intakeflow.streaming.ingest import write_batch_partition

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Partition value holding compacted rows; ingest batches are numbered from 0.
COMPACTED_BATCH = -1


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the Parquet files below ``path`` (a distributed listing; bytes are not read)."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet").load(path).select("length")
    )
    total = listing.agg(F.sum("length")).first()[0]
    return int(total or 0)


def compact(spark: SparkSession, source: str, target: str, rules: list[Rule] = PATIENT_RULES,
            target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite the raw rows under ``source`` into ``target`` as files near ``target_file_bytes``.

    Returns the number of files written.  Parquet size on disk predicts the output size well
    because the rows and encoding are unchanged.
    """
    files = max(1, math.ceil(folder_bytes(spark, source) / target_file_bytes))
    rows = read_raw(spark, source, rules)
    write_batch_partition(rows.repartition(files), target, COMPACTED_BATCH)
    return files


def publish_raw_view(spark: SparkSession, view: str, path: str, rules: list[Rule] = PATIENT_RULES) -> DataFrame:
    """Point catalog view ``view`` at the raw rows under ``path`` (one atomic catalog update)."""
    cols = ", ".join(f"`{r.target}`" for r in rules)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {cols} FROM parquet.`{path}`")
    return spark.table(view)
