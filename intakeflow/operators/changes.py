"""What changed between two snapshots of a table that has no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs, with copies_before and copies_after; NULL equals NULL."""
    columns = before.columns
    copies = before.withColumn("_new", F.lit(0)).unionByName(after.withColumn("_new", F.lit(1)))
    return (
        copies.groupBy(*columns)
        .agg(F.count_if(F.col("_new") == 0).alias("copies_before"), F.count_if(F.col("_new") == 1).alias("copies_after"))
        .filter("copies_before <> copies_after")
    )
