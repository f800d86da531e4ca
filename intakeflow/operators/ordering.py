"""Places of rows in a global order, found by any number of tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.session import materialise


def number_rows(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within their group in the given order.

    Rows are sorted by ranges and stored once with a running number per task.  A small table with one row per
    task and group then tells how many rows of the group lie in the tasks before, so a group of any size is
    spread over many tasks.  Null groups count as one group.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    marked = materialise(ordered.withColumn("_mark", F.monotonically_increasing_id()), "numbered")
    marked = marked.withColumn("_task", F.shiftright("_mark", 33))
    runs = marked.groupBy(F.col("_task").alias("_run_task"), F.col(group).alias("_run_group"))
    runs = runs.agg(F.min("_mark").alias("_first"), F.count("_mark").alias("_run"))
    before = Window.partitionBy("_run_group").orderBy("_run_task").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_run").over(before), F.lit(0)) - F.col("_first")
    runs = runs.select("_run_task", "_run_group", shift.alias("_shift"))
    same = (marked["_task"] == runs["_run_task"]) & marked[group].eqNullSafe(runs["_run_group"])
    return marked.join(runs, same).select(*rows.columns, (F.col("_mark") + F.col("_shift")).alias("place"))
