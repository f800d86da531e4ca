"""How many runs of a crawler were under way at once.

A sweep over time: every start adds one, every end takes one away.  Starts and ends are first summed per instant and then per
hour, so a crawler with most of the events is spread over many tasks; only sums per hour are added up along the whole time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.operators.runs import CRAWLER_EVENT, stage_run_events

LONGEST_RUN = 3600  # seconds


def crawl_runs(events: DataFrame, longest: int = LONGEST_RUN) -> DataFrame:
    """(name, started_at, ended_at) per started crawl.

    A run ends with the first success or failure of its crawler from its start on.  If there is none within ``longest``
    seconds, it is taken to have lasted that long.
    """
    ends = F.col("state").isin("Succeeded", "Failed")
    found = stage_run_events(events).filter((F.col("detail_type") == CRAWLER_EVENT) & (ends | (F.col("state") == "Started")))
    found = found.select(F.col("crawler_name").alias("name"), F.col("event_time").alias("at"), ends.alias("is_end"))
    found = found.filter("name is not null and at is not null")
    # the end of a run lies in the same time slice as its start or in the next one
    own = F.floor(F.unix_seconds("at") / longest)
    found = found.withColumn("slice", F.explode(F.when(F.col("is_end"), F.array(own - 1, own)).otherwise(F.array(own))))
    backwards = Window.partitionBy("name", "slice").orderBy(F.desc("at"), F.desc("is_end"))
    next_end = F.last(F.when(F.col("is_end"), F.col("at")), ignorenulls=True).over(backwards)
    latest = F.timestamp_seconds(F.unix_micros("at") / 1_000_000 + longest)
    return (
        found.withColumn("next_end", next_end)
        .filter("not is_end")
        .select("name", F.col("at").alias("started_at"), F.least("next_end", latest).alias("ended_at"))
    )


def peak_runs(runs: DataFrame) -> DataFrame:
    """Per name and day with a run under way: runs started, the most at once and when that many were first reached.

    ``runs`` has name, started_at and ended_at.  A run counts from its start to its end, both included.
    """
    def mark(at: F.Column, starts: int, ends: int) -> F.Column:
        return F.struct(at.alias("at"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))

    days = F.sequence(F.to_date("started_at"), F.to_date("ended_at"))  # so that each day knows what it began with
    midnights = F.transform(days, lambda day: mark(day.cast("timestamp"), 0, 0))
    marks = F.concat(F.array(mark(F.col("started_at"), 1, 0), mark(F.col("ended_at"), 0, 1)), midnights)
    instants = runs.select("name", F.explode(marks).alias("m")).groupBy("name", F.col("m.at").alias("at")).agg(
        F.sum("m.starts").alias("starts"), F.sum("m.ends").alias("ends")
    )
    instants = instants.withColumn("hour", F.date_trunc("hour", "at"))
    change = F.sum(F.col("starts") - F.col("ends"))
    earlier_hours = Window.partitionBy("name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("name", "hour").agg(change.alias("change"))
    hours = hours.select("name", "hour", F.coalesce(F.sum("change").over(earlier_hours), F.lit(0)).alias("before"))
    in_hour = Window.partitionBy("name", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = instants.withColumn("level", change.over(in_hour) + F.col("ends")).join(hours, ["name", "hour"])
    highest = F.max(F.struct(F.col("level") + F.col("before"), -F.unix_micros("at")))
    by_day = levels.groupBy("name", F.to_date("at").alias("day")).agg(F.sum("starts").alias("started"), highest.alias("top"))
    return by_day.select(
        "name", "day", "started", F.col("top.col1").alias("peak_runs"), F.timestamp_micros(-F.col("top.col2")).alias("peak_at")
    )
