"""How fresh each intake month is: its newest upload, the notice of it, and when its lines reached raw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.arrivals import dedup_arrivals, flatten_arrivals
from intakeflow.operators.runs import first_at_or_after, match_rules
from intakeflow.session import materialise
from intakeflow.sources.uploads import upload_inventory


def partition_freshness(files: DataFrame, notifications: DataFrame, events: DataFrame) -> DataFrame:
    """One row per intake month.

    An upload reaches raw with the first successful transform after the first successful crawl after it.
    A rewrite never does: incremental ingest reads each path once.
    """
    newest = (
        upload_inventory(files).filter(F.col("intake_month").isNotNull())
        .groupBy("intake_month").agg(F.max_by(F.struct("file_id", "path", "etag", "is_first"), "file_id").alias("u"))
        .select("intake_month", "u.*")
    )
    created = dedup_arrivals(flatten_arrivals(notifications)).filter(F.col("event_name").startswith("ObjectCreated")).select(
        F.col("object_key").alias("path"), "etag", "event_time", "first_received"
    )
    announced = materialise(
        newest.join(created, ["path", "etag"], "left")
        .groupBy("intake_month", "file_id", "path", "is_first")
        .agg(F.min("event_time").alias("uploaded_at"), F.min("first_received").alias("notified_at")),
        "announced",
    )
    succeeded = match_rules(events).filter(F.col("event_time").isNotNull()).select(
        "rule", F.col("envelope_id").alias("id"), F.col("event_time").alias("ts")
    )
    waiting = announced.filter("is_first AND uploaded_at IS NOT NULL").select(
        F.col("intake_month").alias("id"), F.col("uploaded_at").alias("ts")
    )
    crawled = first_at_or_after(succeeded.filter("rule = 'crawl_succeeded'"), waiting)
    converted = first_at_or_after(succeeded.filter("rule = 'transform_succeeded'"), crawled).select(
        F.col("id").alias("intake_month"), F.col("ts").alias("reached_raw_at")
    )
    micros = F.unix_micros("reached_raw_at") - F.unix_micros("uploaded_at")
    return announced.join(converted, "intake_month", "left").select(
        "intake_month", "file_id", "path", "uploaded_at", "notified_at", "reached_raw_at",
        F.floor(micros / 1_000_000).cast("bigint").alias("seconds_to_raw"),
    )
