"""Streams over delivered events: stage triggers from run-state events, hourly upload arrivals,
and the notification-driven landing-to-clean pipeline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakeflow.operators import arrivals, runs
from intakeflow.operators.mapping import Rule
from intakeflow.operators.sinks import publish_formats
from intakeflow.operators.cleanse import cleanse_people
from intakeflow.plans.intake import read_raw
from intakeflow.streaming.ingest import ingest_new_files

STATE_EVENT_SCHEMA = "event_id bigint, received_at timestamp, body string"
NOTIFICATION_SCHEMA = "message_id bigint, received_at timestamp, body string"


def event_stream(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Delivered events as a stream from a folder of Parquet files, taken in file order."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def stage_triggers(events: DataFrame) -> DataFrame:
    """Triggers from run-state events: one per distinct envelope id matched by a routing rule.

    Streaming de-duplication on the envelope id keeps every id seen in the checkpointed state, so a
    redelivery fires nothing more, however late it arrives.
    """
    matched = runs.match_rules(events)
    actions = F.create_map(*[x for k, v in runs.RULE_ACTIONS.items() for x in (F.lit(k), F.lit(v))])
    return matched.dropDuplicates(["envelope_id"]).select(
        "envelope_id", "rule", "event_time", actions[F.col("rule")].alias("action")
    )


def start_trigger_stream(spark: SparkSession, events_folder: str, sink: str, checkpoint: str) -> StreamingQuery:
    triggers = stage_triggers(event_stream(spark, events_folder, STATE_EVENT_SCHEMA))
    return (
        triggers.writeStream.format("parquet").outputMode("append").option("path", sink)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def unique_created_records(notifications: DataFrame) -> DataFrame:
    """Created-object records, one per identity (bucket, object_key, sequencer), as they arrive."""
    flat = arrivals.flatten_arrivals(notifications)
    created = flat.filter(F.col("event_name").startswith(arrivals.CREATED_PREFIX))
    return created.dropDuplicates(["bucket", "object_key", "sequencer"]).select(
        "bucket", "object_key", "sequencer", "event_time", "object_size"
    )


def start_arrival_streams(spark: SparkSession, notifications_folder: str, root: str,
                          late_allowance: str = "4 days") -> list[StreamingQuery]:
    """Two checkpointed streams: unique created records, then hourly counts with late records.

    The first keeps every identity in its de-duplication state and appends each record once.  The
    second windows those records by event hour; its watermark keeps windows open for
    ``late_allowance`` and every micro-batch writes the updated windows into its own partition of
    ``<root>/updates`` (replaced when a batch re-runs).  The latest update of a window is its value.
    """
    root = root.rstrip("/")
    unique = unique_created_records(event_stream(spark, notifications_folder, NOTIFICATION_SCHEMA))
    q1 = (
        unique.writeStream.format("parquet").outputMode("append").option("path", f"{root}/records")
        .option("checkpointLocation", f"{root}/_checkpoint_records").trigger(availableNow=True).start()
    )
    q1.awaitTermination()
    records = (
        spark.readStream.schema("bucket string, object_key string, sequencer string, event_time timestamp, object_size bigint")
        .parquet(f"{root}/records")
    )
    hourly = (
        records.withWatermark("event_time", late_allowance)
        .groupBy(F.window("event_time", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("arrivals"), F.sum("object_size").alias("bytes"))
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(f"{root}/updates")
        )

    q2 = (
        hourly.writeStream.outputMode("update").foreachBatch(commit)
        .option("checkpointLocation", f"{root}/_checkpoint_hours").trigger(availableNow=True).start()
    )
    q2.awaitTermination()
    return [q1, q2]


def hourly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The current hourly counts: per window the row of its latest update."""
    updates = spark.read.schema("window_start timestamp, arrivals bigint, bytes bigint, batch bigint").parquet(
        f"{root.rstrip('/')}/updates"
    )
    return updates.groupBy("window_start").agg(
        F.max_by(F.struct("arrivals", "bytes"), "batch").alias("_w")
    ).select("window_start", "_w.arrivals", "_w.bytes")


def pipeline_run(spark: SparkSession, landing_root: str, raw_path: str, quarantine_path: str,
                 ingest_checkpoint: str, clean_root: str, formats: list[str], rules: list[Rule]) -> None:
    """One triggered run: ingest new objects; only if that succeeded, rebuild and publish clean."""
    ingest_new_files(spark, landing_root, raw_path, quarantine_path, ingest_checkpoint, rules)
    clean = cleanse_people(read_raw(spark, raw_path, rules))
    publish_formats(clean, clean_root, formats)


def start_upload_pipeline(spark: SparkSession, notifications_folder: str, checkpoint: str,
                          run: Callable[[], None], max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Run ``run`` once for every micro-batch of notifications holding a created-object record.

    A backlog of notification files is taken together, up to ``max_files_per_trigger``, and causes one run.
    The notification carries no object key to the run: each run ingests whatever is new, so objects
    never announced are picked up by the next run.  A failing run fails the stream (nothing is
    swallowed) and the batch is retried from the checkpoint on restart.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        created = arrivals.flatten_arrivals(batch).filter(F.col("event_name").startswith(arrivals.CREATED_PREFIX))
        if created.limit(1).count() > 0:
            run()

    return (
        event_stream(spark, notifications_folder, NOTIFICATION_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
