"""Streams that wait for an answer to an event and report what came of it once a deadline has passed.

* A crawl that has started should be heard to end in time; one that was not is reported as stalled.
* An announced upload should be picked up by a crawl that starts soon after it; the report names that crawl or none.

Deliveries arrive in the order in which they were received.  Each micro-batch first stores what is new, one row per
event however often it is delivered, and the time of the latest delivery.  Everything whose deadline lies between
the latest delivery before and the one now is then judged from the stored events.  What a batch judges thus
follows from stored rows alone, and each output is committed as one partition of the batch, so a restart neither
loses nor repeats a report.  What arrives after a deadline changes nothing.

Events and their answers meet by name and time slice, so a name with most of the events is spread over many tasks.
Times are stored in microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakeflow.operators import arrivals, runs
from intakeflow.session import path_exists
from intakeflow.sources.notifications import parse_state_events
from intakeflow.streaming.events import NOTIFICATION_SCHEMA, STATE_EVENT_SCHEMA, event_stream
from intakeflow.streaming.ingest import BATCH_COLUMN, write_batch_partition

SECOND = 1_000_000
ANSWER_WITHIN = 600 * SECOND  # from an event to its answer, by their own times
PATIENCE = 3600 * SECOND  # from an event to the delivery of its answer
CRAWLER = "patients-crawler"

EVENT = "kind string, key string, name string, at bigint, received bigint"
CLOCK = "source string, latest bigint"
REPORT = "key string, name string, at bigint, answered_at bigint"
RUN_KEY = "envelope_id string"
UPLOAD_KEY = "bucket string, object_key string, sequencer string"
STARTED, ENDED, UPLOADED = "crawl Started", ["crawl Succeeded", "crawl Failed"], "upload ObjectCreated"


def crawl_events(deliveries: DataFrame) -> DataFrame:
    """State changes of crawlers as events, named by crawler."""
    parsed = parse_state_events(deliveries.withColumnRenamed("id", "event_id")).filter(
        F.col("valid") & (F.col("source") == runs.EVENT_SOURCE) & (F.col("detail_type") == runs.CRAWLER_EVENT)
    )
    return parsed.select(
        F.concat(F.lit("crawl "), F.coalesce("detail.state", F.lit(""))).alias("kind"),
        F.to_json(F.struct("envelope_id")).alias("key"),
        F.col("detail.crawlerName").alias("name"),
        F.unix_micros("event_time").alias("at"),
        F.unix_micros("received_at").alias("received"),
    ).filter("name is not null")


def upload_events(deliveries: DataFrame) -> DataFrame:
    """Announced uploads and removals as events, named by the crawler that should see them."""
    flat = arrivals.flatten_arrivals(deliveries.withColumnRenamed("id", "message_id"))
    return flat.select(
        F.concat(F.lit("upload "), F.coalesce("event_name", F.lit(""))).alias("kind"),
        F.to_json(F.struct("bucket", "object_key", "sequencer")).alias("key"),
        F.lit(CRAWLER).alias("name"),
        F.unix_micros("event_time").alias("at"),
        F.unix_micros("received_at").alias("received"),
    )


def stored(spark: SparkSession, path: str, schema: str, until: int) -> DataFrame:
    """What all batches up to ``until`` have stored below ``path``."""
    schema = f"{schema}, {BATCH_COLUMN} bigint"
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return rows.filter(F.col(BATCH_COLUMN) <= until).drop(BATCH_COLUMN)


def store_first_deliveries(events: DataFrame, path: str, batch_id: int) -> None:
    """Store each event that no earlier batch has delivered, as it was received first."""
    known = stored(events.sparkSession, path, EVENT, batch_id - 1).select("key")
    first = events.groupBy("key").agg(F.min_by(F.struct("kind", "name", "at", "received"), "received").alias("first"))
    write_batch_partition(first.join(known, "key", "left_anti").select("key", "first.*"), path, batch_id)


def latest_delivery(spark: SparkSession, path: str, sources: int, until: int) -> int | None:
    """Time up to which all sources have delivered; None while one of them has not yet."""
    latest = stored(spark, path, CLOCK, until).groupBy("source").agg(F.max("latest").alias("latest")).collect()
    return min(row.latest for row in latest) if len(latest) == sources else None


def judge(waiting: DataFrame, answers: DataFrame) -> DataFrame:
    """``waiting`` events with the time of the earliest answer that came and was delivered in time, or null."""
    time_slice = F.floor(F.col("at") / ANSWER_WITHIN)
    near = waiting.withColumn("slice", F.explode(F.array(time_slice, time_slice + 1)))
    found = answers.select("name", time_slice.alias("slice"), F.col("at").alias("answered_at"), F.col("received").alias("heard"))
    in_time = F.col("answered_at").between(F.col("at"), F.col("at") + ANSWER_WITHIN) & (F.col("heard") <= F.col("deadline"))
    met = near.join(found, ["name", "slice"]).filter(in_time).groupBy("key").agg(F.min("answered_at").alias("answered_at"))
    return waiting.join(met, "key", "left").select("key", "name", "at", "answered_at")


def watch(deliveries: DataFrame, root: str, sources: int, waits: Column, answers: Column, reported: Column) -> StreamingQuery:
    """Follow ``deliveries`` (source, id, received_at, body) and store reports below ``root``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = crawl_events(batch.filter("source = 'runs'")).unionByName(upload_events(batch.filter("source = 'uploads'")))
        store_first_deliveries(new, f"{root}/events", batch_id)
        clock = batch.groupBy("source").agg(F.max(F.unix_micros("received_at")).alias("latest"))
        write_batch_partition(clock, f"{root}/clock", batch_id)
        before, now = (latest_delivery(spark, f"{root}/clock", sources, until) for until in (batch_id - 1, batch_id))
        if now is None:
            return
        events = stored(spark, f"{root}/events", EVENT, batch_id)
        due = events.filter(waits).withColumn("deadline", F.greatest(F.col("at") + PATIENCE, "received"))
        due = due.filter((F.col("deadline") >= (before or 0)) & (F.col("deadline") < now))
        write_batch_partition(judge(due, events.filter(answers)).filter(reported), f"{root}/reports", batch_id)

    writer = deliveries.writeStream.foreachBatch(run).option("checkpointLocation", f"{root}/checkpoint")
    return writer.trigger(availableNow=True).start()


def delivered(spark: SparkSession, folder: str, schema: str, source: str, files_per_batch: int) -> DataFrame:
    stream = event_stream(spark, folder, schema, files_per_batch)
    return stream.select(F.lit(source).alias("source"), F.col(stream.columns[0]).alias("id"), "received_at", "body")


def start_stall_watch(spark: SparkSession, runs_folder: str, root: str, files_per_batch: int = 1) -> StreamingQuery:
    """Report every crawl that was not heard to end within ten minutes of its start."""
    stream = delivered(spark, runs_folder, STATE_EVENT_SCHEMA, "runs", files_per_batch)
    kind = F.col("kind")
    return watch(stream, root, 1, kind == STARTED, kind.isin(ENDED), F.col("answered_at").isNull())


def start_pickup_watch(
    spark: SparkSession, uploads_folder: str, runs_folder: str, root: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Report for every announced upload the first crawl that started within ten minutes after it."""
    stream = delivered(spark, uploads_folder, NOTIFICATION_SCHEMA, "uploads", files_per_batch)
    stream = stream.unionByName(delivered(spark, runs_folder, STATE_EVENT_SCHEMA, "runs", files_per_batch))
    kind = F.col("kind")
    return watch(stream, root, 2, kind.startswith(UPLOADED), kind == STARTED, F.lit(True))


def reports(spark: SparkSession, root: str, key: str) -> DataFrame:
    """All reports below ``root``, with the fields of the event's key."""
    rows = stored(spark, f"{root}/reports", REPORT, (1 << 62)).withColumn("key", F.from_json("key", key))
    times = [F.timestamp_micros(name).alias(name) for name in ("at", "answered_at")]
    return rows.select("key.*", "name", *times)


def stalled_runs(spark: SparkSession, root: str) -> DataFrame:
    return reports(spark, root, RUN_KEY).select("envelope_id", F.col("name").alias("crawler_name"), F.col("at").alias("started_at"))


def upload_pickups(spark: SparkSession, root: str) -> DataFrame:
    columns = F.col("at").alias("event_time"), F.col("answered_at").alias("crawl_started_at")
    return reports(spark, root, UPLOAD_KEY).select("bucket", "object_key", "sequencer", *columns)
