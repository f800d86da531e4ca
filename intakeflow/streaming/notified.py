"""Notification-driven ingest: read exactly the objects that new notifications name.

Each micro-batch of notifications is flattened and its created-object records are matched to the
inventory of the uploads landed so far, on (object_key = path, etag).  An object is read (by path,
without listing the landing folder) only if its path still holds the named upload; its rows are committed
to the raw folder in the batch's own partition.  Records that name no landed upload, or one that has been
overwritten or deleted since, are written to a report folder with the reason; removal records delete nothing.  An
upload announced several times, in one batch or across batches, is converted once: the paths and
etags already ingested are kept in a small table next to the raw folder and skipped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakeflow.operators import arrivals
from intakeflow.operators.mapping import Rule, apply_mapping
from intakeflow.session import materialise, path_exists
from intakeflow.sources.landing import read_objects
from intakeflow.sources.uploads import upload_inventory
from intakeflow.streaming.events import NOTIFICATION_SCHEMA, event_stream
from intakeflow.streaming.ingest import source_columns, write_batch_partition


def _seen(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema("path string, etag string, ingest_batch bigint").parquet(path)
    except AnalysisException:  # nothing ingested yet
        return spark.createDataFrame([], "path string, etag string, ingest_batch bigint")


def ingest_notified(batch: DataFrame, batch_id: int, inventory: DataFrame, root: str, rules: list[Rule],
                    raw_path: str, unmatched_path: str, seen_path: str) -> None:
    spark = batch.sparkSession
    created = arrivals.flatten_arrivals(batch).filter(F.col("event_name").startswith(arrivals.CREATED_PREFIX))
    named = created.select(F.col("object_key").alias("path"), "etag").distinct()
    seen = _seen(spark, seen_path).filter(F.col("ingest_batch") < batch_id).select("path", "etag")
    named = materialise(named.join(seen, ["path", "etag"], "left_anti"), "named-uploads")
    landed = upload_inventory(inventory).groupBy("path", "etag").agg(F.max("is_current").alias("is_current"))
    matched = named.join(landed, ["path", "etag"], "left")
    uploads = matched.filter("is_current").select("path", "etag")
    # the object paths of one notification batch are few; the reader needs them as a list
    named_paths = [r.path for r in uploads.select("path").distinct().collect()]
    paths = [path for path in named_paths if path_exists(spark, f"{root.rstrip('/')}/{path}")]
    gone = F.col("path").isin(sorted(set(named_paths) - set(paths)))
    uploads = uploads.filter(~gone)
    reason = F.when(F.col("is_current").isNull(), "no such upload").when(~F.col("is_current"), "overwritten")
    unread = matched.filter(~F.coalesce("is_current", F.lit(False)) | gone)
    unread = unread.select("path", "etag", F.coalesce(reason, F.lit("deleted")).alias("reason"))
    write_batch_partition(unread, unmatched_path, batch_id)
    lines = read_objects(spark, root, paths, source_columns(rules))
    raw = apply_mapping(lines.filter(F.col("raw_line").isNull()), rules)
    write_batch_partition(raw, raw_path, batch_id)
    write_batch_partition(uploads, seen_path, batch_id)


def start_notified_ingest(spark: SparkSession, notifications_folder: str, inventory: DataFrame, root: str,
                          rules: list[Rule], raw_path: str, unmatched_path: str, seen_path: str,
                          checkpoint: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Ingest what the notifications name, ``max_files_per_trigger`` notification files at a time."""

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_notified(batch, batch_id, inventory, root, rules, raw_path, unmatched_path, seen_path)

    return (
        event_stream(spark, notifications_folder, NOTIFICATION_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
