"""Streams that follow the raw layer: an appending clean layer and a running key audit.

Both read the raw folder as a Parquet file stream with the raw schema, and both keep their progress
in a checkpoint, so a restart neither skips nor repeats rows.

* The clean stream appends cleansed rows through the file sink, whose commit log makes every
  micro-batch visible exactly once; it never overwrites the clean folder.
* The running audit keeps exact distinct counts with streaming de-duplication: one stream per key
  emits each distinct value once (its state lives in the checkpoint's state store), and a third
  keeps the running row count as a one-row streaming aggregate.  The audit row is read from those sinks at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakeflow.operators.cleanse import cleanse_people
from intakeflow.operators.mapping import PATIENT_RULES, Rule
from intakeflow.plans.intake import raw_schema


def raw_stream(spark: SparkSession, raw_path: str, rules: list[Rule] = PATIENT_RULES,
               max_files_per_trigger: int = 1000) -> DataFrame:
    """The raw folder as a stream of typed rows (new files only, across restarts)."""
    return (
        spark.readStream.schema(raw_schema(rules))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(raw_path)
    )


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_clean_stream(spark: SparkSession, raw_path: str, clean_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Cleanse raw rows as they arrive and append them to ``clean_path`` (exactly once)."""
    clean = cleanse_people(raw_stream(spark, raw_path))
    return _run(clean.writeStream.format("parquet").outputMode("append").option("path", clean_path),
                checkpoint, available_now)


def start_key_audit_streams(spark: SparkSession, raw_path: str, state_root: str,
                            available_now: bool = True) -> list[StreamingQuery]:
    """Start the three audit streams below ``state_root`` (sinks and checkpoints side by side)."""
    clean = cleanse_people(raw_stream(spark, raw_path))
    root = state_root.rstrip("/")
    queries = []
    for key in ("id", "social_sec_num"):
        firsts = clean.select(F.struct(key).alias("k")).dropDuplicates(["k"])
        queries.append(_run(
            firsts.writeStream.format("parquet").outputMode("append").option("path", f"{root}/distinct_{key}"),
            f"{root}/_checkpoint_{key}", available_now,
        ))
    # the running row count is one row of state; each batch rewrites that row
    total = clean.groupBy().agg(F.count(F.lit(1)).alias("total_rows"))

    def save_total(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/rows")

    queries.append(_run(
        total.writeStream.outputMode("complete").foreachBatch(save_total),
        f"{root}/_checkpoint_rows", available_now,
    ))
    return queries


def key_audit_from_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The audit row from the audit streams' sinks: total_rows, distinct_id, distinct_ssn, duplicate_id_rows."""
    root = state_root.rstrip("/")

    def count(name: str, path: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("metric"), "n"
        )

    totals = spark.read.schema("total_rows bigint").parquet(f"{root}/rows").agg(
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("n")
    ).select(F.lit("total_rows").alias("metric"), "n")
    counts = (
        totals
        .unionByName(count("distinct_id", f"{root}/distinct_id", "k struct<id:string>"))
        .unionByName(count("distinct_ssn", f"{root}/distinct_social_sec_num", "k struct<social_sec_num:string>"))
    )
    one_row = counts.agg(*[F.sum(F.when(F.col("metric") == m, F.col("n"))).alias(m)
                           for m in ("total_rows", "distinct_id", "distinct_ssn")])
    return one_row.select(
        "total_rows", "distinct_id", "distinct_ssn", (F.col("total_rows") - F.col("distinct_id")).alias("duplicate_id_rows")
    )
