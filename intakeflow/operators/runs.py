"""Run-state events: routing rules, outcome summaries and stage hand-off latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from intakeflow.sources.notifications import parse_state_events

# The intake's routing rules: which run-state events start the next stage.  Each field lists the
# values it may take; nested objects are field paths.  Values compare exactly (case-sensitive).
ROUTING_RULES = {
    "crawl_succeeded": {
        "source": ["aws.glue"],
        "detail-type": ["Glue Crawler State Change"],
        "detail": {"crawlerName": ["patients-crawler"], "state": ["Succeeded"]},
    },
    "transform_succeeded": {
        "source": ["aws.glue"],
        "detail-type": ["Glue Job State Change"],
        "detail": {"jobName": ["patients-transform"], "state": ["SUCCEEDED"]},
    },
}
# What each rule triggers.
RULE_ACTIONS = {"crawl_succeeded": "start_transform", "transform_succeeded": "start_clean"}

CRAWLER_EVENT = "Glue Crawler State Change"
JOB_EVENT = "Glue Job State Change"
EVENT_SOURCE = "aws.glue"
TRANSFORM_JOB = "patients-transform"
FAILED_STATES = ["Failed", "FAILED", "TIMEOUT", "STOPPED"]


def _field(schema: StructType, path: list[str]):
    cur = schema
    for name in path:
        if not isinstance(cur, StructType) or name not in cur.fieldNames():
            return None
        cur = cur[name].dataType
    return cur


def compile_pattern(pattern: dict, schema: StructType, base: str = "envelope") -> Column:
    """An event pattern as one boolean column: AND across fields, any listed value within a field.

    A field absent from the schema compiles to false; a NULL (missing) field never matches.
    """
    conds: list[Column] = []

    def walk(node: dict, path: list[str]):
        for key, want in node.items():
            p = path + [key]
            if isinstance(want, dict):
                walk(want, p)
                continue
            if _field(schema, p) is None:
                conds.append(F.lit(False))
                continue
            col = F.col(base)
            for part in p:
                col = col.getField(part)
            conds.append(F.coalesce(col.isin(*want), F.lit(False)))

    walk(pattern, [])
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def match_rules(events: DataFrame, rules: dict[str, dict] = ROUTING_RULES) -> DataFrame:
    """One row per delivered event and matching rule: event_id, rule, event_time, envelope_id.

    All rules are evaluated in one pass over the events (no union of rescans).
    """
    parsed = parse_state_events(events).filter("valid")
    env_schema = parsed.schema["envelope"].dataType
    names = F.array(*[F.when(compile_pattern(p, env_schema), F.lit(n)) for n, p in rules.items()])
    return (
        parsed.select("event_id", "received_at", "event_time", "envelope_id", F.explode(names).alias("rule"))
        .filter(F.col("rule").isNotNull())
        .select("event_id", "rule", "event_time", "envelope_id", "received_at")
    )


def once_per_envelope(df: DataFrame, received_col: str = "received_at") -> DataFrame:
    """Collapse redeliveries: per envelope id keep the earliest-received delivery."""
    cols = [c for c in df.columns if c != "envelope_id"]
    return df.groupBy("envelope_id").agg(F.min_by(F.struct(*cols), received_col).alias("_d")).select(
        "envelope_id", *[F.col(f"_d.{c}").alias(c) for c in cols]
    )


def stage_run_events(events: DataFrame) -> DataFrame:
    """Valid crawler and job events of the intake's source, one per envelope id."""
    parsed = parse_state_events(events).filter(
        F.col("valid") & (F.col("source") == EVENT_SOURCE) & F.col("detail_type").isin(CRAWLER_EVENT, JOB_EVENT)
    )
    return once_per_envelope(
        parsed.select(
            "envelope_id", "received_at", "event_time", "detail_type",
            F.col("detail.crawlerName").alias("crawler_name"),
            F.col("detail.jobName").alias("job_name"),
            F.col("detail.state").alias("state"),
        )
    )


def failure_summary(events: DataFrame) -> DataFrame:
    """Per crawler or job name and UTC day: succeeded, failed and other outcomes."""
    runs = stage_run_events(events)
    is_crawler = F.col("detail_type") == CRAWLER_EVENT
    name = F.when(is_crawler, F.col("crawler_name")).otherwise(F.col("job_name"))
    succeeded = (is_crawler & (F.col("state") == "Succeeded")) | (~is_crawler & (F.col("state") == "SUCCEEDED"))
    failed = F.coalesce(F.col("state").isin(*FAILED_STATES), F.lit(False))
    succeeded = F.coalesce(succeeded, F.lit(False))
    return (
        runs.select(name.alias("name"), F.to_date("event_time").alias("day"), succeeded.alias("s"), failed.alias("f"))
        .filter(F.col("name").isNotNull())
        .groupBy("name", "day")
        .agg(
            F.count_if("s").alias("succeeded"),
            F.count_if("f").alias("failed"),
            F.count_if(~F.col("s") & ~F.col("f")).alias("other"),
        )
    )


def assign_to_latest(anchors: DataFrame, items: DataFrame) -> DataFrame:
    """Give each item the latest anchor at or before it, ordered by (time, id); anchors win ties.

    Both inputs have ``id`` and ``ts``.  Rows are ordered within one-minute buckets (a window per
    bucket); an item with no anchor earlier in its bucket takes the last anchor of the nearest
    earlier bucket.  That carry is found in two more levels: over the minute rows of one day (a
    window per day) and, for a day's first minutes, over one row per day, the only window without a
    partition, whose size is the number of days spanned, not the number of events.
    Output: item_id, item_ts, anchor_id, anchor_ts.
    """
    anchor = F.struct(F.col("ts").alias("ats"), F.col("id").alias("aid"))
    tl = (
        anchors.select("id", "ts", F.lit(0).alias("kind"))
        .unionByName(items.select("id", "ts", F.lit(1).alias("kind")))
        .withColumn("bucket", F.date_trunc("minute", "ts"))
    )
    in_bucket = Window.partitionBy("bucket").orderBy("ts", "kind", "id").rowsBetween(Window.unboundedPreceding, 0)
    tl = tl.withColumn("_a", F.last(F.when(F.col("kind") == 0, anchor), ignorenulls=True).over(in_bucket))
    # per minute: its last anchor; carried forward within each day, then across days
    per_bucket = tl.groupBy("bucket").agg(F.max(F.when(F.col("kind") == 0, anchor)).alias("_last")).withColumn(
        "day", F.date_trunc("day", "bucket")
    )
    in_day = Window.partitionBy("day").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_bucket.groupBy("day").agg(F.max("_last").alias("_day_last"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_carry = per_day.select("day", F.last("_day_last", ignorenulls=True).over(earlier_days).alias("_day_carry"))
    carry = per_bucket.select(
        "bucket", "day", F.last("_last", ignorenulls=True).over(in_day).alias("_minute_carry")
    ).join(day_carry, "day").select("bucket", F.coalesce("_minute_carry", "_day_carry").alias("_carry"))
    found = tl.filter("kind = 1").join(carry, "bucket", "left").select(
        "id", "ts", F.coalesce("_a", "_carry").alias("_a")
    )
    return found.select(
        F.col("id").alias("item_id"), F.col("ts").alias("item_ts"),
        F.col("_a.aid").alias("anchor_id"), F.col("_a.ats").alias("anchor_ts"),
    )


def first_at_or_after(anchors: DataFrame, items: DataFrame) -> DataFrame:
    """(id, ts) of each item with the time of the first anchor at or after it; items without one are dropped.

    The same search as ``assign_to_latest``, with time running backwards.
    """
    backwards = F.timestamp_micros(-F.unix_micros("ts")).alias("ts")
    found = assign_to_latest(anchors.select("id", backwards), items.select("id", backwards))
    return found.filter(F.col("anchor_ts").isNotNull()).select(
        F.col("item_id").alias("id"), F.timestamp_micros(-F.unix_micros("anchor_ts")).alias("ts")
    )


def handoff_latency(events: DataFrame) -> DataFrame:
    """For each successful crawl, the first transform-job event after it and before the next crawl."""
    matched = match_rules(events, {"crawl_succeeded": ROUTING_RULES["crawl_succeeded"]})
    crawls = once_per_envelope(matched.select("envelope_id", "event_time", "received_at")).select(
        F.col("envelope_id").alias("id"), F.col("event_time").alias("ts")
    ).filter(F.col("ts").isNotNull())
    runs = stage_run_events(events)
    transforms = runs.filter(
        (F.col("detail_type") == JOB_EVENT) & (F.col("job_name") == TRANSFORM_JOB) & F.col("event_time").isNotNull()
    ).select(F.col("envelope_id").alias("id"), F.col("event_time").alias("ts"), "state")
    assigned = assign_to_latest(crawls, transforms.select("id", "ts"))
    first = (
        assigned.filter(F.col("anchor_id").isNotNull())
        .join(transforms.select(F.col("id").alias("item_id"), "state"), "item_id")
        .groupBy("anchor_id")
        .agg(F.min_by(F.struct("item_ts", "state"), F.struct("item_ts", "item_id")).alias("_t"))
    )
    return crawls.join(first, crawls.id == first.anchor_id, "left").select(
        F.col("id").alias("envelope_id"),
        F.col("ts").alias("crawl_time"),
        F.col("_t.state").alias("transform_state"),
        (F.unix_seconds(F.col("_t.item_ts")) - F.unix_seconds("ts")).cast("bigint").alias("latency_seconds"),
    )
