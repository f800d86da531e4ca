"""Parsing of upload notifications and run-state events delivered as JSON text.

Bodies are parsed with an explicit schema by ``from_json``; compact and pretty-printed bodies read
alike.  A body is valid when it is one complete JSON object (``json_object_keys`` is NULL for text
that does not parse, such as a truncated delivery).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shape of an object-store notification (only the fields the intake uses are typed in detail).
NOTIFICATION_SCHEMA = """
Records ARRAY<STRUCT<
  eventVersion: STRING, eventSource: STRING, awsRegion: STRING, eventTime: STRING, eventName: STRING,
  userIdentity: STRUCT<principalId: STRING>,
  requestParameters: STRUCT<sourceIPAddress: STRING>,
  responseElements: MAP<STRING, STRING>,
  s3: STRUCT<s3SchemaVersion: STRING, configurationId: STRING,
    bucket: STRUCT<name: STRING, ownerIdentity: STRUCT<principalId: STRING>, arn: STRING>,
    object: STRUCT<key: STRING, size: BIGINT, eTag: STRING, sequencer: STRING>>>>
"""

# Shape of a run-state event envelope; crawler and job details share one struct.
STATE_EVENT_SCHEMA = """
version STRING, id STRING, `detail-type` STRING, source STRING, account STRING, time STRING,
region STRING, resources ARRAY<STRING>,
detail STRUCT<crawlerName: STRING, jobName: STRING, severity: STRING, state: STRING, jobRunId: STRING,
  message: STRING, tablesCreated: STRING, tablesUpdated: STRING>
"""


def is_json_object(body: Column | str) -> Column:
    """True when the text is one complete JSON object."""
    c = F.col(body) if isinstance(body, str) else body
    return F.json_object_keys(c).isNotNull()


def has_records_array(body: Column | str) -> Column:
    """True when the object has a field Records holding an array (possibly empty)."""
    c = F.col(body) if isinstance(body, str) else body
    return F.json_array_length(F.get_json_object(c, "$.Records")).isNotNull()


def parse_notifications(notifications: DataFrame) -> DataFrame:
    """message_id, received_at, valid, records (array) for every delivery."""
    return notifications.select(
        "message_id",
        "received_at",
        "body",
        is_json_object("body").alias("valid"),
        F.from_json("body", NOTIFICATION_SCHEMA).getField("Records").alias("records"),
    )


def parse_state_events(events: DataFrame) -> DataFrame:
    """event_id, received_at, valid and the envelope fields of every delivered run-state event."""
    env = F.from_json("body", STATE_EVENT_SCHEMA)
    return events.select(
        "event_id",
        "received_at",
        is_json_object("body").alias("valid"),
        env.alias("e"),
    ).select(
        "event_id",
        "received_at",
        "valid",
        F.col("e.id").alias("envelope_id"),
        F.col("e.source").alias("source"),
        F.col("e.`detail-type`").alias("detail_type"),
        F.col("e.time").try_cast("timestamp").alias("event_time"),
        F.col("e.detail").alias("detail"),
        F.col("e").alias("envelope"),
    )
