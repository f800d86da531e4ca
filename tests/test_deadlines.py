"""Reports that streams give once a deadline has passed, on small made-up events."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from intakeflow.session import new_work_dir
from intakeflow.streaming import deadlines

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _time(minute):
    return START + dt.timedelta(minutes=minute)


def _crawl(name, state, minute, received, envelope=None):
    body = {"id": envelope or f"{name}-{state}-{minute}", "source": "aws.glue", "detail-type": "Glue Crawler State Change",
            "time": _time(minute).strftime("%Y-%m-%dT%H:%M:%SZ"), "detail": {"crawlerName": name, "state": state}}
    return received, json.dumps(body)


def _upload(key, minute, received):
    record = {"eventTime": _time(minute).isoformat(), "eventName": "ObjectCreated:Put",
              "s3": {"bucket": {"name": "b"}, "object": {"key": key, "sequencer": "0A"}}}
    return received, json.dumps({"Records": [record]})


def _deliver(spark, folder, rows, id_name):
    rows = [(number, _time(received), body) for number, (received, body) in enumerate(rows)]
    spark.createDataFrame(rows, f"{id_name} bigint, received_at timestamp, body string").coalesce(1).write.mode("append").parquet(folder)


def test_stalled_runs_are_reported_once(spark, monkeypatch):
    inbox, root = new_work_dir(spark, "t-events"), new_work_dir(spark, "t-stalled")
    chunks = [
        [_crawl("a", "Started", 0, 1), _crawl("b", "Started", 0, 1), _crawl("a", "Succeeded", 10, 12), _crawl("c", "Started", 5, 6)],
        [_crawl("b", "Started", 0, 30), _crawl("c", "Failed", 16, 40), _crawl("d", "Started", 20, 50), _crawl("d", "succeeded", 25, 55)],
        [_crawl("b", "Succeeded", 5, 61), _crawl("e", "Started", 30, 65), _crawl("b", "Started", 0, 70)],  # answer after the deadline
        [_crawl("e", "Succeeded", 31, 90), _crawl("late", "Started", 3, 95), (200, "{broken")],
        [_crawl("b", "Started", 0, 300)],
    ]
    write = deadlines.write_batch_partition
    for number, chunk in enumerate(chunks):
        _deliver(spark, inbox, chunk, "event_id")
        if number == 3:  # the run is lost before it commits its reports

            def lost(rows, path, batch_id):
                if path.endswith("reports"):
                    raise RuntimeError("lost")
                write(rows, path, batch_id)

            with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
                patch.setattr(deadlines, "write_batch_partition", lost)
                deadlines.start_stall_watch(spark, inbox, root).awaitTermination()
        deadlines.start_stall_watch(spark, inbox, root).awaitTermination()
    found = sorted(row.crawler_name for row in deadlines.stalled_runs(spark, root).collect())
    assert found == ["b", "c", "d", "late"]


def test_uploads_are_judged_when_both_sides_have_passed(spark):
    uploads, runs, root = (new_work_dir(spark, name) for name in ("t-uploads", "t-runs", "t-pickup"))
    name = deadlines.CRAWLER
    _deliver(spark, uploads, [_upload("x", 0, 1), _upload("y", 30, 31), _upload("x", 0, 40), _upload("z", 100, 101)], "message_id")
    _deliver(spark, runs, [_crawl(name, "Started", 10, 11), _crawl(name, "Started", 4, 12), _crawl("other", "Started", 31, 32)], "event_id")
    deadlines.start_pickup_watch(spark, uploads, runs, root).awaitTermination()
    assert deadlines.upload_pickups(spark, root).count() == 0
    _deliver(spark, runs, [_crawl(name, "Started", 35, 95), _crawl(name, "Started", 101, 102)], "event_id")
    deadlines.start_pickup_watch(spark, uploads, runs, root).awaitTermination()
    found = {row.object_key: row.crawl_started_at for row in deadlines.upload_pickups(spark, root).collect()}
    assert set(found) == {"x", "y"} and found["y"] is None
    assert found["x"].astimezone(dt.timezone.utc) == _time(4)
