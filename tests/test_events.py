"""Event parsing and routing on small made-up event bodies."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from intakeflow.operators import overlaps, runs


def _notes(spark, bodies):
    rows = [(i, f"2024-01-0{1 + i % 9} 00:00:00", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "message_id bigint, received_at string, body string").selectExpr(
        "message_id", "CAST(received_at AS TIMESTAMP) AS received_at", "body"
    )


def _record(key, name="ObjectCreated:Put", size=10, etag="e1", seq="0A", time="2024-01-01T00:00:00.000Z"):
    obj = {"key": key, "sequencer": seq}
    if size is not None:
        obj.update(size=size, eTag=etag)
    return {"eventTime": time, "eventName": name, "s3": {"bucket": {"name": "b"}, "object": obj}}


def _state(spark, bodies):
    rows = [(i, "2024-01-01 00:00:00", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "event_id bigint, received_at string, body string").selectExpr(
        "event_id", "CAST(received_at AS TIMESTAMP) AS received_at", "body"
    )


def _env(i, detail_type, detail, source="aws.glue", t="2024-01-01T00:00:00Z"):
    return json.dumps({"id": f"e{i}", "source": source, "detail-type": detail_type, "time": t, "detail": detail})


def test_pattern_matching_is_exact(spark):
    crawler = "Glue Crawler State Change"
    job = "Glue Job State Change"
    bodies = [
        _env(0, crawler, {"crawlerName": "patients-crawler", "state": "Succeeded"}),
        _env(1, crawler, {"crawlerName": "PATIENTS-CRAWLER", "state": "Succeeded"}),
        _env(2, crawler, {"crawlerName": "patients-crawler", "state": "SUCCEEDED"}),
        _env(3, job, {"jobName": "patients-transform", "state": "SUCCEEDED"}),
        _env(4, job, {"jobName": "patients-transform"}),
        _env(5, job, {"jobName": "patients-transform", "state": "SUCCEEDED"}, source="other"),
        _env(6, crawler, None),
        "{broken",
    ]
    got = sorted((r.event_id, r.rule) for r in runs.match_rules(_state(spark, bodies)).collect())
    assert got == [(0, "crawl_succeeded"), (3, "transform_succeeded")]


def test_missing_schema_field_never_matches(spark):
    bodies = [_env(0, "Glue Crawler State Change", {"crawlerName": "patients-crawler", "state": "Succeeded"})]
    rule = {"r": {"source": ["aws.glue"], "detail": {"notAField": ["x"]}}}
    assert runs.match_rules(_state(spark, bodies), rule).count() == 0


def test_handoff_takes_first_transform_before_next_crawl(spark):
    crawler, job = "Glue Crawler State Change", "Glue Job State Change"
    ok = {"crawlerName": "patients-crawler", "state": "Succeeded"}
    bodies = [
        _env(0, crawler, ok, t="2024-01-01T00:00:00Z"),
        _env(1, job, {"jobName": "patients-transform", "state": "RUNNING"}, t="2024-01-01T00:00:30Z"),
        _env(2, job, {"jobName": "patients-transform", "state": "SUCCEEDED"}, t="2024-01-01T00:05:00Z"),
        _env(3, crawler, ok, t="2024-01-02T00:00:00Z"),
        _env(4, crawler, ok, t="2024-01-03T00:00:00Z"),
        _env(5, job, {"jobName": "patients-transform", "state": "FAILED"}, t="2024-01-05T00:00:00Z"),
    ]
    got = sorted((r.envelope_id, r.transform_state, r.latency_seconds)
                 for r in runs.handoff_latency(_state(spark, bodies)).collect())
    assert got == [("e0", "RUNNING", 30), ("e3", None, None), ("e4", "FAILED", 172800)]


def test_assign_to_latest_matches_brute_force(spark):
    # made-up anchor and item times over four days, on a coarse grid so that ties and empty days occur
    rng = random.Random(13)
    start = datetime(2024, 3, 1)

    def when():
        return start + timedelta(minutes=rng.choice([0, 1, 7, 59, 60, 61, 1439, 1440, 2000, 4000, 5000]),
                                 seconds=rng.choice([0, 30]))

    anchors = [(f"a{i:02d}", when()) for i in range(12)]
    items = [(f"i{i:02d}", when()) for i in range(40)] + [("early", start - timedelta(days=1))]
    schema = "id string, ts timestamp"
    got = {r.item_id: (r.anchor_id, r.anchor_ts)
           for r in runs.assign_to_latest(spark.createDataFrame(anchors, schema),
                                          spark.createDataFrame(items, schema)).collect()}
    want = {}
    for iid, its in items:
        before = [(ats, aid) for aid, ats in anchors if ats <= its]
        best = max(before) if before else None
        want[iid] = (best[1], best[0]) if best else (None, None)
    assert got == want


def test_peak_runs_match_brute_force(spark):
    # made-up crawls of two crawlers over three days; many share an instant, some never end, some pass midnight
    rng = random.Random(5)
    start = datetime(2024, 3, 1, 22)
    events = [(rng.choice("ab"), rng.choice(["Started", "Started", "Succeeded", "Failed", "Other"]),
               start + timedelta(minutes=rng.choice([0, 15, 45, 59, 60, 61, 110, 119, 120, 121, 1500, 1560, 1600]))) for _ in range(70)]
    bodies = [_env(n, "Glue Crawler State Change", {"crawlerName": name, "state": state}, t=at.isoformat() + "Z")
              for n, (name, state, at) in enumerate(events)]
    got = {(r.name, r.day): (r.started, r.peak_runs, r.peak_at)
           for r in overlaps.peak_runs(overlaps.crawl_runs(_state(spark, bodies))).collect()}

    spans = []
    for name, state, at in events:
        if state == "Started":
            ends = [t for n, s, t in events if n == name and s in ("Succeeded", "Failed") and t >= at]
            spans.append((name, at, min([*ends, at + timedelta(hours=1)])))
    want = {}
    for name, day in {(name, t.date()) for name, *span in spans for t in span}:
        midnight = datetime(day.year, day.month, day.day)
        times = {midnight} | {at for n, at, _ in spans if n == name and at.date() == day}
        level = {t: sum(n == name and at <= t <= end for n, at, end in spans) for t in times}
        first = min(times, key=lambda t: (-level[t], t))
        want[name, day] = (sum(n == name and at.date() == day for n, at, _ in spans), level[first], first)
    assert got == want and max(peak for _, peak, _ in want.values()) > 2
