"""Named uploads, traced layers and new landing columns, on small made-up landing folders."""

from __future__ import annotations

import json
import os

from intakeflow.operators.catalog import table_lines
from intakeflow.operators.mapping import PATIENT_RULES, Rule
from intakeflow.operators.quality import layer_reconcile
from intakeflow.plans import intake
from intakeflow.session import new_work_dir, work_root
from intakeflow.streaming.notified import ingest_notified

RULES = [Rule("id", "string", "id", "string"), Rule("n", "long", "n", "bigint")]
A, B = "patients/intake_month=2024-01/a.csv", "patients/intake_month=2024-01/b.csv"


def _put(root, path, text):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w") as file:
        file.write(text)


def _registered(spark, root, paths, prefix):
    current = spark.createDataFrame(list(enumerate(paths)), "file_id bigint, path string")
    return intake.crawl_and_register(spark, root, current, "t_layers", prefix)[0], current


def _notice(spark, *uploads):
    records = [  # a made-up notification
        {"eventTime": "2024-01-01T00:00:00.000Z", "eventName": "ObjectCreated:Put",
         "s3": {"bucket": {"name": "b"}, "object": {"key": path, "sequencer": "0A", "size": 9, "eTag": etag}}}
        for path, etag in uploads
    ]
    return spark.sql("SELECT 1L AS message_id, TIMESTAMP '2024-01-01' AS received_at").selectExpr(
        "*", f"'{json.dumps({'Records': records})}' AS body"
    )


def test_only_the_named_upload_is_read(spark):
    root, raw, report, seen = (new_work_dir(spark, name) for name in ("t-landing", "t-raw", "t-report", "t-seen"))
    _put(root, A, "id,n\nnew,2\n")  # has replaced the upload with etag e1
    _put(root, B, "id,n\nb,3\n")
    inventory = spark.createDataFrame(
        [(1, A, "id,n", 9, None, "e1"), (2, A, "id,n", 9, None, "e2"), (3, B, "id,n", 9, None, "e3")],
        "file_id bigint, path string, header string, size_bytes bigint, modified_at timestamp, etag string",
    )
    notices = [[(A, "e1")], [(A, "e2"), (A, "e1")], [(A, "e2"), (B, "e3"), (B, "e9")]]
    for number, uploads in enumerate(notices):
        ingest_notified(_notice(spark, *uploads), number, inventory, root, RULES, raw, report, seen)
    assert sorted((r.id, r.n) for r in intake.read_raw(spark, raw, RULES).collect()) == [("b", 3), ("new", 2)]
    reported = {(r.path, r.etag, r.reason) for r in spark.read.parquet(report).collect()}
    assert reported == {(A, "e1", "overwritten"), (B, "e9", "no such upload")}


def test_a_deleted_object_is_reported(spark):
    root, raw, report, seen = (new_work_dir(spark, name) for name in ("t-landing", "t-raw", "t-report", "t-seen"))
    _put(root, B, "id,n\nb,3\n")
    inventory = spark.createDataFrame(
        [(1, A, "id,n", 9, None, "e1"), (2, B, "id,n", 9, None, "e2")],
        "file_id bigint, path string, header string, size_bytes bigint, modified_at timestamp, etag string",
    )
    ingest_notified(_notice(spark, (A, "e1"), (B, "e2")), 0, inventory, root, RULES, raw, report, seen)
    assert [(r.id, r.n) for r in intake.read_raw(spark, raw, RULES).collect()] == [("b", 3)]
    assert [(r.path, r.reason) for r in spark.read.parquet(report).collect()] == [(A, "deleted")]


def test_conversion_leaves_only_its_results(spark):
    root, raw, quarantine = (new_work_dir(spark, name) for name in ("t-landing", "t-raw", "t-q"))
    _put(root, A, "id,n\na,1\n")
    before = set(os.listdir(work_root(spark)))
    table, current = _registered(spark, root, [A], "tidy")
    intake.convert_to_raw(spark, table, RULES, raw, quarantine, current)
    assert set(os.listdir(work_root(spark))) - before == {os.path.basename(raw), os.path.basename(quarantine)}


def test_reconciling_stored_layers_shows_losses(spark):
    root, raw, quarantine, clean = (new_work_dir(spark, name) for name in ("t-landing", "t-raw", "t-q", "t-clean"))
    _put(root, A, 'id,first_name\na1,Ann\na2,Al\n"bad\n')
    _put(root, B, "id,first_name\nb1,Bo\n")
    table, current = _registered(spark, root, [A, B], "losses")
    rows = intake.convert_to_raw(spark, table, PATIENT_RULES, raw, quarantine, current, trace=True)
    intake.cleanse_and_publish(spark, raw, clean, ["parquet"], trace=True)
    cleansed = spark.read.parquet(f"{clean}/parquet")

    traced = {(r.path, r.file_id, r.line_no): (r.id, r.raw_first_name) for r in intake.row_lineage(rows, cleansed).collect()}
    assert traced == {(A, 0, 1): ("a1", "Ann"), (A, 0, 2): ("a2", "Al"), (B, 1, 1): ("b1", "Bo")}

    def counts(raw_rows, clean_rows):
        found = layer_reconcile(current, table_lines(spark, table), raw_rows, clean_rows).collect()
        return {r.path: (r.lines, r.malformed, r.raw_rows, r.clean_rows) for r in found}

    def without(frame, lost):
        path = new_work_dir(spark, "t-lossy")
        frame.filter(f"id <> '{lost}'").write.parquet(path)
        return spark.read.parquet(path)

    assert counts(rows, cleansed) == {A: (3, 1, 2, 2), B: (1, 0, 1, 1)}
    assert counts(without(rows, "a1"), cleansed) == {A: (3, 1, 1, 2), B: (1, 0, 1, 1)}
    assert counts(rows, without(cleansed, "b1")) == {A: (3, 1, 2, 2), B: (1, 0, 1, 0)}


def test_new_landing_columns_widen_raw(spark):
    raw, quarantine = new_work_dir(spark, "t-raw"), new_work_dir(spark, "t-q")
    headers = {"before": "id,n\na,1\n", "with": "N,Blood,ID\n2,A+,b\n3,,c\n", "after": "id,n\nd,4\n"}
    for name, text in headers.items():
        root = new_work_dir(spark, "t-landing")
        _put(root, A, text)
        table, current = _registered(spark, root, [A], name)
        rows = intake.convert_keeping_new_columns(spark, table, RULES, raw, quarantine, current)
    assert [c.lower() for c in rows.columns] == ["id", "n", "blood"]
    assert sorted(tuple(r) for r in rows.collect()) == [("a", 1, None), ("b", 2, "A+"), ("c", 3, None), ("d", 4, None)]
