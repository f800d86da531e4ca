"""Stored layers that are changed upload by upload, on small made-up upload logs."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from intakeflow.operators.mapping import PATIENT_RULES
from intakeflow.operators.upload_store import UploadStore
from intakeflow.plans.stored_layers import ErasableLayers, IntakeLayers
from intakeflow.sources.tables import PATIENT_LANDING_COLUMNS
from intakeflow.sources.uploads import current_uploads

ROW = "path string, file_id bigint, line_no int, id string"


def _upload_log(spark, rows):
    """(files, lines) from (file_id, path, [id or malformed text]); a malformed line starts with a quote."""
    files = spark.createDataFrame(
        [(number, path, "id", 1, None, f"e{number}") for number, path, _ in rows],
        "file_id bigint, path string, header string, size_bytes bigint, modified_at timestamp, etag string",
    )
    parts = [(path, number, at, *((None, text) if text.startswith('"') else (text, None)))
             for number, path, texts in rows for at, text in enumerate(texts, 1)]
    lines = spark.createDataFrame(parts, "path string, file_id bigint, line_no int, id string, raw_line string")
    others = {name: F.lit(None).cast("string") for name in PATIENT_LANDING_COLUMNS if name != "id"}
    return files, lines.withColumns(others)


def _ids(store):
    return sorted((row.path, row.file_id, row.id) for row in store.rows().collect())


def test_readers_see_old_or_new_uploads(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1, 1, "x"), ("a", 1, 2, "x"), ("b", 2, 1, "y"), ("a", 3, 1, "z")], ROW)
    uploads = rows.select("path", "file_id").distinct()
    store = UploadStore(spark, "t_swapped", "id string")
    assert store.keep(uploads.filter("file_id < 3"), rows)
    first = [("a", 1, "x"), ("a", 1, "x"), ("b", 2, "y")]
    assert _ids(store) == first
    assert not store.keep(uploads.filter("file_id < 3"), rows)  # no news
    kept = set(glob.glob(f"{store.root}/rows/*/*.parquet"))

    def stopped(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:  # a run that is lost after it has written its rows
        patch.setattr(store, "_switch", stopped)
        with pytest.raises(RuntimeError):
            store.keep(uploads.filter("file_id > 1"), rows)
    assert _ids(store) == first
    assert store.keep(uploads.filter("file_id > 1"), rows)
    assert _ids(store) == [("a", 3, "z"), ("b", 2, "y")]
    assert kept <= set(glob.glob(f"{store.root}/rows/*/*.parquet"))  # rows of untouched objects stay as they are
    assert store.keep(uploads.limit(0), rows) and _ids(store) == []


def test_erased_patients_are_in_no_stored_file(spark):
    files, lines = _upload_log(spark, [
        (1, "a", ["Gone-1", "stay", "", " gone-1 "]), (2, "b", ["stay", '"bad,GONE-1,x', '"bad,stay']),
        (3, "a", ["gone-1", "stay", "", "other"]),
    ])
    layers = ErasableLayers(spark, PATIENT_RULES)
    for until in (2, 3):  # the rewrite of a replaces rows, which stay stored at first
        layers.ingest(current_uploads(files.filter(F.col("file_id") <= until)), lines)
    for _ in range(2):
        layers.erase(spark.createDataFrame([("GONE-1 ",), ("unknown",), ("",), (None,)], "id string"))
        layers.ingest(current_uploads(files), lines)
        layers.ingest(files, lines)  # old uploads are taken in again
        layers.ingest(current_uploads(files), lines)
        for store, column, left in ((layers.raw, "id", 4), (layers.clean, "id", 4), (layers.quarantine, "raw_line", 1)):
            assert store.rows().count() == left
            stored = spark.read.parquet(f"{store.root}/rows")
            assert stored.filter(F.lower(column).contains("gone-1")).count() == 0
            assert stored.filter(F.col(column).contains("stay")).count() > 0


def test_rolled_back_uploads_leave_all_layers(spark):
    files, lines = _upload_log(spark, [(1, "a", ["p", "q"]), (2, "b", ["p", "r"]), (3, "a", ["p", "s"]), (4, "c", ["p"])])
    layers = IntakeLayers(spark, PATIENT_RULES)
    early = files.filter("file_id < 4"), lines.filter("file_id < 4")
    layers.ingest(*early)

    def state():
        patients = {row.id: row.file_id for row in spark.table("rollback_patients").collect()}
        return [row[1:] for row in _ids(layers.raw)], patients

    whole = [(3, "p"), (3, "s"), (2, "p"), (2, "r")], {"p": 3, "q": 1, "r": 2, "s": 3}
    assert state() == whole
    layers.roll_back(spark.createDataFrame([], "file_id bigint"), *early)
    assert state() == whole
    for _ in range(2):
        layers.roll_back(spark.createDataFrame([(3,), (99,), (3,)], "file_id bigint"), *early)
        assert state() == ([(1, "p"), (1, "q"), (2, "p"), (2, "r")], {"p": 2, "q": 1, "r": 2})
    layers.ingest(files, lines)
    assert state()[1] == {"p": 4, "q": 1, "r": 2}
    assert _ids(layers.clean) == _ids(layers.raw) == [("a", 1, "p"), ("a", 1, "q"), ("b", 2, "p"), ("b", 2, "r"), ("c", 4, "p")]
