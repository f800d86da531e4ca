"""Landing paths that were uploaded more than once."""

from __future__ import annotations

from helpers import assert_same_rows

from intakeflow.operators.quality import rewritten_paths


def test_only_paths_with_several_uploads_are_reported(spark):
    uploads = [(1, "a", "e1"), (2, "b", "e2"), (3, "a", "e3"), (4, "c", "e4"), (5, "a", "e1"), (6, "c", "e4")]
    files = spark.createDataFrame(uploads, "file_id long, path string, etag string")
    assert_same_rows(rewritten_paths(files), [("a", 3, 1, 5, 2), ("c", 2, 4, 6, 1)])
    assert rewritten_paths(files.filter("file_id < 3")).count() == 0
