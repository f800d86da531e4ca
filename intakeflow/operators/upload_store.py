"""A stored layer that knows the upload of every row, so uploads can be replaced, taken back or cleaned of rows.

Rows are appended in batches, one folder per run that has something to add.  A small table names the uploads that
count, each with the batch that holds its rows.  Readers use a catalog view that joins the two:

    rows/batch=<id>/...        path, file_id, line_no and the layer's columns
    uploads-<id>/...           path, file_id, batch of the uploads that count

A change writes new files and a new table of uploads first, and then replaces the view.  That is one catalog update, so
a reader sees an object's old rows or its new ones and never half of them, on any file system.  A run that
stops on the way leaves files that no reader sees, and the next run starts afresh.

Rows that no longer count stay stored until they are removed for good.  That rewrites only the batches
that hold such rows, and deletes the old files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.session import materialise, new_work_dir, passing_stages, remove_own_folder

LINE = ["path", "file_id", "line_no"]
LINE_SCHEMA = "path string, file_id bigint, line_no int"


class UploadStore:
    """A layer of ``columns`` (DDL), read through the catalog view ``view``."""

    def __init__(self, spark: SparkSession, view: str, columns: str):
        self.spark, self.view = spark, view
        self.root = new_work_dir(spark, f"layer-{view}")
        empty = spark.createDataFrame([], f"{LINE_SCHEMA}, {columns}")
        self.names = empty.columns
        self._append(empty)
        self._switch(spark.createDataFrame([], "path string, file_id bigint, batch string"))

    def rows(self) -> DataFrame:
        """The rows of all uploads that count, with the line that each came from."""
        return self.spark.table(self.view)

    def uploads(self) -> DataFrame:
        """(path, file_id, batch) of the uploads that count, also those without rows."""
        return self.spark.read.parquet(self.current)

    def _append(self, rows: DataFrame) -> str:
        batch = f"b{uuid.uuid4().hex[:12]}"
        rows.select(self.names).write.option("compression", "snappy").parquet(f"{self.root}/rows/batch={batch}")
        return batch

    def _switch(self, uploads: DataFrame) -> None:
        """Store a new table of uploads and let readers use it from now on."""
        path = f"{self.root}/uploads-{uuid.uuid4().hex[:12]}"
        uploads.select("path", "file_id", "batch").write.parquet(path)
        columns = ", ".join(f"r.`{name}`" for name in self.names)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} AS SELECT {columns} FROM parquet.`{self.root}/rows` r "
            f"JOIN parquet.`{path}` u ON r.batch = u.batch AND r.file_id = u.file_id"
        )
        self.current = path

    def keep(self, uploads: DataFrame, rows: DataFrame) -> bool:
        """Let exactly ``uploads`` (path, file_id) count; those that did not so far take theirs from ``rows``.

        Rows of all other uploads stay as they are stored.  Returns whether there was anything to change.
        """
        with passing_stages(self.spark):
            known = self.uploads()
            wanted = materialise(uploads.select("path", "file_id").distinct(), "wanted-uploads")
            new = materialise(wanted.join(known, ["path", "file_id"], "left_anti"), "new-uploads")
            kept = known.join(wanted, ["path", "file_id"], "left_semi")
            if not new.isEmpty():
                batch = self._append(rows.join(new.select("file_id"), "file_id", "left_semi"))
                kept = kept.unionByName(new.withColumn("batch", F.lit(batch)))
            elif known.count() == wanted.count():
                return False
            self._switch(kept)
        return True

    def remove(self, find: Callable[[DataFrame], DataFrame]) -> bool:
        """Remove rows for good, also from uploads that no longer count.

        ``find`` is given all stored rows and returns those to remove.  Readers that started before may fail when
        the old files go.  Returns whether there were any.
        """
        with passing_stages(self.spark):
            stored = self.spark.read.parquet(f"{self.root}/rows")
            gone = materialise(find(stored).select("batch", "file_id", "line_no").distinct(), "rows-to-remove")
            batches = [row.batch for row in gone.select("batch").distinct().collect()]  # one per run that wrote
            if not batches:
                return False
            left = stored.filter(F.col("batch").isin(batches)).join(self.uploads(), ["batch", "file_id"], "left_semi")
            batch = self._append(left.join(gone, ["batch", "file_id", "line_no"], "left_anti"))
            rewritten = F.when(F.col("batch").isin(batches), F.lit(batch)).otherwise(F.col("batch"))
            self._switch(self.uploads().withColumn("batch", rewritten))
        for old in batches:
            remove_own_folder(self.spark, f"{self.root}/rows/batch={old}")
        return True
