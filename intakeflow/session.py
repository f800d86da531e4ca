"""Session settings and the shared work folder.

Jobs that stage data, keep checkpoints or stream write below one shared folder: the directory the
cluster names in ``spark.checkpoint.dir``.  Every run takes a fresh, uniquely named subfolder, so no
job ever has to clear a folder it did not make.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every intake job relies on: UTC timestamps, adaptive execution (runtime coalescing,
# skew-join splitting and broadcast decisions from real sizes) and try-casts instead of errors.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.parquet.compression.codec": "snappy",
}


def build_session(master: str | None = None, app_name: str = "intakeflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the intake settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for staging, checkpoints and stream state (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    )
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; intake jobs need a shared folder for staging and checkpoints"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller itself has made in the same run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Delete what ``materialise`` writes within this block when it ends, so that only results are left.

    DataFrames made in the block must not be read after it, unless they read from somewhere else.
    """
    made: list[str] = []
    outer = _stages.set(made)
    try:
        yield
    finally:
        _stages.reset(outer)
        for stage in made:
            remove_own_folder(spark, stage)


def materialise(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared work folder and return it read back.

    Unlike ``persist``, the copy survives the loss of executors, and it cuts the lineage so later
    jobs do not recompute the source.
    """
    stage = new_work_dir(df.sparkSession, name)
    made = _stages.get()
    if made is not None:
        made.append(stage)
    df.write.mode("errorifexists").parquet(stage)
    return df.sparkSession.read.schema(df.schema).parquet(stage)
