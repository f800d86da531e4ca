"""Reader for the landing folder: CSV objects under ``<root>/<prefix>/intake_month=YYYY-MM/``.

Objects are read as text so that one splittable scan serves every header layout:

* each line gets its line number from its position in the object (a per-split count, summed over
  the splits of the object; no object is ever gathered into one task);
* each object's first line is its header, and every field is bound to a column by that header's
  names, ignoring case, never by position;
* lines that are not well-formed CSV, or whose field count differs from the header's, come back with
  their text in ``raw_line`` and NULL fields, so they can be quarantined instead of failing the run.

The result has the line shape used across the library:
``path, intake_month, line_no, header, <columns>, raw_line`` (empty fields stay '').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.functions.columns import built_once
from intakeflow.functions.csvline import header_names, split_line, unquote
from intakeflow.session import materialise
from intakeflow.sources.tables import LANDING_PREFIX, PATIENT_LANDING_COLUMNS
from intakeflow.sources.uploads import intake_month

OBJECT_GLOB = "*.csv"


def _root_path(root: str) -> str:
    """The path part of a folder URI ('/data/x' for 'file:/data/x', '/x' for 's3a://bucket/x')."""
    r = root.rstrip("/")
    if "://" in r:
        after = r.split("://", 1)[1]
        return "/" + after.split("/", 1)[1] if "/" in after else ""
    if r.startswith("file:"):
        return r[len("file:"):]
    return r


def object_path(file_uri_col, root: str) -> F.Column:
    """An object's path relative to the landing root, as uploads name it ('patients/...')."""
    decoded = F.url_decode(F.replace(file_uri_col, F.lit("+"), F.lit("%2B")))
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?/*\Q" + _root_path(root).lstrip("/") + r"\E/(.*)$"
    return F.regexp_extract(decoded, pattern, 1)


def _folder_paths(root: str, prefix: str, partitions: list[str] | None) -> list[str]:
    base = f"{root.rstrip('/')}/{prefix}"
    if partitions is None:
        return [base]
    return [f"{base}/intake_month={p}" for p in partitions]


def _filesystem(root: str):
    """A pyarrow filesystem and base path for a folder path or URI (s3a and s3n map to s3)."""
    import pyarrow.fs as pafs

    r = root.rstrip("/")
    if r.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + r[len("file:"):].lstrip("/")
    if "://" in r:
        scheme, rest = r.split("://", 1)
        if scheme in ("s3a", "s3n"):
            r = "s3://" + rest
        return pafs.FileSystem.from_uri(r)
    return pafs.LocalFileSystem(), r


def _list_folder(root: str):
    """mapInPandas body: list every file below each given folder (relative paths, size, mtime)."""
    def run(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        fs, base = _filesystem(root)
        for pdf in batches:
            out = []
            for folder in pdf["folder"]:
                for info in fs.get_file_info(pafs.FileSelector(f"{base}/{folder}", recursive=True)):
                    name = info.path.rsplit("/", 1)[-1]
                    if info.type == pafs.FileType.File and not name.startswith(("_", ".")):
                        out.append((info.path[len(base) + 1:], info.size, info.mtime))
            yield pd.DataFrame(out, columns=["path", "size_bytes", "modified_at"])

    return run


def list_objects(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX,
                 partitions: list[str] | None = None) -> DataFrame:
    """Every object under the prefix, zero-byte ones included: path, intake_month, size, modified time.

    Spark's file sources skip zero-byte files, so objects are listed with a filesystem listing:
    the partition folders on the driver (one entry per month), then each folder by its own task.
    """
    import pyarrow.fs as pafs

    fs, base = _filesystem(root)
    if partitions is None:
        infos = fs.get_file_info(pafs.FileSelector(f"{base}/{prefix}", allow_not_found=True))
        folders = [f"{prefix}/{i.base_name}" for i in infos if i.type == pafs.FileType.Directory]
    else:
        folders = [f"{prefix}/intake_month={p}" for p in partitions]
    listing = spark.createDataFrame([(f,) for f in folders], "folder string")
    if folders:
        listing = listing.repartition(min(len(folders), spark.sparkContext.defaultParallelism))
    files = listing.mapInPandas(
        _list_folder(root), "path string, size_bytes bigint, modified_at timestamp"
    ).filter(F.col("path").endswith(OBJECT_GLOB.lstrip("*")))
    return files.select("path", intake_month(F.col("path")).alias("intake_month"), "size_bytes", "modified_at")


def scan_text(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX,
              partitions: list[str] | None = None) -> DataFrame:
    """The landing objects as text lines with their file location (value, _uri, _block)."""
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", OBJECT_GLOB)
        .text(_folder_paths(root, prefix, partitions))
    )
    return text.select(
        "value",
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def read_numbered_lines(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX,
                        partitions: list[str] | None = None,
                        columns: list[str] = PATIENT_LANDING_COLUMNS) -> DataFrame:
    """Every line of every object with its 0-based index in the object and the object's header."""
    return number_lines(scan_text(spark, root, prefix, partitions), root, columns)


@built_once
def column_places(columns: tuple[str, ...]) -> F.Column:
    """The position of each of ``columns`` in ``header``, from 1; 0 for a column that it lacks."""
    names = F.transform(F.array(header_names(F.col("header"))), lambda found: F.transform(
        F.array(*[F.lit(c) for c in columns]), lambda c: F.array_position(found, c).cast("int")
    ))
    return F.get(names, F.lit(0))


def _split_table(seq: DataFrame, root: str) -> DataFrame:
    """One row per file split: where its lines start in the object, and the object's header facts.

    Everything that depends only on the object (path, partition, header) is computed here once per
    split instead of once per line.  Lines are only counted; of their text, the first of each object
    is fetched afterwards.
    """
    counted = seq.groupBy("_uri", "_block").agg(F.min("_seq").alias("_first_seq"), F.count("*").alias("_n"))
    by_object = Window.partitionBy("_uri").orderBy("_block")
    splits = materialise(counted.select(
        "_uri",
        "_block",
        "_first_seq",
        F.coalesce(F.sum("_n").over(by_object.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.first("_first_seq").over(by_object).alias("_header_seq"),
    ), "landing-splits")
    heads = splits.filter(F.col("_first_seq") == F.col("_header_seq")).select("_header_seq")
    headers = seq.join(F.broadcast(heads), seq["_seq"] == heads["_header_seq"]).select("_header_seq", F.col("value").alias("header"))
    path = object_path(F.col("_uri"), root)
    return splits.join(headers, "_header_seq").select(
        "_uri", "_block", "_first_seq", "_before",
        path.alias("path"),
        intake_month(path).alias("intake_month"),
        "header",
        F.size(header_names(F.col("header"))).alias("_width"),
    )


class LandingScan:
    """One text scan of landing objects, stored with a row id per line, and its split table.

    Rows of one file split are read in order by one task, so (row id - first row id of the split)
    plus the line count of the object's earlier splits gives a line's index in its object (0 is the
    header).  The lines and their ids are written to the shared work folder first, and the split table
    and all later reads come from there: ids would differ if the objects were scanned again with other
    splits, as happens when executors join or leave.  The split table has one row of under a kilobyte per
    split and is broadcast: joined in a shuffle, all text would move and each large object would be gathered
    into one task.
    """

    def __init__(self, located: DataFrame, root: str):
        ids = F.monotonically_increasing_id().alias("_seq")
        self.seq = materialise(located.select("value", "_uri", "_block", ids), "landing-lines")
        self.splits = materialise(_split_table(self.seq, root), "landing-objects")

    def headers(self) -> DataFrame:
        """One row per object with a first line: path, intake_month, header."""
        return self.splits.select("path", "intake_month", "header").distinct()

    def numbered(self, columns: list[str] = PATIENT_LANDING_COLUMNS) -> DataFrame:
        """path, intake_month, line_no, header, line, _width and _places, the header position of each column."""
        splits = self.splits.withColumn("_places", column_places(tuple(columns)))
        joined = self.seq.join(F.broadcast(splits), ["_uri", "_block"])
        return joined.select(
            "path",
            "intake_month",
            (F.col("_seq") - F.col("_first_seq") + F.col("_before")).cast("int").alias("line_no"),
            "header",
            F.col("value").alias("line"),
            "_width",
            "_places",
        )


def number_lines(located: DataFrame, root: str, columns: list[str] = PATIENT_LANDING_COLUMNS) -> DataFrame:
    """Number the lines of a text scan (value, _uri, _block) within their objects; see LandingScan."""
    return LandingScan(located, root).numbered(columns)


@built_once
def _rank_columns(root: str) -> list[F.Column]:
    in_order = Window.partitionBy("_uri").orderBy("_block", "_seq")
    return [
        object_path(F.col("_uri"), root).alias("path"),
        (F.row_number().over(in_order) - 1).alias("line_no"),
        F.first("value").over(in_order).alias("header"),
        F.col("value").alias("line"),
    ]


@built_once
def _header_columns(columns: tuple[str, ...]) -> list[F.Column]:
    month, width = intake_month(F.col("path")), F.size(header_names(F.col("header")))
    return [month.alias("intake_month"), width.alias("_width"), column_places(columns).alias("_places")]


def number_few_lines(located: DataFrame, root: str, columns: list[str] = PATIENT_LANDING_COLUMNS) -> DataFrame:
    """Number lines like ``number_lines``, in one task and without storing them first.

    For a text scan that Spark reads as one partition: there, starting the jobs of a ``LandingScan`` takes far
    longer than the lines do.  A line's number is its rank in its object, however often it is computed.
    """
    ids = F.monotonically_increasing_id().alias("_seq")
    ranked = located.coalesce(1).select("value", "_uri", "_block", ids).select(*_rank_columns(root))
    return ranked.select("path", "line_no", "header", "line", *_header_columns(tuple(columns)))


@built_once
def _field_columns(columns: tuple[str, ...]) -> tuple[F.Column, F.Column, F.Column, list[F.Column]]:
    """The tokens of a line, whether it is well formed, its fields in the order of ``columns``, and the result."""
    # the fields re-joined must give back the whole line: no character was skipped between matches
    ok = (F.array_join("_tokens", ",") == F.col("line")) & (F.size("_tokens") == F.col("_width"))
    # position 0 is a column that the header lacks
    fields = F.transform("_places", lambda place: unquote(F.get("_tokens", place - 1)))
    return split_line(F.col("line")).alias("_tokens"), ok.alias("_ok"), F.when(F.col("_ok"), fields).alias("_fields"), [
        *[F.get("_fields", F.lit(i)).alias(c) for i, c in enumerate(columns)],
        F.when(~F.col("_ok"), F.col("line")).alias("raw_line"),
    ]


def parse_lines(numbered: DataFrame, columns: list[str] = PATIENT_LANDING_COLUMNS) -> DataFrame:
    """Bind each data line's fields to ``columns`` by its object's header; flag malformed lines.

    ``numbered`` comes from ``number_lines`` with the same ``columns``.  Fields are extracted once
    per line and put in order as one array.  An expression per column would make Spark generate a method
    too long for the JVM to compile, which then runs several times slower.
    """
    tokens, ok, fields, result = _field_columns(tuple(columns))
    data = numbered.filter(F.col("line_no") > 0).select(
        "path", "intake_month", "line_no", "header", "line", "_width", "_places", tokens
    )
    data = data.select("*", ok).select("*", fields)
    return data.select("path", "intake_month", "line_no", "header", *result)


def read_landing_lines(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX,
                       columns: list[str] = PATIENT_LANDING_COLUMNS,
                       partitions: list[str] | None = None) -> DataFrame:
    """All data lines of the landing folder, fields bound by header name; see the module notes."""
    return parse_lines(read_numbered_lines(spark, root, prefix, partitions, columns), columns)


def attach_file_ids(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Add the upload id of each line's object from the current-upload inventory (joined on path).

    The inventory's paths and ids are broadcast, so the lines of a large object stay spread over tasks.
    """
    return lines.join(F.broadcast(current.select("path", "file_id")), "path", "left").select("file_id", *lines.columns)


def read_objects(spark: SparkSession, root: str, paths: list[str],
                 columns: list[str] = PATIENT_LANDING_COLUMNS) -> DataFrame:
    """The data lines of exactly the named objects (paths relative to ``root``), without listing the folder."""
    if not paths:
        schema = ", ".join(
            ["path string", "intake_month string", "line_no int", "header string"]
            + [f"`{c}` string" for c in columns] + ["raw_line string"]
        )
        return spark.createDataFrame([], schema)
    text = spark.read.text([f"{root.rstrip('/')}/{p}" for p in paths])
    located = text.select(
        "value",
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    return parse_lines(number_lines(located, root, columns), columns)
