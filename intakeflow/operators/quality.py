"""Landing data-quality reports: column profiles, conversion failures, non-ASCII text, header drift,
upload manifests and per-object reconciliation.

Column-wise profiles unpivot the rows into (column_name, value) pairs and aggregate by column; the
distinct counts then shuffle by (column_name, value), which spreads even a single dominant column
evenly, instead of planning one distinct aggregate per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.csvline import header_names, split_line
from intakeflow.functions.numbers import convert_text, normalise_type
from intakeflow.functions.text import code_point_length, has_non_ascii, non_ascii_count
from intakeflow.operators.mapping import Rule


def unpivot(df: DataFrame, columns: list[str], lead: list[str] = ()) -> DataFrame:
    """(lead..., column_name, value) for every row and column; values keep their exact text."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_p")
    return df.select(*lead, pairs).select(*lead, "_p.column_name", "_p.value")


def column_profile(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, nulls, blanks, distinct non-NULL texts, code-point lengths, padded, non-ASCII."""
    long = unpivot(rows, columns)
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v == "").alias("blanks"),
        F.count_distinct(v).alias("distinct_values"),
        F.min(code_point_length(v)).cast("int").alias("min_length"),
        F.max(code_point_length(v)).cast("int").alias("max_length"),
        F.count_if(v.startswith(" ") | v.endswith(" ")).alias("padded"),
        F.count_if(has_non_ascii(v)).alias("non_ascii"),
    )


def cast_failures(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per numeric target column and distinct failing text: occurrences.

    A failure is a non-NULL source text whose conversion to the target type gives NULL.
    """
    by_lower = {c.lower(): c for c in rows.columns}
    numeric = [(r, by_lower[r.source.lower()]) for r in rules
               if normalise_type(r.target_type) in ("bigint", "double") and r.source.lower() in by_lower]
    if not numeric:
        return rows.sparkSession.createDataFrame([], "column_name string, failed_value string, occurrences bigint")
    pairs = F.explode(F.array(*[
        F.struct(
            F.lit(r.target).alias("column_name"),
            F.col(src).alias("value"),
            convert_text(F.col(src), normalise_type(r.target_type)).isNull().alias("failed"),
        )
        for r, src in numeric
    ])).alias("_p")
    long = rows.select(pairs).select("_p.*")
    return (
        long.filter(F.col("value").isNotNull() & F.col("failed"))
        .groupBy("column_name", F.col("value").alias("failed_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def non_ascii_census(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per column with affected values: values holding non-ASCII code points and their total count."""
    long = unpivot(rows, columns).filter(F.col("value").isNotNull() & has_non_ascii("value"))
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("affected_values"),
        F.sum(non_ascii_count("value")).cast("bigint").alias("removed_code_points"),
    )


def header_drift(files: DataFrame, rules: list[Rule]) -> DataFrame:
    """Uploads whose header is not exactly the mapping's source columns in order.

    missing: source columns absent from the header (ignoring case), in rule order; extra: header
    names not among them, lower-cased, in header order; reordered: shared names in another order;
    recased: a name that matches only when case is ignored.
    """
    src = [r.source for r in rules]
    src_arr = F.array(*[F.lit(s) for s in src])
    src_lower = F.array(*[F.lit(s.lower()) for s in src])
    raw_names = F.when(F.col("header") == "", F.array().cast("array<string>")).otherwise(F.split("header", ","))
    lower_names = header_names(F.col("header"))
    missing = F.filter(src_arr, lambda s: ~F.array_contains(lower_names, F.lower(s)))
    extra = F.filter(lower_names, lambda h: ~F.array_contains(src_lower, h))
    shared_in_header = F.filter(lower_names, lambda h: F.array_contains(src_lower, h))
    shared_in_rules = F.filter(src_lower, lambda s: F.array_contains(lower_names, s))
    recased = F.exists(
        raw_names, lambda h: (~F.array_contains(src_arr, h)) & F.array_contains(src_lower, F.lower(h))
    )
    return files.filter(F.col("header") != F.lit(",".join(src))).select(
        "file_id", "path",
        missing.alias("missing"),
        extra.alias("extra"),
        (shared_in_header != shared_in_rules).alias("reordered"),
        recased.alias("recased"),
    )


def upload_line_counts(records: DataFrame) -> DataFrame:
    """Per upload id: data lines and malformed lines (pre-aggregated before any join)."""
    return records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("raw_line").alias("malformed")
    )


def landing_manifest(inventory: DataFrame, records: DataFrame) -> DataFrame:
    """One row per upload: partition, current or not, header width and line counts."""
    counts = upload_line_counts(records)
    width = F.when(F.col("header") == "", F.lit(0)).otherwise(F.size(F.split("header", ",")))
    return inventory.join(counts, "file_id", "left").select(
        "file_id", "path", "intake_month", "modified_at", "is_current",
        width.cast("int").alias("header_columns"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("malformed", F.lit(0)).cast("bigint").alias("malformed"),
    )


# Kinds of malformed landing line, in the order they are tested.
MALFORMATION_KINDS = ["unterminated_quote", "bad_quoting", "too_few_fields", "too_many_fields", "other"]


def quarantine_summary(current: DataFrame, records: DataFrame) -> DataFrame:
    """Malformed lines per current upload and kind of malformation, with the first such line.

    A line has an unterminated quote when it holds an odd number of double quotes; bad quoting when
    its quotes balance but it is not a sequence of well-formed fields (text around a quoted field,
    a quote inside an unquoted one); otherwise its field count is compared with its header's.
    Lines are reduced per (upload, quote parity, well-formedness, field count) before the join with
    the inventory, so an upload holding most of the bad lines adds one row to the join, not millions.
    """
    line = F.col("raw_line")
    tokens = split_line(line)
    shape = (
        records.filter(line.isNotNull())
        .select(
            "file_id", "line_no",
            ((F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1).alias("odd_quotes"),
            (F.array_join(tokens, ",") == line).alias("well_formed"),
            F.size(tokens).alias("fields"),
        )
        .groupBy("file_id", "odd_quotes", "well_formed", "fields")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"))
    )
    width = F.when(F.col("header") == "", F.lit(0)).otherwise(F.size(F.split("header", ",")))
    kind = (
        F.when(F.col("odd_quotes"), F.lit("unterminated_quote"))
        .when(~F.col("well_formed"), F.lit("bad_quoting"))
        .when(F.col("fields") < F.col("width"), F.lit("too_few_fields"))
        .when(F.col("fields") > F.col("width"), F.lit("too_many_fields"))
        .otherwise(F.lit("other"))
    )
    return (
        shape.join(current.select("file_id", "path", width.alias("width")), "file_id")
        .groupBy("file_id", "path", kind.alias("kind"))
        .agg(F.sum("lines").alias("lines"), F.min("first_line_no").alias("first_line_no"))
    )


def truncated_uploads(current: DataFrame, records: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Current uploads far smaller than their intake month's median upload: likely cut-off transfers.

    Lines are counted per upload first (one partial row per task and upload), so the join and the
    per-month medians run over one row per upload, never over lines.  An upload is reported when its
    data lines or its bytes fall below ``ratio`` times the month's median (uploads outside a month
    folder form one group).
    """
    counts = upload_line_counts(records)
    uploads = current.join(counts, "file_id", "left").select(
        "file_id", "path", "intake_month",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "size_bytes",
    )
    medians = uploads.groupBy(F.col("intake_month").alias("_month")).agg(
        F.median("lines").alias("median_lines"), F.median("size_bytes").alias("median_size_bytes")
    )
    flagged = uploads.join(medians, F.col("intake_month").eqNullSafe(F.col("_month"))).select(
        "file_id", "path", "intake_month", "lines", "size_bytes",
        "median_lines", "median_size_bytes",
        (F.col("lines") < F.col("median_lines") * ratio).alias("short_lines"),
        (F.col("size_bytes") < F.col("median_size_bytes") * ratio).alias("small_size"),
    )
    return flagged.filter(F.col("short_lines") | F.col("small_size"))


def rewritten_paths(files: DataFrame) -> DataFrame:
    """Paths uploaded more than once: uploads, first and last upload id, distinct etags."""
    return (
        files.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
            F.count_distinct("etag").alias("distinct_etags"),
        )
        .filter(F.col("uploads") >= 2)
    )


def layer_reconcile(current: DataFrame, lines: DataFrame, raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per current object: lines landed, malformed, raw rows and clean rows, each traced by its object's path."""
    landed = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.count("raw_line").alias("malformed")
    )
    raw_n = raw.groupBy("path").agg(F.count(F.lit(1)).alias("raw_rows"))
    clean_n = clean.groupBy("path").agg(F.count(F.lit(1)).alias("clean_rows"))
    out = current.select("file_id", "path")
    for part in (landed, raw_n, clean_n):
        out = out.join(part, "path", "left")
    return out.select(
        "file_id", "path",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "malformed", "raw_rows", "clean_rows")],
    )
