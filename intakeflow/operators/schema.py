"""Schema discovery over landing objects: header layouts, merged columns and value-derived types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.functions.csvline import header_names
from intakeflow.functions.numbers import rank_to_type, value_rank
from intakeflow.functions.text import empty_to_null




def header_column_order(headers: DataFrame, order_col: str = "file_id") -> DataFrame:
    """Union of header names, lower-cased, in order of first appearance.

    Objects are taken in ``order_col`` order and each header left to right.  Output: column_name,
    position (1-based).  Works on one row per object; the final ordering runs over distinct names.
    """
    named = headers.filter(F.col("header") != "").select(
        order_col, F.posexplode(header_names(F.col("header"))).alias("pos", "column_name")
    )
    first = named.groupBy("column_name").agg(F.min(F.struct(order_col, "pos")).alias("_first"))
    return first.select(
        "column_name",
        # one row per distinct column name, so a single ordered window is small
        F.row_number().over(Window.orderBy("_first")).cast("int").alias("position"),
    )






def csv_rows(lines: DataFrame, columns: list[str], lead: tuple[str, ...] | list[str] = ("path",)) -> DataFrame:
    """All-string table rows of parseable lines: ``lead`` columns then ``columns``; '' becomes NULL."""
    return lines.filter(F.col("raw_line").isNull()).select(
        *lead, *[empty_to_null(F.col(c)).alias(c) for c in columns]
    )


def infer_types(rows: DataFrame, columns: list[str], bigint_within_64_bits: bool = True) -> DataFrame:
    """Each column's type from its values: bigint < double < string, the widest value wins.

    NULL values are ignored and values are not trimmed (' 12' is a string).  A column without
    values is string.  One global aggregate (partial aggregation per task), then one row per column:
    column_name, data_type, non_null.
    """
    # ranked as one array: with an expression per column, the generated method is too long for the JVM to compile
    values = F.array(*[F.col(c).cast("string") for c in columns])
    ranks = rows.select(F.transform(values, lambda value: value_rank(value, bigint_within_64_bits)).alias("ranks"))
    aggs = []
    for i, c in enumerate(columns):
        rank = F.get("ranks", F.lit(i))
        aggs += [F.max(rank).alias(f"r_{c}"), F.count(rank).alias(f"n_{c}")]
    wide = ranks.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"r_{c}").alias("rank"), F.col(f"n_{c}").alias("non_null"))
                for c in columns
            ])
        ).alias("s")
    )
    return stacked.select(
        "s.column_name", rank_to_type(F.col("s.rank")).alias("data_type"), F.col("s.non_null").cast("bigint").alias("non_null")
    )
