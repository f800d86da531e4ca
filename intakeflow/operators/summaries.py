"""Small stored summaries of large sets and distributions, and a file layout for two filters.

* A month's patient keys are kept as a theta sketch.  Sketches of any two months give the sizes of their
  intersection and differences without reading rows again.  New uploads only add sketches of their own.
* Amounts are kept as quantile sketches (KLL), which merge, so an upload is compared with all months before it
  without sorting them.
* ``spread_in_grid`` deals rows into files by one column and then by another, so that a filter on either reads few files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from intakeflow.operators.ordering import number_rows

THETA_SIZE_LOG = 18  # 262,144 hashes, 2 MB at most; the error of an intersection is 0.1% of the union at most
KLL_SIZE = 2000  # rank error below 0.2%
STEPS = 500  # shares of a distribution at which two of them are compared


def key_summaries(rows: DataFrame, month: str, key: str) -> DataFrame:
    """(month, keys): one sketch per month of the keys that are not null."""
    known = rows.filter(F.col(key).isNotNull() & F.col(month).isNotNull())
    return known.groupBy(F.col(month).alias("month")).agg(F.theta_sketch_agg(key, THETA_SIZE_LOG).alias("keys"))


def compare_months(summaries: DataFrame) -> DataFrame:
    """Keys of each pair of months, kept, lost and gained, from stored summaries; a month may have several."""
    merged = summaries.groupBy("month").agg(F.theta_union_agg("keys", THETA_SIZE_LOG).alias("keys"))
    months = F.array(*[F.lit(row.month) for row in summaries.select("month").distinct().collect()]).cast("array<string>")
    later = F.filter(months, lambda month: month > F.col("month"))
    earlier = merged.select(F.col("month").alias("from_month"), F.col("keys").alias("a"), F.explode(later).alias("to_month"))
    pairs = earlier.join(merged.select(F.col("month").alias("to_month"), F.col("keys").alias("b")), "to_month")

    def size(sketch: F.Column, name: str) -> F.Column:
        return F.theta_sketch_estimate(sketch).cast("double").alias(name)

    return pairs.select(
        "from_month", "to_month", size(F.col("a"), "from_keys"), size(F.col("b"), "to_keys"),
        size(F.theta_intersection("a", "b"), "kept"), size(F.theta_difference("a", "b"), "lost"),
        size(F.theta_difference("b", "a"), "gained"),
    )


@F.pandas_udf(DoubleType())
def largest_gap(first: pd.Series, second: pd.Series) -> pd.Series:
    """Largest difference between two distributions, each given by its quantiles at equal steps."""

    def gap(one: np.ndarray, other: np.ndarray) -> float:
        at = np.concatenate([one, other])
        passed = (np.searchsorted(side, at, side="right") / len(side) for side in (one, other))
        return float(np.abs(np.subtract(*passed)).max())

    return pd.Series(list(map(gap, first, second)), dtype=float)


def drift_from_earlier(rows: DataFrame, upload: list[str], month: str, value: str) -> DataFrame:
    """Per upload with values: how far their distribution is from that of all earlier months.

    The difference is the largest between the shares of values up to any amount.  Each distribution is taken
    at the amounts by which another 1/500 of its values has passed, which misses less than that.
    """
    known = rows.filter(F.col(value).isNotNull() & F.col(month).isNotNull())
    sketch = F.kll_sketch_agg_double(value, KLL_SIZE)
    uploads = known.groupBy(*upload, F.col(month).alias("month")).agg(F.count(value).alias("n"), sketch.alias("own"))
    by_month = known.groupBy(F.col(month).alias("earlier")).agg(F.count(value).alias("rows"), sketch.alias("sketch"))
    months = F.array(*[F.lit(row[0]) for row in known.select(month).distinct().collect()]).cast("array<string>")
    later = F.filter(months, lambda name: name > F.col("earlier"))
    before = by_month.withColumn("month", F.explode(later)).groupBy("month")
    before = before.agg(F.sum("rows").alias("earlier_rows"), F.kll_merge_agg_double("sketch", KLL_SIZE).alias("all"))
    steps = F.array(*[F.lit(step / STEPS) for step in range(1, STEPS + 1)])
    apart = largest_gap(F.kll_sketch_get_quantile_double("own", steps), F.kll_sketch_get_quantile_double("all", steps))
    met = uploads.join(before, "month")
    return met.select(*upload, F.col("n").alias("expense_rows"), "earlier_rows", apart.alias("rank_difference"))


def spread_in_grid(rows: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """``rows`` with ``cell``, one per file to be: equal slices by ``first``, each cut into equal parts by ``second``.

    Values that fill more than a part are cut as well, so no cell grows with a frequent value.
    """
    slices = max(int(files**0.5), 1)
    parts = files // slices
    total = max(rows.count(), 1)
    marked = rows.withColumns({"_all": F.lit(0), "_tie": F.xxhash64(*rows.columns)})
    sliced = number_rows(marked, "_all", first, second, "_tie").withColumn("_slice", F.floor(F.col("place") * slices / total))
    counts = sliced.groupBy("_slice").agg(F.count("*").alias("_size"))
    placed = number_rows(sliced.drop("place"), "_slice", second, first, "_tie").join(counts, "_slice")
    cell = F.col("_slice") * parts + F.floor(F.col("place") * parts / F.col("_size"))
    return placed.select(*rows.columns, cell.cast("int").alias("cell"))
