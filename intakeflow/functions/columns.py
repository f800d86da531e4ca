"""Small helpers shared by the expression modules."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def built_once(build: Callable) -> Callable:
    """Keep the expressions that ``build`` makes for its (hashable) arguments while the application runs.

    Making some hundred expressions takes longer than converting a small upload, and a job that runs after
    every upload needs the same ones each time.
    """

    @lru_cache(maxsize=64)
    def kept(application: str, *args):
        return build(*args)

    @wraps(build)
    def of(*args):
        return kept(SparkContext.getOrCreate().applicationId, *args)

    return of
