"""Numeric parsing rules of the raw layer and the type ranks of schema discovery.

Spark's own casts accept more than the intake rules allow ('1.5d', '12.7' to long gives NULL but
'1_000' or padded tabs behave differently across engines), so every conversion first checks the text
against an explicit pattern and only then try-casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from intakeflow.functions.columns import as_column
from intakeflow.functions.text import trim_spaces

# An optional sign followed by decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number with an optional exponent: '1', '1.', '.5', '1.5e-3'.
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Type ranks used when a column's type is derived from its values.
TYPE_RANKS = {"bigint": 1, "double": 2, "string": 3}
RANK_NAMES = {rank: name for name, rank in TYPE_RANKS.items()}


def parse_long(col: Column | str) -> Column:
    """Text to bigint: spaces trimmed, an optional sign and digits within 64 bits, else NULL."""
    t = trim_spaces(col)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_double(col: Column | str) -> Column:
    """Text to double: spaces trimmed, must match DOUBLE_PATTERN, else NULL ('1,234.56', '42.1d')."""
    t = trim_spaces(col)
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))


def convert_text(col: Column | str, target_type: str) -> Column:
    """Convert landing text to a raw-layer type; '' is NULL and a failed conversion is NULL."""
    c = as_column(col)
    t = normalise_type(target_type)
    if t == "bigint":
        return parse_long(c)
    if t == "double":
        return parse_double(c)
    if t == "string":
        return F.when(c != "", c)
    raise ValueError(f"unsupported target type {target_type!r}")


def normalise_type(name: str) -> str:
    n = name.strip().lower()
    return {"long": "bigint", "int64": "bigint", "bigint": "bigint", "double": "double", "float64": "double",
            "string": "string", "str": "string"}.get(n, n)


def value_rank(col: Column | str, bigint_within_64_bits: bool = True) -> Column:
    """Rank one value: 1 bigint, 2 double, 3 string; NULL for NULL.  Values are not trimmed."""
    c = as_column(col)
    is_int = c.rlike(INTEGER_PATTERN)
    if bigint_within_64_bits:
        is_int = is_int & c.try_cast("bigint").isNotNull()
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        # numbers start with a character from '+' to '9'; comparing that is far cheaper than the patterns
        .when((c < "+") | (c >= ":"), F.lit(TYPE_RANKS["string"]))
        .when(is_int, F.lit(TYPE_RANKS["bigint"]))
        .when(c.rlike(DOUBLE_PATTERN), F.lit(TYPE_RANKS["double"]))
        .otherwise(F.lit(TYPE_RANKS["string"]))
    )


def rank_to_type(rank: Column) -> Column:
    """Turn a column's highest rank into its type name; no value at all means string."""
    return (
        F.when(rank == TYPE_RANKS["bigint"], F.lit("bigint"))
        .when(rank == TYPE_RANKS["double"], F.lit("double"))
        .otherwise(F.lit("string"))
    )
