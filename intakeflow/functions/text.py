"""Text expressions used by the clean layer and the reports.

All of them are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from intakeflow.functions.columns import as_column

# Any code point above U+007F.  Java regexes work on code points, so a character outside the
# basic plane (a surrogate pair in UTF-16) is one match and is removed whole.
NON_ASCII_PATTERN = r"[^\x00-\x7F]"

# Values that the suffix rule treats as "no value" once spaces are trimmed (the test is exact).
NULL_SENTINELS = ("", "null")


def strip_non_ascii(col: Column | str) -> Column:
    """Delete every code point above U+007F; keep all others, controls and spaces included.

    No transliteration and no normalisation: 'José' gives 'Jos', '李明' gives ''.  NULL stays NULL.
    """
    return F.regexp_replace(as_column(col), NON_ASCII_PATTERN, "")


def trim_spaces(col: Column | str) -> Column:
    """Remove U+0020 only from both ends; tabs and no-break spaces stay."""
    return F.trim(as_column(col))


def trim_to_null(col: Column | str) -> Column:
    """Tidy a text value: trim spaces, turn '' or exactly 'null' into NULL, lower-case the rest.

    The sentinel test is case-sensitive and happens before lower-casing, so 'NULL' gives 'null'.
    """
    trimmed = trim_spaces(col)
    return F.when(~trimmed.isin(*NULL_SENTINELS), F.lower(trimmed))


def patient_key(col: Column | str) -> Column:
    """The patient key of an id: spaces trimmed, lower-cased; NULL when the id is NULL or blank."""
    key = F.lower(trim_spaces(col))
    return F.when(key != "", key)


def empty_to_null(col: Column | str) -> Column:
    """'' becomes NULL; every other text is kept exactly."""
    c = as_column(col)
    return F.when(c != "", c)


def non_ascii_count(col: Column | str) -> Column:
    """Number of code points above U+007F in a value (a character outside the basic plane counts once)."""
    return F.size(F.regexp_extract_all(as_column(col), F.lit(f"({NON_ASCII_PATTERN})"), 1))


def has_non_ascii(col: Column | str) -> Column:
    return as_column(col).rlike(NON_ASCII_PATTERN)


def code_point_length(col: Column | str) -> Column:
    """Length in code points (Spark's ``length`` counts code points of UTF-8 text)."""
    return F.length(as_column(col))
