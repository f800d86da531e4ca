"""Column expressions: text cleansing, numeric parsing, CSV line handling."""

from intakeflow.functions.numbers import (
    DOUBLE_PATTERN,
    INTEGER_PATTERN,
    convert_text,
    parse_double,
    parse_long,
    value_rank,
)
from intakeflow.functions.text import (
    empty_to_null,
    has_non_ascii,
    non_ascii_count,
    patient_key,
    strip_non_ascii,
    trim_spaces,
    trim_to_null,
)

__all__ = [
    "DOUBLE_PATTERN",
    "INTEGER_PATTERN",
    "convert_text",
    "empty_to_null",
    "has_non_ascii",
    "non_ascii_count",
    "parse_double",
    "parse_long",
    "patient_key",
    "strip_non_ascii",
    "trim_spaces",
    "trim_to_null",
    "value_rank",
]
