"""The clean layer: six columns, ASCII-only names, surname renamed, suffix tidied.

One projection with native expressions; no shuffle and no Python evaluation, so the scan of the raw
layer reads only the five columns it needs and the whole job is one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.text import strip_non_ascii, trim_to_null

# The columns the clean job keeps from raw, in its order.
KEEP_COLUMNS = ["id", "birth_date", "first_name", "surname", "social_sec_num", "suffix"]


def select_columns(raw: DataFrame) -> DataFrame:
    """Keep the six columns the clean job uses, in its order."""
    return raw.select(*KEEP_COLUMNS)


def derive_columns(selected: DataFrame) -> DataFrame:
    """Replace first_name and suffix in place and append last_name (the stripped surname)."""
    return selected.withColumns(
        {
            "first_name": strip_non_ascii("first_name"),
            "suffix": trim_to_null("suffix"),
            "last_name": strip_non_ascii("surname"),
        }
    )


def drop_columns(derived: DataFrame) -> DataFrame:
    """Remove surname, leaving the clean layer's six columns."""
    return derived.drop("surname")


def cleanse_people(raw: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Raw patient rows to the clean layer: id, birth_date, first_name, social_sec_num, suffix, last_name.

    ``keep`` carries extra leading columns through (for example a source object id for tracing).
    """
    return raw.select(
        *[F.col(k) for k in keep],
        "id",
        "birth_date",
        strip_non_ascii("first_name").alias("first_name"),
        "social_sec_num",
        trim_to_null("suffix").alias("suffix"),
        strip_non_ascii("surname").alias("last_name"),
    )
