"""Dates written as text in landing lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from intakeflow.functions.columns import as_column

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def parse_day(col: Column | str) -> Column:
    """'YYYY-MM-DD' or 'MM/DD/YYYY' as a date; any other text, or a day that does not exist, is NULL."""
    text = as_column(col)
    us = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2))
    return F.when(text.rlike(ISO_DATE), text).when(text.rlike(US_DATE), us).try_cast("date")
