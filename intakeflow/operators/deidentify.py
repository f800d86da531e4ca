"""A research copy of patients: keyed pseudonyms, coarse groups, and no group too small to hide in."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.dates import parse_day

GROUP = ["birth_decade", "gender", "state"]
MIN_GROUP = 5
HMAC_BLOCK = 64


def pseudonym(column: str, secret: str) -> Column:
    """HMAC-SHA256 of a text under ``secret``, in hexadecimal."""
    key = secret.encode()
    if len(key) > HMAC_BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(HMAC_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(column, "UTF-8")), 256))), 256)


def deidentify(patients: DataFrame, secret: str, min_group: int = MIN_GROUP) -> DataFrame:
    """Patients without direct identifiers; groups of fewer than ``min_group`` are withheld.

    A group is one birth decade, gender and state, where NULL is a value of its own.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    rows = patients.select(
        pseudonym("id", secret).alias("pseudonym"),
        (F.floor(F.year(parse_day("birth_date")) / 10) * 10).cast("int").alias("birth_decade"),
        F.upper("gender").alias("gender"), "state", "healthcare_coverage", "healthcare_expenses",
    )
    large = rows.groupBy(*GROUP).count().filter(F.col("count") >= min_group).alias("large")
    same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"large.{c}")) for c in GROUP]
    return rows.alias("rows").join(large, same, "left_semi")
