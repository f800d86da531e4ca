"""RFC 4180 line handling as Spark expressions.

Spark's CSV reader binds fields by position and cannot say which line of which object a row came
from.  Landing objects use several header layouts and the reports need line numbers, so the landing
reader scans objects as text and splits each line with these expressions instead: quoted fields may
hold commas and doubled quotes; a line is well formed when it is made only of such fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from intakeflow.functions.columns import as_column

# One field: a quoted run with doubled inner quotes, or an unquoted run without commas or quotes.
# Possessive quantifiers keep the Java regex engine from deep backtracking on long fields.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
# Field extraction over the line with a comma put in front: every field with the comma before it.
# Each match consumes its comma, so an empty field is never a zero-length match (which the regex
# engine would step over).
TOKEN_PATTERN = rf",({FIELD_PATTERN})"




def split_line(line: Column | str) -> Column:
    """The raw fields of a line (quotes still on).

    A line without any double quote is split on commas directly; only lines holding a quote go
    through the field pattern.  Re-joining the fields with commas gives the line back exactly when
    the line is well formed.
    """
    c = as_column(line)
    return F.when(c.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(TOKEN_PATTERN), 1)).otherwise(
        F.split(c, ",", -1)
    )


def unquote(token: Column) -> Column:
    """Undo CSV quoting of one field: strip the outer quotes and make doubled quotes single."""
    return F.when(
        token.startswith('"'), F.replace(F.substring(token, 2, F.length(token) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(token)




def header_names(header: Column | str) -> Column:
    """The column names of a header line, lower-cased; an empty header has none."""
    h = as_column(header)
    return F.when(h == "", F.array().cast("array<string>")).otherwise(F.transform(F.split(h, ","), F.lower))


def quote_field(value: Column | str) -> Column:
    """Encode one value as a CSV field: quoted (inner quotes doubled) when it holds , " CR or LF."""
    v = as_column(value)
    needs = v.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)

