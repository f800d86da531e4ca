"""Reference SQL fragments (DuckDB dialect) over the intake tables.

They state the intake rules in plain SQL so that tests can compare the Spark jobs with an
independent formulation: which uploads are current, how landing text converts to raw types, and how
the clean layer is derived.  The job modules build their reference queries from these pieces.
"""

from __future__ import annotations

from intakeflow.sources.tables import PATIENT_LANDING_COLUMNS, PATIENT_RAW_SCHEMA

INTEGER_RE = "[+-]?[0-9]+"
DOUBLE_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def convert_sql(col: str, typ: str, alias: str | None = None) -> str:
    """Landing text to a raw type: '' is NULL; numbers must match the patterns after trimming spaces."""
    a = alias or col
    t = f"trim({col}, ' ')"
    if typ == "bigint":
        return f"CASE WHEN regexp_full_match({t}, '{INTEGER_RE}') THEN TRY_CAST({t} AS BIGINT) END AS {a}"
    if typ == "double":
        return f"CASE WHEN regexp_full_match({t}, '{DOUBLE_RE}') THEN TRY_CAST({t} AS DOUBLE) END AS {a}"
    return f"NULLIF({col}, '') AS {a}"


RAW_SELECT = ",\n  ".join(convert_sql(c, t) for c, t in PATIENT_RAW_SCHEMA)
LANDING_SELECT = ",\n  ".join(f"NULLIF({c}, '') AS {c}" for c in PATIENT_LANDING_COLUMNS)
RAW_COLUMNS_SQL = ", ".join(c for c, _ in PATIENT_RAW_SCHEMA)


def uploads_cte(which: str = "current") -> str:
    """CTEs ``up`` (chosen uploads), ``lines`` (their lines with path and header) and ``ok`` (parseable)."""
    pick = {"current": "file_id = max_id", "first": "file_id = min_id", "all": "TRUE"}[which]
    return f"""up AS (
  SELECT * FROM (
    SELECT *, max(file_id) OVER (PARTITION BY path) AS max_id, min(file_id) OVER (PARTITION BY path) AS min_id
    FROM landing_files) WHERE {pick}
),
lines AS (
  SELECT r.*, u.path, u.header FROM patient_records r JOIN up u USING (file_id)
),
ok AS (SELECT * FROM lines WHERE raw_line IS NULL)"""


def raw_cte(which: str = "current", name: str = "raw", trace: bool = False, extra: tuple[str, ...] = (),
            source: str = "ok", with_uploads: bool = True) -> str:
    """``<name>``: the converted rows of the chosen uploads.

    ``trace`` puts file_id and line_no first; ``extra`` appends select expressions after the raw
    columns; ``source`` names the CTE of parseable lines to convert.
    """
    lead = "file_id, line_no,\n  " if trace else ""
    tail = "".join(f",\n  {e}" for e in extra)
    head = f"{uploads_cte(which)},\n" if with_uploads else ""
    return f"""{head}{name} AS (
  SELECT {lead}{RAW_SELECT}{tail}
  FROM {source}
)"""


def key_sql(col: str = "id") -> str:
    """The patient key: spaces trimmed, lower-cased, NULL when blank."""
    return f"NULLIF(lower(trim({col}, ' ')), '')"


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '[^\\x00-\\x7F]', '', 'g')"


def tidy_sql(col: str) -> str:
    return f"CASE WHEN trim({col}, ' ') IN ('', 'null') THEN NULL ELSE lower(trim({col}, ' ')) END"


CLEAN_SELECT = (
    f"id, birth_date, {strip_sql('first_name')} AS first_name, social_sec_num, "
    f"{tidy_sql('suffix')} AS suffix, {strip_sql('surname')} AS last_name"
)
