"""Jobs over the upload log (``landing_files`` and ``patient_records`` in a table folder).

Each job takes ``(spark, folder)`` and returns a DataFrame.  The upload log holds every upload with
its lines, rewrites included, so these reports cover history that a folder scan no longer shows.
Converted rows ("raw rows") use the ``patients_raw`` mapping from the folder's ``mapping_rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.operators import dependencies, graph, history, quality, reports
from intakeflow.operators.keyed_table import KeyedTable
from intakeflow.operators.mapping import apply_mapping, rules_from_table
from intakeflow.plans.intake_sql import CLEAN_SELECT, RAW_COLUMNS_SQL, key_sql, raw_cte, strip_sql, tidy_sql
from intakeflow.session import new_work_dir
from intakeflow.sources.tables import PATIENT_RAW_COLUMNS, read_table
from intakeflow.sources.uploads import (
    current_uploads,
    intake_tables,
    parseable,
    upload_inventory,
    upload_lines,
    upload_ranges,
)
from intakeflow.functions.text import strip_non_ascii, trim_to_null

NAME_COLUMNS = ["first_name", "surname", "maiden_name"]


def raw_rows(spark: SparkSession, folder: str, which: str = "current", trace: bool = True) -> DataFrame:
    """Parseable lines of the chosen uploads converted by the raw mapping (with file_id, line_no)."""
    files, records = intake_tables(spark, folder)
    rules = rules_from_table(read_table(spark, folder, "mapping_rules"))
    lines = parseable(upload_lines(files, records, which))
    return apply_mapping(lines, rules, keep=["file_id", "line_no"] if trace else [])


def strip_non_ascii_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every name value of every line beside its ASCII-only form."""
    records = read_table(spark, folder, "patient_records")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NAME_COLUMNS
    ])).alias("_p")
    return records.select("file_id", "line_no", pairs).select(
        "file_id", "line_no", "_p.column_name", "_p.value", strip_non_ascii("_p.value").alias("stripped")
    )


def tidy_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's suffix beside its tidied form."""
    records = read_table(spark, folder, "patient_records")
    return records.select("file_id", "line_no", F.col("suffix").alias("value"), trim_to_null("suffix").alias("tidied"))


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_ids(raw_rows(spark, folder))


def shared_ssn_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shared_ssns(raw_rows(spark, folder, trace=False))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exact_duplicates(raw_rows(spark, folder, trace=False))


def suffix_census(spark: SparkSession, folder: str) -> DataFrame:
    return reports.suffix_census(raw_rows(spark, folder, trace=False))


def ascii_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ascii_collisions(raw_rows(spark, folder, trace=False))


def patients_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.patients_by_state(raw_rows(spark, folder, trace=False))


def expense_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.expense_quantiles(raw_rows(spark, folder, trace=False))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw columns that determine another, as a basis for validation rules."""
    return dependencies.column_dependencies(raw_rows(spark, folder, trace=False))


def coordinate_validation(spark: SparkSession, folder: str) -> DataFrame:
    files, records = intake_tables(spark, folder)
    return reports.coordinate_issues(upload_lines(files, records, "current"))


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return graph.identity_clusters(raw_rows(spark, folder, trace=False))


def patient_upsert(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """The stored table of current patients after merging every upload, rewrites included.

    Uploads are merged in ``batches`` ranges of upload id; lines without a key are kept beside the table.
    """
    lines = raw_rows(spark, folder, which="all")
    patients, keyless = KeyedTable(spark, new_work_dir(spark, "patients")), new_work_dir(spark, "keyless-lines")
    for in_batch in upload_ranges(read_table(spark, folder, "landing_files"), batches):
        history.merge_into_table(lines.filter(in_batch), patients, keyless)
    return patients.rows()


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every patient over the whole upload sequence."""
    keyed, _ = history.keyed_lines(raw_rows(spark, folder, which="all"))
    return history.build_history(keyed)


def history_merge(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """The versioned history kept as a stored table and extended one upload batch at a time.

    The first range builds the history; every later range is merged into the stored table: versions
    continue per key and each current version is closed by its key's first new one.  Only the parts of the table that
    hold keys of the range are rewritten.  The result equals building the history over the whole log at once.
    """
    keyed, _ = history.keyed_lines(raw_rows(spark, folder, which="all"))
    versions = KeyedTable(spark, new_work_dir(spark, "history"))
    for in_batch in upload_ranges(read_table(spark, folder, "landing_files"), batches):
        versions.merge(keyed.filter(in_batch), history.extend_history)
    return versions.rows()


def rewritten_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rewritten_paths(read_table(spark, folder, "landing_files"))


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    files, records = intake_tables(spark, folder)
    return quality.landing_manifest(upload_inventory(files), records)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed-line counts per current upload and kind of malformation."""
    files, records = intake_tables(spark, folder)
    return quality.quarantine_summary(current_uploads(files), records)


def truncated_upload_report(spark: SparkSession, folder: str) -> DataFrame:
    """Current uploads with under half the lines or bytes of their intake month's median upload."""
    files, records = intake_tables(spark, folder)
    return quality.truncated_uploads(current_uploads(files), records)


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    rules = rules_from_table(read_table(spark, folder, "mapping_rules"))
    return quality.header_drift(read_table(spark, folder, "landing_files"), rules)


# --- reference SQL (DuckDB) over the intake tables, one per job above ---------------------------

_OTHER = ", ".join(c for c in PATIENT_RAW_COLUMNS if c != "id")

STRIPPED_NAMES_SQL = " UNION ALL ".join(
    f"SELECT file_id, line_no, '{c}' AS column_name, {c} AS value, {strip_sql(c)} AS stripped FROM patient_records"
    for c in NAME_COLUMNS
)

TIDIED_SUFFIXES_SQL = f"SELECT file_id, line_no, suffix AS value, {tidy_sql('suffix')} AS tidied FROM patient_records"

DUPLICATE_IDS_SQL = f"""WITH {raw_cte(trace=True)}
SELECT {key_sql()} AS id, count(*) AS lines, count(DISTINCT ({_OTHER})) AS versions,
       count(DISTINCT id) AS spellings, min(file_id) AS first_file_id, max(file_id) AS last_file_id
FROM raw WHERE {key_sql()} IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""

SHARED_SSNS_SQL = f"""WITH {raw_cte()}
SELECT social_sec_num, count(DISTINCT {key_sql()}) AS patient_keys, count(*) AS lines,
       min({key_sql()}) AS min_key, max({key_sql()}) AS max_key
FROM raw WHERE social_sec_num IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT {key_sql()}) >= 2"""

EXACT_DUPLICATES_SQL = f"""WITH {raw_cte()}
SELECT {RAW_COLUMNS_SQL}, count(*) AS occurrences FROM raw GROUP BY ALL HAVING count(*) >= 2"""

SUFFIX_CENSUS_SQL = f"""WITH {raw_cte()}
SELECT {tidy_sql('suffix')} AS suffix, count(*) AS rows,
       count(DISTINCT suffix) + max(CASE WHEN suffix IS NULL THEN 1 ELSE 0 END) AS raw_variants
FROM raw GROUP BY 1"""

ASCII_COLLISIONS_SQL = f"""WITH {raw_cte()},
names AS (
  SELECT DISTINCT 'first_name' AS column_name, first_name AS original FROM raw WHERE first_name IS NOT NULL
  UNION
  SELECT DISTINCT 'surname', surname FROM raw WHERE surname IS NOT NULL
)
SELECT column_name, {strip_sql('original')} AS stripped, count(*) AS variants, list_sort(list(original)) AS originals
FROM names GROUP BY 1, 2 HAVING count(*) >= 2"""

PATIENTS_BY_STATE_SQL = f"""WITH {raw_cte()}
SELECT state, count(*) AS rows, count(DISTINCT {key_sql()}) AS patient_keys, sum(healthcare_expenses) AS expenses
FROM raw GROUP BY 1"""

_STATUS = """CASE WHEN {c} IS NULL OR {c} = '' THEN 'missing'
     WHEN NOT regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'unparseable'
     WHEN abs(TRY_CAST(trim({c}, ' ') AS DOUBLE)) > {limit} THEN 'out_of_range' ELSE 'ok' END"""

COORDINATE_ISSUES_SQL = f"""WITH {raw_cte()},
s AS (SELECT file_id, line_no, {_STATUS.format(c='lat', limit=90)} AS lat_status,
             {_STATUS.format(c='lon', limit=180)} AS lon_status FROM ok)
SELECT * FROM s WHERE lat_status <> 'ok' OR lon_status <> 'ok'"""

UPSERTED_PATIENTS_SQL = f"""WITH {raw_cte('all', trace=True)},
keyed AS (SELECT {key_sql()} AS key, * FROM raw WHERE {key_sql()} IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY file_id DESC, line_no DESC) AS rn FROM keyed)
SELECT key AS id, {_OTHER}, file_id, line_no FROM ranked WHERE rn = 1"""

PATIENT_VERSIONS_SQL = f"""WITH {raw_cte('all', trace=True)},
keyed AS (SELECT {key_sql()} AS key, * FROM raw WHERE {key_sql()} IS NOT NULL),
marked AS (
  SELECT *, (lag(({_OTHER})) OVER w IS NULL AND row_number() OVER w = 1)
            OR ({_OTHER}) IS DISTINCT FROM lag(({_OTHER})) OVER w AS opens
  FROM keyed WINDOW w AS (PARTITION BY key ORDER BY file_id, line_no)
),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY file_id, line_no) AS version FROM marked WHERE opens
)
SELECT key AS id, CAST(version AS INTEGER) AS version, file_id AS from_file_id, line_no AS from_line_no,
       lead(file_id) OVER v AS to_file_id, lead(line_no) OVER v AS to_line_no,
       lead(file_id) OVER v IS NULL AS is_current, {_OTHER}
FROM versions WINDOW v AS (PARTITION BY key ORDER BY version)"""

REWRITTEN_PATHS_SQL = """SELECT path, count(*) AS uploads, min(file_id) AS first_file_id, max(file_id) AS last_file_id,
       count(DISTINCT etag) AS distinct_etags
FROM landing_files GROUP BY path HAVING count(*) >= 2"""

LANDING_MANIFEST_SQL = """WITH counts AS (
  SELECT file_id, count(*) AS lines, count(raw_line) AS malformed FROM patient_records GROUP BY file_id
)
SELECT f.file_id, f.path, NULLIF(regexp_extract(f.path, 'intake_month=([^/]+)/', 1), '') AS intake_month,
       f.modified_at,
       f.file_id = max(f.file_id) OVER (PARTITION BY f.path) AS is_current,
       CAST(CASE WHEN f.header = '' THEN 0 ELSE len(string_split(f.header, ',')) END AS INTEGER) AS header_columns,
       coalesce(c.lines, 0) AS lines, coalesce(c.malformed, 0) AS malformed
FROM landing_files f LEFT JOIN counts c USING (file_id)"""

QUARANTINE_SUMMARY_SQL = """WITH cur AS (
  SELECT * FROM (SELECT *, max(file_id) OVER (PARTITION BY path) AS max_id FROM landing_files) WHERE file_id = max_id
),
bad AS (
  SELECT file_id, line_no, raw_line AS line,
         CASE WHEN contains(raw_line, '"')
              THEN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,"]*)', 1)
              ELSE string_split(raw_line, ',') END AS tokens
  FROM patient_records WHERE raw_line IS NOT NULL
),
kinds AS (
  SELECT b.file_id, c.path, b.line_no,
         CASE WHEN (length(b.line) - length(replace(b.line, '"', ''))) % 2 = 1 THEN 'unterminated_quote'
              WHEN array_to_string(b.tokens, ',') <> b.line THEN 'bad_quoting'
              WHEN len(b.tokens) < (CASE WHEN c.header = '' THEN 0 ELSE len(string_split(c.header, ',')) END)
                THEN 'too_few_fields'
              WHEN len(b.tokens) > (CASE WHEN c.header = '' THEN 0 ELSE len(string_split(c.header, ',')) END)
                THEN 'too_many_fields'
              ELSE 'other' END AS kind
  FROM bad b JOIN cur c USING (file_id)
)
SELECT file_id, path, kind, count(*) AS lines, CAST(min(line_no) AS INTEGER) AS first_line_no
FROM kinds GROUP BY file_id, path, kind"""

TRUNCATED_UPLOADS_SQL = """WITH cur AS (
  SELECT * FROM (SELECT *, max(file_id) OVER (PARTITION BY path) AS max_id FROM landing_files) WHERE file_id = max_id
),
counts AS (SELECT file_id, count(*) AS lines FROM patient_records GROUP BY file_id),
ups AS (
  SELECT c.file_id, c.path, NULLIF(regexp_extract(c.path, 'intake_month=([^/]+)/', 1), '') AS intake_month,
         coalesce(n.lines, 0) AS lines, c.size_bytes
  FROM cur c LEFT JOIN counts n USING (file_id)
),
med AS (
  SELECT intake_month, median(lines) AS median_lines, median(size_bytes) AS median_size_bytes
  FROM ups GROUP BY intake_month
)
SELECT * FROM (
  SELECT u.file_id, u.path, u.intake_month, u.lines, u.size_bytes,
         CAST(m.median_lines AS DOUBLE) AS median_lines, CAST(m.median_size_bytes AS DOUBLE) AS median_size_bytes,
         u.lines < m.median_lines * 0.5 AS short_lines, u.size_bytes < m.median_size_bytes * 0.5 AS small_size
  FROM ups u JOIN med m ON u.intake_month IS NOT DISTINCT FROM m.intake_month
) WHERE short_lines OR small_size"""

HEADER_DRIFT_SQL = """WITH src AS (
  SELECT list(source_column ORDER BY position) AS cols FROM (SELECT DISTINCT position, source_column
  FROM mapping_rules WHERE mapping_name = 'patients_raw')
),
h AS (
  SELECT f.file_id, f.path, f.header, src.cols,
         CASE WHEN f.header = '' THEN []::VARCHAR[] ELSE string_split(f.header, ',') END AS names,
         list_transform(src.cols, lambda x: lower(x)) AS lower_cols
  FROM landing_files f, src
),
l AS (SELECT *, list_transform(names, lambda x: lower(x)) AS lower_names FROM h)
SELECT file_id, path,
       list_filter(cols, lambda s: NOT list_contains(lower_names, lower(s))) AS missing,
       list_filter(lower_names, lambda n: NOT list_contains(lower_cols, n)) AS extra,
       list_filter(lower_names, lambda n: list_contains(lower_cols, n))
         <> list_filter(lower_cols, lambda s: list_contains(lower_names, s)) AS reordered,
       len(list_filter(names, lambda n: NOT list_contains(cols, n) AND list_contains(lower_cols, lower(n)))) > 0 AS recased
FROM l WHERE header <> array_to_string(cols, ',')"""

# Reference SQL per job name.
REFERENCE_SQL = {
    "strip_non_ascii": STRIPPED_NAMES_SQL,
    "trim_to_null": TIDIED_SUFFIXES_SQL,
    "duplicate_id_report": DUPLICATE_IDS_SQL,
    "shared_ssn_report": SHARED_SSNS_SQL,
    "exact_duplicate_rows": EXACT_DUPLICATES_SQL,
    "suffix_census": SUFFIX_CENSUS_SQL,
    "ascii_collision_report": ASCII_COLLISIONS_SQL,
    "patients_by_state": PATIENTS_BY_STATE_SQL,
    "coordinate_validation": COORDINATE_ISSUES_SQL,
    "patient_upsert": UPSERTED_PATIENTS_SQL,
    "patient_history": PATIENT_VERSIONS_SQL,
    "history_merge": PATIENT_VERSIONS_SQL,
    "rewritten_file_report": REWRITTEN_PATHS_SQL,
    "landing_manifest": LANDING_MANIFEST_SQL,
    "header_drift_report": HEADER_DRIFT_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "truncated_upload_report": TRUNCATED_UPLOADS_SQL,
}
