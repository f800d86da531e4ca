"""Layers that are kept up to date upload by upload: synchronised, gated, rolled back, and free of erased patients.

Each job takes ``(spark, folder)``, fills stored layers from the upload log in ``folder``, applies its change and returns what
readers of the layer see then.  The classes and functions work on any uploads and lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.functions.csvline import header_names
from intakeflow.functions.text import patient_key
from intakeflow.operators import history
from intakeflow.operators.arrivals import dedup_arrivals, flatten_arrivals, object_states
from intakeflow.operators.cleanse import KEEP_COLUMNS, cleanse_people
from intakeflow.operators.mapping import Rule, apply_mapping, rules_from_table
from intakeflow.operators.upload_store import LINE, UploadStore
from intakeflow.plans.events import OBJECT_STATES_SQL
from intakeflow.plans.intake import raw_schema
from intakeflow.plans.intake_sql import CLEAN_SELECT, RAW_COLUMNS_SQL, key_sql, raw_cte
from intakeflow.session import materialise, new_work_dir, passing_stages
from intakeflow.sources.tables import CLEAN_COLUMNS, PATIENT_RAW_COLUMNS, read_table
from intakeflow.sources.uploads import current_uploads, intake_tables, malformed, parseable, upload_lines, upload_ranges

CLEAN_SCHEMA = ", ".join(f"{name} string" for name in CLEAN_COLUMNS)
MOST_BAD_PERCENT = 1


def _uploads_and_rules(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, list[Rule]]:
    files, records = intake_tables(spark, folder)
    return files, upload_lines(files, records, "all"), rules_from_table(read_table(spark, folder, "mapping_rules"))


# --- raw in step with landing --------------------------------------------------------------------

def present_uploads(landed: DataFrame, notifications: DataFrame) -> DataFrame:
    """The current upload of every path that has not been announced as removed since."""
    states = object_states(dedup_arrivals(flatten_arrivals(notifications)))
    removed = states.filter("state = 'removed'").select(F.col("object_key").alias("path"))
    return current_uploads(landed).join(removed, "path", "left_anti")


def landing_sync(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Raw after several runs, each following the uploads and notices that came in since the one before."""
    files, lines, rules = _uploads_and_rules(spark, folder)
    notices = read_table(spark, folder, "object_notifications")
    raw = apply_mapping(parseable(lines), rules, keep=LINE)
    store = UploadStore(spark, "synced_raw", raw_schema(rules))
    landed = F.lit(False)
    for in_range in upload_ranges(files, runs):
        landed = landed | in_range
        known = files.filter(landed)
        until = known.agg(F.max("modified_at")).first()[0]
        store.keep(present_uploads(known, notices.filter(F.col("received_at") <= F.lit(until))), raw)
    store.keep(present_uploads(files, notices), raw)
    return store.rows()


# --- only checked uploads are published ----------------------------------------------------------

def upload_verdicts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per upload: its data lines, those malformed or without a key, needed columns that it lacks, and the verdict."""
    keyless = F.col("raw_line").isNull() & patient_key("id").isNull()
    counts = lines.groupBy("file_id").agg(
        F.count("*").alias("lines"), F.count("raw_line").alias("malformed"), F.count_if(keyless).alias("keyless")
    )
    names = header_names(F.lower("header"))
    missing = F.size(F.array_except(F.array(*map(F.lit, KEEP_COLUMNS)), F.coalesce(names, F.array().cast("array<string>"))))
    checked = files.select("file_id", "path", missing.alias("missing")).join(counts, "file_id", "left")
    checked = checked.fillna(0, ["lines", "malformed", "keyless"])
    few_bad = 100 * (F.col("malformed") + F.col("keyless")) <= MOST_BAD_PERCENT * F.col("lines")
    passed = (F.col("missing") == 0) & few_bad
    return checked.select("file_id", "path", "lines", "malformed", "keyless", "missing", passed.alias("passed"))


def gated_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every upload, and how many of its rows the published layer holds.

    Uploads that failed are also written to a list of their own, with their counts.
    """
    files, lines, rules = _uploads_and_rules(spark, folder)
    verdicts = materialise(upload_verdicts(files, lines), "upload-verdicts")
    verdicts.filter("not passed").write.parquet(new_work_dir(spark, "held-back-uploads"))
    newest = verdicts.filter("passed").groupBy("path").agg(F.max("file_id").alias("file_id"))
    store = UploadStore(spark, "published_people", CLEAN_SCHEMA)
    store.keep(newest, cleanse_people(apply_mapping(parseable(lines), rules, keep=LINE), keep=LINE))
    published = store.rows().groupBy("file_id").agg(F.count("*").alias("published_rows"))
    return verdicts.join(published, "file_id", "left").fillna(0, ["published_rows"])


# --- faulty uploads are taken back ---------------------------------------------------------------

class IntakeLayers:
    """Stored raw and clean rows, and a stored table of current patients, all built from the uploads that are not faulty."""

    def __init__(self, spark: SparkSession, rules: list[Rule]):
        self.spark, self.rules = spark, rules
        self.raw = UploadStore(spark, "rollback_raw", raw_schema(rules))
        self.clean = UploadStore(spark, "rollback_clean", CLEAN_SCHEMA)
        self.faulty = spark.createDataFrame([], "file_id bigint")
        self.patients: DataFrame | None = None

    def _allowed(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.faulty, "file_id", "left_anti")

    def ingest(self, files: DataFrame, lines: DataFrame) -> None:
        """Bring all layers up to date with the uploads ``files`` and their ``lines``; faulty ones are left out."""
        rows = apply_mapping(parseable(lines), self.rules, keep=LINE)
        uploads = current_uploads(self._allowed(files))
        self.raw.keep(uploads, rows)
        self.clean.keep(uploads, cleanse_people(rows, keep=LINE))
        keyed, _ = history.keyed_lines(self._allowed(rows))
        self._store_patients(history.merge_current(self.patients, keyed))

    def _store_patients(self, patients: DataFrame) -> None:
        path = new_work_dir(self.spark, "patients")
        patients.select(*PATIENT_RAW_COLUMNS, "file_id", "line_no").write.parquet(path)
        self.spark.sql(f"CREATE OR REPLACE VIEW rollback_patients AS SELECT * FROM parquet.`{path}`")
        self.patients = self.spark.read.parquet(path)

    def roll_back(self, faulty: DataFrame, files: DataFrame, lines: DataFrame) -> None:
        """Take the uploads in ``faulty`` (file_id) back; ``files`` and ``lines`` are the upload log.

        Only patients whose current line came from such an upload are looked up again.
        """
        listed = self.faulty.unionByName(faulty.select("file_id").filter("file_id is not null")).distinct()
        self.faulty = materialise(listed, "faulty-uploads")
        rows = apply_mapping(parseable(lines), self.rules, keep=LINE)
        uploads = current_uploads(self._allowed(files))
        self.raw.keep(uploads, rows)
        self.clean.keep(uploads, cleanse_people(rows, keep=LINE))
        kept = self._allowed(self.patients)
        touched = self.patients.join(self.faulty, "file_id", "left_semi").select("id")
        keyed, _ = history.keyed_lines(self._allowed(rows))
        earlier = history.merge_current(None, keyed.join(touched, "id", "left_semi"))
        self._store_patients(kept.unionByName(earlier.select(kept.columns)))


def largest_and_rewritten(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The upload with the most lines, and every upload to a path that had one before."""
    largest = lines.groupBy("file_id").count().orderBy(F.desc("count"), "file_id").limit(1).select("file_id")
    first = files.groupBy("path").agg(F.min("file_id").alias("first"))
    return largest.unionByName(files.join(first, "path").filter("file_id > first").select("file_id"))


def upload_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """The patient table after the largest upload and all rewrites were taken back."""
    files, lines, rules = _uploads_and_rules(spark, folder)
    layers = IntakeLayers(spark, rules)
    layers.ingest(files, lines)
    layers.roll_back(largest_and_rewritten(files, lines), files, lines)
    return layers.patients


# --- patients are erased on request --------------------------------------------------------------

class ErasableLayers:
    """Stored raw, clean and quarantined lines, with a standing list of patients who must not be in them."""

    def __init__(self, spark: SparkSession, rules: list[Rule]):
        self.spark, self.rules = spark, rules
        self.raw = UploadStore(spark, "erasable_raw", raw_schema(rules))
        self.clean = UploadStore(spark, "erasable_clean", CLEAN_SCHEMA)
        self.quarantine = UploadStore(spark, "erasable_quarantine", "raw_line string")
        self.requests = spark.createDataFrame([], "key string")

    def _of_requested(self, rows: DataFrame) -> DataFrame:
        """Rows whose patient is on the list, however the id is spelled."""
        return rows.withColumn("key", patient_key("id")).join(self.requests, "key", "left_semi").drop("key")

    def _naming_requested(self, lines: DataFrame) -> DataFrame:
        """Malformed lines that hold a listed key anywhere: all their parts as long as a key are looked up."""
        lengths = [row.length for row in self.requests.select(F.length("key").alias("length")).distinct().collect()]
        if not lengths:
            return lines.limit(0)
        text = F.lower("raw_line")
        starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        parts = F.transform(starts, lambda at: F.array(*[F.substring(text, at, F.lit(size)) for size in lengths]))
        found = lines.withColumn("key", F.explode(F.array_distinct(F.flatten(parts))))
        return found.join(self.requests, "key", "left_semi").drop("key")

    def ingest(self, uploads: DataFrame, lines: DataFrame) -> None:
        """Let ``uploads`` count, with all their ``lines`` but those of listed patients."""
        rows = apply_mapping(parseable(lines), self.rules, keep=LINE).withColumn("key", patient_key("id"))
        rows = rows.join(self.requests, "key", "left_anti").drop("key")
        bad = malformed(lines).select(*LINE, "raw_line")
        named = self._naming_requested(bad).select("file_id", "line_no").distinct()
        self.raw.keep(uploads, rows)
        self.clean.keep(uploads, cleanse_people(rows, keep=LINE))
        self.quarantine.keep(uploads, bad.join(named, ["file_id", "line_no"], "left_anti"))

    def erase(self, keys: DataFrame) -> None:
        """Put patient keys on the list and remove all their rows; no stored file holds them afterwards."""
        new = keys.select(patient_key(keys.columns[0]).alias("key")).filter("key is not null")
        self.requests = materialise(self.requests.unionByName(new).distinct(), "erasure-requests")
        self.raw.remove(self._of_requested)
        self.clean.remove(self._of_requested)
        self.quarantine.remove(self._naming_requested)


def patient_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Raw after everyone with a recorded death has been erased and all uploads were offered once more."""
    files, lines, rules = _uploads_and_rules(spark, folder)
    uploads = current_uploads(files)
    layers = ErasableLayers(spark, rules)
    layers.ingest(uploads, lines)
    layers.erase(layers.raw.rows().filter("death_date is not null").select("id"))
    layers.ingest(uploads, lines)
    return layers.raw.rows().select(PATIENT_RAW_COLUMNS)


# --- reference SQL (DuckDB) ----------------------------------------------------------------------

SYNCED_RAW_SQL = f"""WITH states AS ({OBJECT_STATES_SQL}),
{raw_cte(trace=True, extra=('path',))}
SELECT path, file_id, line_no, {RAW_COLUMNS_SQL} FROM raw
WHERE path NOT IN (SELECT object_key FROM states WHERE state = 'removed' AND object_key IS NOT NULL)"""

GATED_PUBLISH_SQL = f"""WITH counts AS (
  SELECT file_id, count(*) AS lines, count(raw_line) AS malformed,
         count(*) FILTER (raw_line IS NULL AND {key_sql()} IS NULL) AS keyless
  FROM patient_records GROUP BY file_id
),
checked AS (
  SELECT f.file_id, f.path, coalesce(lines, 0) AS lines, coalesce(malformed, 0) AS malformed, coalesce(keyless, 0) AS keyless,
         CAST(len(list_filter({KEEP_COLUMNS}, lambda c: NOT list_contains(string_split(lower(coalesce(f.header, '')), ','), c))) AS INTEGER) AS missing
  FROM landing_files f LEFT JOIN counts USING (file_id)
),
judged AS (SELECT *, missing = 0 AND 100 * (malformed + keyless) <= lines AS passed FROM checked)
SELECT *, CASE WHEN passed AND file_id = max(file_id) FILTER (passed) OVER (PARTITION BY path) THEN lines - malformed ELSE 0 END AS published_rows
FROM judged"""

ROLLED_BACK_PATIENTS_SQL = f"""WITH listed AS (
  (SELECT file_id FROM patient_records GROUP BY file_id ORDER BY count(*) DESC, file_id LIMIT 1)
  UNION (SELECT file_id FROM landing_files QUALIFY file_id > min(file_id) OVER (PARTITION BY path))
),
{raw_cte('all', trace=True)},
keyed AS (SELECT * REPLACE ({key_sql()} AS id) FROM raw WHERE {key_sql()} IS NOT NULL AND file_id NOT IN (FROM listed))
SELECT {RAW_COLUMNS_SQL}, file_id, line_no FROM keyed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1"""

ERASED_RAW_SQL = f"""WITH {raw_cte()}
SELECT * FROM raw WHERE {key_sql()} IS NULL
  OR {key_sql()} NOT IN (SELECT {key_sql()} FROM raw WHERE death_date IS NOT NULL AND {key_sql()} IS NOT NULL)"""

# Reference SQL per job name.
REFERENCE_SQL = {
    "landing_sync": SYNCED_RAW_SQL,
    "gated_publish": GATED_PUBLISH_SQL,
    "upload_rollback": ROLLED_BACK_PATIENTS_SQL,
    "patient_erasure": ERASED_RAW_SQL,
}
