"""Table layout of the patient intake and a reader for folders of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw layer's 25 columns and types, in output order (the patients_raw mapping).
PATIENT_RAW_SCHEMA = [
    ("id", "string"),
    ("birth_date", "string"),
    ("death_date", "string"),
    ("social_sec_num", "string"),
    ("drivers", "string"),
    ("passport", "string"),
    ("prefix", "string"),
    ("first_name", "string"),
    ("surname", "string"),
    ("suffix", "string"),
    ("maiden_name", "string"),
    ("marital", "string"),
    ("race", "string"),
    ("ethnicity", "string"),
    ("gender", "string"),
    ("birthplace", "string"),
    ("address", "string"),
    ("postal_code", "bigint"),
    ("city", "string"),
    ("state", "string"),
    ("county", "string"),
    ("lat", "double"),
    ("lon", "double"),
    ("healthcare_coverage", "double"),
    ("healthcare_expenses", "double"),
]
PATIENT_RAW_COLUMNS = [name for name, _ in PATIENT_RAW_SCHEMA]

# Landing columns: the raw names plus the medical record number some uploads carry.
PATIENT_LANDING_COLUMNS = PATIENT_RAW_COLUMNS + ["mrn"]

# The six columns of the clean layer, in its order.
CLEAN_COLUMNS = ["id", "birth_date", "first_name", "social_sec_num", "suffix", "last_name"]

LANDING_PREFIX = "patients"
PATIENT_MAPPING = "patients_raw"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_ddl(schema=PATIENT_RAW_SCHEMA) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in schema)
