"""Catalog registration of the landing folder and reads by table name.

A landing table is an external, ``intake_month``-partitioned CSV table over ``<root>/<prefix>``; its
columns and types come from crawling the objects.  Spark's CSV source binds fields by position, but
landing objects use several header layouts, so reads by name resolve the table through the catalog
(location, columns, types, known partitions) and then bind each object's fields by its own header.
Partitions appear only after ``refresh_partitions``, as for any catalog-managed partitioned table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.functions.numbers import parse_double, parse_long
from intakeflow.operators.schema import header_column_order, infer_types
from intakeflow.sources.landing import LandingScan, parse_lines, read_landing_lines, scan_text
from intakeflow.sources.tables import LANDING_PREFIX

PARTITION_COLUMN = "intake_month"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def table_name(prefix: str, base: str = LANDING_PREFIX) -> str:
    """'<prefix>_<base>'; catalog names take letters, digits and underscores only (no hyphens)."""
    name = f"{prefix}_{base}"
    if not _NAME.match(name):
        raise ValueError(f"invalid table name {name!r}: use letters, digits and underscores")
    return name


def crawl(spark: SparkSession, root: str, current: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Crawl the landing folder: merged columns with value-derived types, then the partition column.

    ``current`` is the current-upload inventory (path, file_id); it orders objects for the column
    order.  Types are taken over all non-empty values of parseable lines: bigint when every value is
    an optional sign and digits, double when every value is a decimal number, else string.
    Output: column_name, position, data_type, is_partition.
    """
    scan = LandingScan(scan_text(spark, root, prefix), root)
    headers = scan.headers().join(current.select("path", "file_id"), "path", "left")
    order = header_column_order(headers)
    names = [r.column_name for r in order.orderBy("position").collect()]
    lines = parse_lines(scan.numbered(names), names)
    parseable = lines.filter(F.col("raw_line").isNull()).select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in names]
    )
    types = infer_types(parseable, names, bigint_within_64_bits=False).select("column_name", "data_type")
    data_cols = order.join(types, "column_name").select(
        "column_name", "position", "data_type", F.lit(False).alias("is_partition")
    )
    part = spark.range(1).select(
        F.lit(PARTITION_COLUMN).alias("column_name"),
        F.lit(len(names) + 1).alias("position"),
        F.lit("string").alias("data_type"),
        F.lit(True).alias("is_partition"),
    )
    return data_cols.unionByName(part).select(
        "column_name", F.col("position").cast("int"), "data_type", "is_partition"
    )


def register_table(spark: SparkSession, root: str, database: str, prefix: str,
                   columns: list[tuple[str, str]], base: str = LANDING_PREFIX) -> str:
    """Create the database if absent and (re)register ``<prefix>_<base>`` over ``<root>/<base>``.

    ``columns`` are the crawled (name, type) data columns.  Re-registering replaces the definition;
    the data stays where it is.  Partitions are recovered immediately.  Returns the qualified name.
    """
    name = table_name(prefix, base)
    full = f"`{database}`.`{name}`"
    location = f"{root.rstrip('/')}/{base}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    cols = ", ".join(f"`{c}` {t}" for c, t in columns if c != PARTITION_COLUMN)
    spark.sql(
        f"""CREATE TABLE {full} ({cols}, `{PARTITION_COLUMN}` string)
        USING csv
        OPTIONS (header 'true', quote '"', escape '"',
                 ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')
        PARTITIONED BY (`{PARTITION_COLUMN}`)
        LOCATION '{location}'
        TBLPROPERTIES ('intake.root' = '{root.rstrip('/')}', 'intake.prefix' = '{base}')"""
    )
    refresh_partitions(spark, f"{database}.{name}")
    return f"{database}.{name}"


def refresh_partitions(spark: SparkSession, table: str) -> None:
    """Add partition folders that appeared since registration (call on every refresh)."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def table_partitions(spark: SparkSession, table: str) -> list[str]:
    """The partition values the catalog knows (metadata only)."""
    return [r.partition.split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def table_lines(spark: SparkSession, table: str) -> DataFrame:
    """All data lines of a registered landing table's known partitions, malformed ones included.

    Fields are bound by each object's own header to the table's columns and kept as text.
    """
    props = table_properties(spark, table)
    root, base = props["intake.root"], props["intake.prefix"]
    cols = [c.name for c in spark.catalog.listColumns(table) if not c.isPartition]
    parts = table_partitions(spark, table)
    if not parts:
        schema = ", ".join(
            ["path string", "intake_month string", "line_no int", "header string"]
            + [f"`{n}` string" for n in cols] + ["raw_line string"]
        )
        return spark.createDataFrame([], schema)
    return read_landing_lines(spark, root, base, columns=cols, partitions=parts)


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a registered landing table by name with the catalog's columns and types.

    Rows of parseable lines of objects in known partitions; fields bound by each object's header;
    '' is NULL; bigint and double columns are converted by the crawler's patterns (no match is NULL).
    """
    cols = [(c.name, c.dataType) for c in spark.catalog.listColumns(table) if not c.isPartition]
    lines = table_lines(spark, table).filter(F.col("raw_line").isNull())

    def typed(name: str, typ: str):
        c = F.when(F.col(name) != "", F.col(name))
        if typ in ("bigint", "long"):
            return parse_long(c).alias(name)
        if typ == "double":
            return parse_double(c).alias(name)
        return c.alias(name)

    return lines.select(*[typed(n, t) for n, t in cols], F.col(PARTITION_COLUMN))


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per table in ``database``: database, table_name, location, column_count, partition_count."""
    rows = []
    for t in spark.catalog.listTables(database):
        full = f"{database}.{t.name}"
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").filter("col_name = 'Location'").first()
        columns = spark.catalog.listColumns(full)
        is_partitioned = any(c.isPartition for c in columns)
        rows.append((
            database,
            t.name,
            location.data_type if location else None,
            len(columns),
            len(table_partitions(spark, full)) if is_partitioned else 0,
        ))
    return spark.createDataFrame(
        rows, "database string, table_name string, location string, column_count int, partition_count int"
    )
