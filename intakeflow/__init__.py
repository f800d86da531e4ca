"""intakeflow: turn folders of incoming patient CSV objects into typed, cleansed and audited tables.

The library is a set of plain functions over Spark DataFrames and Columns:

* ``intakeflow.functions``  column expressions (ASCII stripping, suffix tidying, numeric parsing, CSV lines)
* ``intakeflow.sources``    readers for the landing folder, the intake tables and notification bodies
* ``intakeflow.operators``  mapping, cleansing, sinks, catalog registration, audits and reports
* ``intakeflow.streaming``  incremental ingest and the streaming jobs built on it
* ``intakeflow.plans``      ready-made jobs that take ``(spark, folder)`` and return a DataFrame
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
