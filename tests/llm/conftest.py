"""Builders of small document tables for the corpus operators."""

from __future__ import annotations

import os

import pytest

DOCUMENT = "doc_id long, text string, source string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of (doc_id, text, source) rows."""
    return lambda rows: spark.createDataFrame([(*row, None)[:3] for row in rows], DOCUMENT)


@pytest.fixture(scope="session")
def sample(spark, data_root):
    """A small table folder's documents."""
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
