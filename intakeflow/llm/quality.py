"""Quality rules that reject documents by how much of them repeats.

Per document, words and runs of words are hashed.  A run of several words that comes up more than once
marks all its words, the first time included; the characters in marked words are its coverage.  Longer
runs must cover less, as chance repeats of them are rarer.  Characters in repeated lines count as well.
A document is rejected if any coverage is above its limit, if it has too few words, or if over half of
its words lie in repeated runs of three.

Each text is measured whole and on its own, without a shuffle.  Null and empty texts have no words and
are rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.words import WORDS, run_starts, window_hashes
from intakeflow.sources.tables import read_table

MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
REPEATED_WORDS = 3
MAX_REPEATED = 0.5

# Words in a run, and the share of a text's characters that repeated runs of that length may cover.
RUN_LIMITS = {5: 0.30, 7: 0.26, 10: 0.20}
LINE_LIMIT = 0.30

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
find_words = re.compile(WORDS).findall


def in_repeated_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Per word, whether it lies in a run of ``size`` words that the text holds more than once."""
    runs = window_hashes(words, size)
    order = np.argsort(runs)
    counts = np.diff(run_starts(runs[order]), append=len(runs))
    repeated = np.zeros(len(words) + 1, np.int64)
    starts = order[np.repeat(counts > 1, counts)]
    np.add.at(repeated, starts, 1)
    np.add.at(repeated, starts + size, -1)
    return np.cumsum(repeated)[:-1] > 0


def measure(text: str | None) -> tuple[int, int, int, int, int, bool, bool]:
    """The measures of one text, in the order of ``MEASURES``."""
    text = text or ""
    words = find_words(text)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)
    chars = int(lengths.sum())
    seen: set[str] = set()
    repeated_lines, line_chars = 0, 0
    for line in text.split("\n"):
        if line.strip(" \t\v\f\r"):
            if line in seen:
                repeated_lines += 1
                line_chars += len(line)
            seen.add(line)
    repeated = int(in_repeated_runs(hashes, REPEATED_WORDS).sum())
    failed = len(words) < MIN_WORDS or repeated > MAX_REPEATED * len(words)
    kept = not failed and line_chars <= LINE_LIMIT * len(text)
    for size, limit in RUN_LIMITS.items():
        kept = kept and int(lengths[in_repeated_runs(hashes, size)].sum()) <= limit * chars
    return len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines, repeated, failed, kept


def apply_quality_rules(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the measures and the verdict ``kept``; columns of those names are replaced."""

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(text) for text in texts], columns=names)

    names = [column.split()[0] for column in MEASURES.split(", ")]
    measured = docs.withColumn("_measures", measures(text_column))
    return measured.withColumns({name: F.col(f"_measures.{name}") for name in names}).drop("_measures")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and verdict of every document."""
    return apply_quality_rules(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
