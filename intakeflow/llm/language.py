"""Language of a text, by averaged subword embeddings with a linear softmax.

A text's letters are cut into runs of two to four, within words, and each run is hashed to one of a fixed
number of rows of an embedding table.  The mean of those rows goes through a linear layer to one score per
language.  Table and layer are trained together by stochastic gradient descent in numpy.

The training set is a sample of at most ``ROWS_PER_LANGUAGE`` labelled texts of every language, and fewer where
there are so many languages that these would be more than ``SAMPLE_ROWS`` in all.  The texts are reduced to their hashed runs where they are stored.  A text reaches the driver as ``BUCKETS`` half-precision
numbers (8 KB) whatever its length, so the size of the training set is bounded.  A part of it is held
back to calibrate: scores are divided by the temperature under which they fit the held-back labels best,
and a prediction is marked as rejected when it scores below the level that keeps the held-back errors
among the accepted to ``ERROR_RATE``.

A null text, or one without any letter, is ``und`` with score 0.  Rows without a label are predicted but
never learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.sources.tables import read_table

ROWS_PER_LANGUAGE = 1000
SAMPLE_ROWS = 200_000
BUCKETS = 4096
DIMENSIONS = 16
EPOCHS = 12
BATCH = 32
LEARNING_RATE = 0.5
ERROR_RATE = 0.01
UNKNOWN = "und"
LETTERS_AT_ONCE = 1 << 20

not_letters = regex.compile(r"\P{L}+")  # also signs that count as numbers, such as ½, ² and Ⅷ


def subwords(text: str | None) -> np.ndarray:
    """Share of each hashed run of letters in a text; all zero without letters."""
    counts = np.zeros(BUCKETS)
    letters = f" {not_letters.sub(' ', (text or '').lower()).strip()} "
    if letters.isspace():
        return counts
    for start in range(0, len(letters), LETTERS_AT_ONCE):
        codes = np.frombuffer(letters[start : start + LETTERS_AT_ONCE + 3].encode("utf-32-le"), "<u4").astype(np.uint64)
        inner = np.zeros(len(codes), np.int64)  # spaces before each place, not counting the place itself
        inner[1:] = np.cumsum(codes == 32)[:-1]
        runs = codes
        for size in (2, 3, 4):
            runs = runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :]
            whole = inner[size - 1 :] - inner[1 : len(inner) - size + 2] == 0  # no space but at the ends
            hashed = (runs[whole] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(52)
            counts += np.bincount(hashed.astype(np.int64), minlength=BUCKETS)
    return counts / max(counts.sum(), 1)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """A trained classifier; a few hundred kilobytes."""

    languages: list[str]
    table: np.ndarray
    layer: np.ndarray
    temperature: float = 1.0
    accepted_from: float = 0.0

    def evidence(self, shares: np.ndarray) -> np.ndarray:
        return shares.astype(float) @ self.table @ self.layer

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return softmax(self.evidence(shares) / self.temperature)

    def calibrate(self, evidence: np.ndarray, labels: np.ndarray) -> None:
        """Set the temperature and the level of rejection from the evidence of held-back texts."""
        fits = {}
        for temperature in np.geomspace(0.5, 10, 31):
            fits[temperature] = -np.log(softmax(evidence / temperature)[np.arange(len(labels)), labels] + 1e-12).mean()
        self.temperature = min(fits, key=fits.get)
        scores = softmax(evidence / self.temperature)
        order = np.argsort(-scores.max(axis=1), kind="stable")
        errors = np.cumsum(scores.argmax(axis=1)[order] != labels[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(errors <= ERROR_RATE)
        self.accepted_from = float(scores.max(axis=1)[order][good[-1]]) if len(good) else 1.0


def fit(shares: np.ndarray, labels: list[str], seed: int = 0) -> LanguageModel:
    """Train on most rows and calibrate on every fifth of each language."""
    languages = sorted(set(labels))
    numbers = np.searchsorted(languages, labels)
    random = np.random.default_rng(seed)
    model = LanguageModel(
        languages, random.normal(0, 1, (BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS, len(languages)))
    )
    order = np.argsort(numbers, kind="stable")
    held_back = np.zeros(len(labels), bool)
    held_back[order] = (np.arange(len(labels)) - np.searchsorted(numbers[order], numbers[order])) % 5 == 4
    rows, others = np.flatnonzero(~held_back), np.flatnonzero(held_back)
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for batch in np.array_split(random.permutation(rows), max(len(rows) // BATCH, 1)):
            inputs = shares[batch].astype(float)
            hidden = inputs @ model.table
            error = softmax(hidden @ model.layer)
            error[np.arange(len(batch)), numbers[batch]] -= 1
            back = error @ model.layer.T
            model.layer -= rate * hidden.T @ error
            model.table -= rate * inputs.T @ back
    if len(others):
        evidence = [model.evidence(shares[batch]) for batch in np.array_split(others, len(others) // BATCH + 1)]
        model.calibrate(np.concatenate(evidence), numbers[others])
    return model


def labelled_sample(docs: DataFrame, id_column: str, text_column: str, label_column: str) -> DataFrame:
    """(label, shares): labelled texts of every language, equally many at most, at random but repeatable."""

    @F.pandas_udf("binary")
    def shares_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: subwords(text).astype(np.float16).tobytes())

    order = F.xxhash64(id_column, text_column)
    labelled = docs.filter(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
    texts = labelled.select(F.col(label_column).alias("label"), F.col(text_column).alias("text"), order.alias("order"))
    counts = texts.groupBy("label").agg(F.count("*").alias("rows")).checkpoint()
    most = max(min(ROWS_PER_LANGUAGE, SAMPLE_ROWS // max(counts.count(), 1)), 1)
    share = F.pmod("order", F.lit(1 << 32)) / F.lit(float(1 << 32))
    near = texts.join(F.broadcast(counts), "label").filter(share * F.col("rows") < 1.2 * most + 50)
    first = Window.partitionBy("label").orderBy("order")
    picked = near.withColumn("row", F.row_number().over(first)).filter(F.col("row") <= most)
    return picked.orderBy("row", "label").select("label", shares_of("text").alias("shares"))


def train_language_model(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Train on a bounded sample of the labelled rows of ``docs``."""
    rows = labelled_sample(docs, id_column, text_column, label_column).collect()
    if not rows:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros((1, 1)))
    return fit(np.stack([np.frombuffer(row.shares, np.float16) for row in rows]), [row.label for row in rows])


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred, its score from 0 to 1, and whether the score is too low to rely on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        rows = []
        for text in texts:
            shares = subwords(text)
            if not shares.any():
                rows.append((UNKNOWN, 0.0, True))
                continue
            scores = known.scores(shares[None])[0]
            best = int(scores.argmax())
            rows.append((known.languages[best], float(scores[best]), bool(scores[best] < known.accepted_from)))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    found = docs.withColumn("_language", predict(text_column))
    return found.withColumns({n: F.col(f"_language.{n}") for n in ("lang_pred", "score", "rejected")}).drop("_language")


def held_out(id_column: str) -> Column:
    """A fixed quarter of the ids, for tests of what was learned from the others."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model trained on three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.filter(~held_out("doc_id")))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")
