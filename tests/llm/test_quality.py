"""Quality measures against plain counting."""

from __future__ import annotations

import os
import re
from collections import Counter

from intakeflow.llm import quality


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[at : at + 3]) for at in range(len(words) - 2))
    repeated = {at + step for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures(documents, sample):
    # Made-up texts: repeats, symbols, and white space that does not count as such.
    odd = [None, "", "\n \n", "a b c a b c", "x\n\nx\n x\nx", "汉字 # %\n" * 60, "one two three four " * 400]
    texts = odd + [row.text for row in sample.collect()]
    rows = sorted(quality.apply_quality_rules(documents(enumerate(texts))).collect())
    names = [column.split()[0] for column in quality.MEASURES.split(", ")][:-1]
    for row, text in zip(rows, texts, strict=True):
        assert tuple(row[name] for name in names) == plain_measures(text)
        assert not (row.kept and row.base_failed)


def test_verdicts_follow_the_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    verdicts = quality.document_quality(spark, folder).join(labels, "doc_id")
    good = verdicts.filter("quality = 1 and n_words >= 50").selectExpr("avg(int(kept))").first()[0]
    assert good > 0.99


def test_coverage_of_long_repeats():
    plain = " ".join(f"w{n}" for n in range(400))
    passage = " ".join(f"p{n}" for n in range(90))
    assert quality.measure(plain)[-1]
    assert quality.measure(f"{plain} {passage}")[-1]
    assert not quality.measure(f"{plain} {passage} {passage}")[-1]  # a quarter of the text in repeats of ten words
    assert not quality.measure("\n".join([plain, *["same line"] * 500]))[-1]


def test_clashing_names_and_empty_table(documents):
    docs = documents([(1, "a", "x")]).withColumnRenamed("source", "kept")
    assert quality.apply_quality_rules(docs).first().kept is False
    assert quality.apply_quality_rules(documents([])).count() == 0
