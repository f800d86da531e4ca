"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import hashlib
import random

import pytest

from intakeflow.llm import passages


def plain_removal(rows, size):
    """Per id: (words left, words before, words removed)."""
    first, result = {}, {}
    split = {number: (text or "").encode().split() for number, text in rows}
    for number in sorted(split):
        for at in range(len(split[number]) - size + 1):
            first.setdefault(tuple(split[number][at : at + size]), number)
    for number, words in split.items():
        removed = set()
        for at in range(len(words) - size + 1):
            if first[tuple(words[at : at + size])] < number:
                removed.update(range(at, at + size))
        left = b" ".join(word for at, word in enumerate(words) if at not in removed)
        result[number] = (left.decode(), len(words), len(removed))
    return result


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    want = plain_removal([(row.doc_id, row.text) for row in docs.collect()], 50)
    got = {row.doc_id: row for row in passages.document_repeats(spark, folder).collect()}
    assert {n: (hashlib.sha256(left.encode()).hexdigest(), a, b) for n, (left, a, b) in want.items()} == {
        n: (row.kept_sha256, row.n_words, row.n_removed) for n, row in got.items()
    }


@pytest.mark.parametrize("size", [4, 7])
def test_shared_and_self_repeating_passages(documents, size):
    chance = random.Random(size)
    parts = [[chance.choice("abc") for _ in range(chance.randrange(2, 12))] for _ in range(12)]
    rows = [(n, " ".join(word for part in chance.choices(parts, k=5) for word in part)) for n in range(80)]
    got = {row.doc_id: row for row in passages.remove_repeats(documents(rows), size=size).collect()}
    for number, (left, before, removed) in plain_removal(rows, size).items():
        assert (got[number].text, got[number].n_words, got[number].n_removed) == (left, before, removed)


def test_odd_rows(documents):
    text = " ".join(f"w{n}" for n in range(60))
    rows = [(1, text), (1, text), (2, f"x\n{text}\ty"), (None, text), (5, None), (6, ""), (7, "short\n text")]
    docs = documents(rows).withColumnRenamed("source", "places")
    got = sorted(((r.doc_id, r.text, r.n_removed) for r in passages.remove_repeats(docs).collect()), key=str)
    want = [(1, text, 0), (1, text, 0), (2, "x y", 60), (None, "", 60), (5, None, 0), (6, "", 0), (7, "short\n text", 0)]
    assert got == sorted(want, key=str)


def test_each_row_loses_only_its_own_repeats(documents):
    first, second, third = (" ".join(f"{letter}{n}" for n in range(60)) for letter in "abc")
    rows = [(1, first), (None, first), (None, second), (4, third), (4, f"{first} end"), (4, second), ((1 << 63) - 1, third)]
    got = sorted(((r.doc_id, r.text, r.n_removed) for r in passages.remove_repeats(documents(rows)).collect()), key=str)
    want = [(1, first, 0), (None, "", 60), (None, "", 60), (4, third, 0), (4, "end", 60), (4, second, 0), ((1 << 63) - 1, "", 60)]
    assert got == sorted(want, key=str)


def test_rows_without_id(documents):
    first, second, shared = (" ".join(f"{letter}{n}" for n in range(60)) for letter in "abc")
    rows = [(1, first), (None, first), (None, second), (None, f"{shared} x"), (None, f"{shared} y"), (None, f"{shared} z")]
    got = [(r.doc_id, r.text) for r in passages.remove_repeats(documents(rows)).collect()]
    assert {(1, first), (None, ""), (None, second)} < set(got)
    rest = sorted(len(text.split()) for number, text in got if number is None and text not in ("", second))
    assert rest == [1, 1, 61]  # one of the three keeps what they share


def test_empty_table(documents):
    assert passages.remove_repeats(documents([])).count() == 0
