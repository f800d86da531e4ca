"""Language identification on held-out documents and odd texts."""

from __future__ import annotations

import zlib

import numpy as np

from intakeflow.llm import language


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = {row.doc_id: row.lang for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = language.document_languages(spark, folder).collect()
    assert {row.doc_id for row in rows} == set(truth)
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) and 0 <= row.score <= 1 for row in rows)
    tested = [row for row in rows if row.held_out and truth[row.doc_id]]
    assert np.mean([row.lang_pred == truth[row.doc_id] for row in tested]) > 0.97
    accepted = [row for row in tested if not row.rejected]
    assert len(accepted) > 0.8 * len(tested)
    assert np.mean([row.lang_pred == truth[row.doc_id] for row in accepted]) > 0.98


def test_texts_without_letters(spark):
    rows = [(1, "das ist ein haus", "de"), (2, "this is a house", "en"), (3, None, "en"), (4, "", None), (5, "12 + 3_4 = ?", "en"), (6, "x", None)]
    docs = spark.createDataFrame(rows * 5, "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    found = {row.doc_id: row.lang_pred for row in language.identify_language(docs, model).collect()}
    signs = spark.createDataFrame([(n, text) for n, text in enumerate(["½", "x²", "①②", "Ⅷ", "٣٤", "_", "ª", "汉"])], "doc_id long, text string")
    known = {row.doc_id: row.lang_pred != "und" for row in language.identify_language(signs, model).collect()}
    assert known == {0: False, 1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: True}
    assert found[3] == found[4] == found[5] == "und" and found[6] in ("de", "en")
    assert (found[1], found[2]) == ("de", "en")


def test_every_language_is_learned(spark):
    rows = [(n, f"text {n}", f"language {n % 250}") for n in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(language.train_language_model(docs).languages) == {label for *_, label in rows}


def test_runs_stay_within_words(monkeypatch):
    assert np.count_nonzero(language.subwords("ab")) <= 6  # " a", "ab", "b ", " ab", "ab ", " ab "
    whole = language.subwords("Some words, in a row. " * 50)
    monkeypatch.setattr(language, "LETTERS_AT_ONCE", 64)
    assert np.abs(whole - language.subwords("Some words, in a row. " * 50)).max() < 0.01


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    assert language.identify_language(docs, model).first().lang_pred == "und"
    assert language.identify_language(docs.limit(0), model).count() == 0
