"""Order of the documents on their way through the corpus pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
from intakeflow.llm.mixing import mix_sources, training_order


def test_sequences_follow_the_training_order(spark, documents, tmp_path):
    chance = random.Random(1)
    docs = documents([(n, f"word{n} " * chance.randrange(1, 400), "a") for n in range(400)])
    ordered = training_order(mix_sources(docs)).select("doc_id", "text", "use.position").collect()
    assert [row.position for row in ordered] == sorted({row.position for row in ordered})
    for number in range(8):  # one file for each stretch of training
        part = [(row.doc_id, row.text) for row in ordered[number * len(ordered) // 8 : (number + 1) * len(ordered) // 8]]
        documents(part).coalesce(1).write.parquet(str(tmp_path / f"part-{number}"))
    stored = spark.read.parquet(*(str(tmp_path / f"part-{number}") for number in range(8)))
    pieces = corpus_pipeline.pack_sequences(spark, stored, "").filter("start = 0").collect()
    packed = [row.doc_id for row in sorted(pieces, key=lambda row: (row.sequence_id, row.offset))]
    assert packed == [row.doc_id for row in ordered]


def test_all_stages_with_odd_rows(spark, tmp_path):
    chance = random.Random(3)

    def words(count):
        return " ".join(f"w{chance.randrange(10**6)}" for _ in range(count))

    passage, copied = words(60), words(200)
    texts = [words(150) for _ in range(20)] + [copied, copied, copied + " end", f"{words(80)} {passage}", f"{words(80)} {passage}"]
    texts += [None, "", "too short", "again and " * 300, words(20_000)]
    # columns named like those that the stages add
    rows = [(n, text, "ab"[n % 2] if n % 7 else None, n, f"k{n}", 2 * n, 0.5, "u") for n, text in enumerate(texts)]
    rows += [(None, texts[0], "a", 1, "k", 2, 0.5, "u"), rows[3], (3, words(90), None, 1, None, None, None, None)]
    names = "doc_id long, text string, source string, n_chars int, kept string, `size` long, `a.target` double, uses string"
    docs = spark.createDataFrame(rows, names)
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "").checkpoint()
        assert left.schema.simpleString() == docs.schema.simpleString(), name
        kept = {row.doc_id: row for row in left.collect()}
        assert all(row.kept == f"k{number}" for number, row in kept.items() if number not in (None, 3)), name
        if name == "near duplicates":
            assert 20 in kept and not {21, 22, 25, 26, 27, 28} & set(kept) and {23, 24, 29} <= set(kept)
        if name == "repeated passages":
            assert passage in kept[23].text and passage not in kept[24].text and kept[24].n_chars == len(kept[24].text)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == set(kept)


def test_no_documents(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
