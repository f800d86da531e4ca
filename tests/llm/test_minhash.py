"""Components of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from intakeflow.llm import minhash


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return {tuple(words[at : at + size]) for at in range(max(len(words) - size + 1, min(len(words), 1)))}


def classes(rows, size=4, percent=80):
    """{row: (size of its set, component)} by comparing every pair"""
    sets = [shingles(text, size) for _, text in rows]
    parent = list(range(len(rows)))

    def top(row):
        while parent[row] != row:
            row = parent[row]
        return row

    for one in range(len(rows)):
        for other in range(one):
            if sets[one] and sets[other] and 100 * len(sets[one] & sets[other]) >= percent * len(sets[one] | sets[other]):
                parent[top(one)] = top(other)
    ids = {}
    for row, (number, _) in enumerate(rows):
        ids.setdefault(top(row), []).append(number)
    smallest = {part: min((n for n in members if n is not None), default=None) for part, members in ids.items()}
    return sorted(str((number, len(sets[row]), smallest[top(row)])) for row, (number, _) in enumerate(rows))


def altered(words, chance, share):
    return [f"w{chance.randrange(10**6)}" if chance.random() < share else word for word in words]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies with few to many changed words, a passage that many share, chains, short and odd texts."""
    chance = random.Random(5)
    base = [[f"w{chance.randrange(5000)}" for _ in range(length)] for length in (3, 5, 9, 30, 80, 200, 600)]
    common = [f"c{n}" for n in range(60)]
    texts = [" ".join(altered(words, chance, share)) for words in base for share in (0, 0, 0.01, 0.02, 0.03, 0.05, 0.1)]
    texts += [" ".join(common + [f"w{chance.randrange(5000)}" for _ in range(n)]) for n in range(4, 120, 3)]
    chain = base[5]
    for step in range(8):
        chain = [*chain[: 12 * step], *(f"s{step}-{n}" for n in range(12)), *chain[12 * step + 12 :]]
        texts.append("  ".join(chain).upper())
    texts += [None, "", "", " \n", "a", "A", "É", "é", "a b c", "a b c d", "b c d", "word " * 5000, "word " * 4]
    chance.shuffle(texts)
    return [(3 * n + 1, text) for n, text in enumerate(texts)] + [(1, "a"), (None, texts[0]), (None, ""), (None, "lone words of a row")]


@pytest.mark.parametrize("at_once", [None, 5])
def test_components_equal_all_pairs(documents, rows, monkeypatch, at_once):
    if at_once:  # lists and clusters of a few sets are dealt into blocks
        monkeypatch.setattr(minhash, "SKETCHES_AT_ONCE", at_once)
        monkeypatch.setattr(minhash, "SHINGLES_AT_ONCE", 100 * at_once)
    found = minhash.similar_documents(documents(rows), shingle_words=4)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(str(tuple(row)) for row in found.collect()) == classes(rows)


def test_the_sample_documents(sample):
    rows = [(row.doc_id, row.text) for row in sample.select("doc_id", "text").collect()]
    found = minhash.similar_documents(sample.withColumn("node", sample.text), shingle_words=5)
    assert sorted(str(tuple(row)) for row in found.collect()) == classes(rows, 5)


def test_an_empty_table(documents):
    assert minhash.similar_documents(documents([])).collect() == []


def test_sketches_estimate_the_union():
    """The union sketch holds the same hashes as one made from both sets at once."""
    chance = np.random.default_rng(2)
    pool = np.unique(chance.integers(0, 1 << 63, 400, np.uint64))
    sets = [np.sort(chance.choice(pool, size, replace=False)) for size in (5, 40, 64, 100, 300, 350, 390)]
    kept = [part[: minhash.KEPT_HASHES] for part in sets]
    sketches = minhash.Sketches(np.concatenate(kept), np.array(list(map(len, kept))))
    for one, first in enumerate(sets):
        for other, second in enumerate(sets):
            union = np.union1d(first, second)[: minhash.KEPT_HASHES]
            shared = np.isin(union, np.intersect1d(first, second)).sum()
            want = minhash.KEPT_HASHES * shared >= minhash.SHARED_HASHES * len(union)
            assert sketches.linked_sketches(one, np.array([other]))[0] == want
