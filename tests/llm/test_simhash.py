"""SimHash fingerprints and components against a brute-force version."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from intakeflow.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest reachable id per id, for a dict of id to fingerprint."""
    smallest = {}
    for start in sorted(prints):
        stack = [] if start in smallest else [start]
        while stack:
            one = stack.pop()
            smallest[one] = start
            stack += [o for o in prints if o not in smallest and (prints[o] ^ prints[one]).bit_count() <= 4 and o not in stack]
    return smallest


def check(rows, docs):
    prints = {row.doc_id: plain_fingerprint(row.text) for row in docs.collect()}
    got = {row.doc_id: (row.fingerprint, row.component_id) for row in rows.collect()}
    want = plain_components(prints)
    assert got == {one: (f"{prints[one]:016x}", want[one]) for one in prints}


def test_components_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    check(simhash.document_components(spark, folder), spark.read.parquet(f"{folder}/documents.parquet"))


def test_odd_texts(documents):
    texts = [None, "", " \n\t", "One", "one", "a b c d", "A  b\nc D", "é É x", "word " * 70000, "a b c d e"]
    docs = documents(enumerate(texts))
    check(simhash.near_duplicates(docs), docs)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(f"w{i % 97}x{i % 89}" for i in range(1000))
    monkeypatch.setattr(simhash, "HASHES_AT_ONCE", 7)
    monkeypatch.setattr("intakeflow.llm.words.STEP", 50)
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("small_group", [simhash.SMALL_GROUP, 1])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, small_group):
    monkeypatch.setattr(simhash, "SMALL_GROUP", small_group)
    chance = random.Random(5)
    prints = [chance.getrandbits(64) for _ in range(60)]
    for _ in range(400):  # copies with up to six changed bits, so that some are just out of reach
        prints.append(chance.choice(prints) ^ sum(1 << bit for bit in chance.sample(range(64), chance.randrange(7))))
    keys = {}
    for number, triple in enumerate(simhash.TRIPLES):
        index, words = simhash.anchors(simhash.triple_bits(np.array(prints, np.uint64), triple))
        for at, word in zip(index, words):
            keys.setdefault((number, int(word)), set()).add(prints[at])
    links = {}
    for values in keys.values():
        values = np.array(sorted(values), np.uint64)
        for one, other in simhash.links_at_anchors(np.zeros(len(values), np.int64), values, 4):
            for a, b in zip(one.tolist(), other.tolist()):
                links.setdefault(a, set()).add(b)
                links.setdefault(b, set()).add(a)
    want = plain_components({value: value for value in prints})
    for start in set(want.values()):
        reached, stack = {start}, [start]
        while stack:
            new = links.get(stack.pop(), set()) - reached
            reached |= new
            stack += new
        assert reached == {value for value in want if want[value] == start}


def test_one_row_of_each_component_stays(documents):
    text = "one two three four five six seven eight nine ten"
    rows = [(3, text), (2, text), (2, text), (None, text), (None, "other words here now"), (9, None), (8, "")]
    docs = documents(rows).withColumnRenamed("source", "part")  # a name that the operator uses itself
    kept = simhash.keep_one_of_each(docs)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(2, text), (8, ""), (None, "other words here now")]
    assert kept.columns == docs.columns


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0
