"""Token counts, records and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from intakeflow.llm import packing, records, token_counts
from intakeflow.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from intakeflow.session import new_work_dir

# Made-up texts with white space, marks and special strings in awkward places.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a  b", "a   b ", "a \n b", "x \t\n", "a\x1cb", "a\x1c \x1cb", "x y　 z", "é Éa",
    "İstanbul ſ ŉ", "foo<|endoftext|>bar <|endoftext|>", "  <|endoftext|>  x", "a\x85b", "don't DON'T 'sx 'll'llx",
    "Σας ΟΔΟΣ", "１２ ½x", "\x00a\x1f b\x7f", "汉字 かな", "a \xa0 b\xa0  c", "a᠎b ᠎", "word " * 3000,
]


def encode_all(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.fixture(scope="module")
def texts(sample):
    return ODD_TEXTS + [row.text for row in sample.select("text").collect()]


def test_counts_equal_the_library(documents, texts):
    rows = token_counts.count_tokens(documents(enumerate(texts)), tokenizer_file(BYTE_TOKENIZER)).collect()
    want = [len(ids) for ids in encode_all(BYTE_TOKENIZER, texts)]
    assert [row.n_tokens for row in sorted(rows)] == want
    assert all(row.n_bytes == len((row.text or "").encode()) and row.over_limit == (row.n_tokens > 512) for row in rows)


def test_records_round_trip(spark, documents, texts):
    path = new_work_dir(spark, "records-test")
    docs = documents([(3 * number, text) for number, text in enumerate(texts)]).repartition(3)
    records.write_records(docs, path, tokenizer_file(WORD_TOKENIZER))
    index = records.read_index(spark, path)
    want = [ids + [1] for ids in encode_all(WORD_TOKENIZER, texts)]
    starts = np.cumsum([0, *map(len, want)])
    rows = sorted((row.id, row.start, row.n_tokens, row.ids_crc32) for row in index.collect())
    assert rows == [(3 * n, starts[n], len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for n, ids in enumerate(want)]
    picked = records.read_sequences(index.filter("id % 2 = 0"), path).collect()
    assert {row.id: row.ids for row in picked} == {3 * n: ids for n, ids in enumerate(want) if n % 2 == 0}


def test_records_of_odd_tables(spark, documents):
    for rows in ([], [(None, "b"), (None, "a"), (4, "c"), (4, "c")]):
        path = new_work_dir(spark, "records-test")
        records.write_records(documents(rows), path, tokenizer_file(WORD_TOKENIZER))
        got = sorted(((r.id, r.start) for r in records.read_index(spark, path).collect()), key=lambda r: r[1])
        assert got == [(number, 2 * at) for at, (number, _) in enumerate(rows)]


def test_damaged_records_are_found():
    whole = records.frame(b"12345678" * 3)
    assert bytes(records.read_frame(memoryview(whole), 0)) == b"12345678" * 3
    for at in (0, 9, 20, len(whole) - 1):
        damaged = bytearray(whole)
        damaged[at] ^= 4
        with pytest.raises(ValueError):
            records.read_frame(memoryview(bytes(damaged)), 0)


@pytest.mark.parametrize(("length", "at_once"), [(4096, 1 << 20), (64, 500)])
def test_packing_holds_every_token_once(documents, texts, monkeypatch, length, at_once):
    docs = documents(enumerate(texts)).coalesce(1)
    path = tokenizer_file(WORD_TOKENIZER)
    monkeypatch.setattr(packing, "TOKENS_AT_ONCE", at_once)
    pieces = packing.pack_documents(docs, path, length=length, with_ids=True).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert zlib.crc32(piece.ids) == piece.ids_crc32 and len(piece.ids) == 4 * piece.length > 0
        by_document[piece.doc_id].append((piece.start, piece.doc_tokens, bytes(piece.ids)))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for number, ids in enumerate(encode_all(WORD_TOKENIZER, texts)):
        parts = sorted(by_document[number])
        assert b"".join(part for *_, part in parts) == np.array(ids + [2], "<u4").tobytes()
        assert [start for start, *_ in parts] == list(np.cumsum([0, *(len(part) // 4 for *_, part in parts[:-1])]))
        assert {total for _, total, _ in parts} == {len(ids) + 1}
    for parts in by_sequence.values():
        parts.sort()
        assert [offset for offset, _ in parts] == list(np.cumsum([0, *(size for _, size in parts[:-1])]))
        assert sum(size for _, size in parts) <= length
    total = sum(piece.length for piece in pieces)
    if length == 4096:
        assert len(by_sequence) * length - total < length + 0.02 * total


def test_cuts_are_the_cheapest():
    chance = random.Random(3)
    for _ in range(200):
        places = sorted(chance.sample(range(1, 60), 12))
        places = sorted({*places, *range(9, places[-1], 9)})
        penalties = [chance.choice([0, 3]) for _ in places]
        best = {0: 0}
        for at, penalty in zip(places, penalties):
            best[at] = min(best[before] + 10 - (at - before) + penalty for before in best if at - before <= 10)
        cuts = packing.choose_cuts(places, penalties, 10, last=True)
        cost = sum(10 - (b - a) + penalties[places.index(b)] for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == places[-1] and cost == best[places[-1]]


def test_empty_tables(documents):
    empty = documents([])
    assert packing.pack_documents(empty, tokenizer_file(WORD_TOKENIZER)).count() == 0
    assert token_counts.count_tokens(empty, tokenizer_file(BYTE_TOKENIZER)).count() == 0
