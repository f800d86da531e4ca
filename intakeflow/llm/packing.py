"""Packing of documents, in their order, into token sequences of limited length with little padding.

Documents are tokenized, ended with an end id and laid end to end.  Sequences are cut from that stream
at document ends, at no cost, or behind a sentence, at a penalty.  Of all ways to cut, the one with the
least padding plus penalties is found by dynamic programming: the cheapest way to end a sequence at a
boundary extends the cheapest boundary at most one sequence length before it, which a monotone queue
holds at its front, so a boundary costs constant time.

Each task packs its own rows in their stored order, about a million tokens at a time, so nothing is
shuffled and memory is bounded; the last sequence of a task is the only one that has to stay short.
A stretch without any boundary is cut at full length.

Null and empty texts become the end id alone.  Rows without an id or with equal ids are packed like
any others.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.tokens import WORD_TOKENIZER, Encoder, as_bytes, encoder, share_definition, tokenizer_file
from intakeflow.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 2
SENTENCE_PENALTY = 32  # padding, in tokens, that is worth one cut within a document
TOKENS_AT_ONCE = 1 << 20
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def sentence_ends(text_encoder: Encoder) -> np.ndarray:
    """Per token id, whether the token ends a sentence."""
    vocabulary = text_encoder.tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[number for token, number in vocabulary.items() if token.removesuffix("</w>").endswith((".", "!", "?"))]] = True
    return ends


def boundaries(stops: np.ndarray, sentences: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, penalty) of the places to cut: document ends, sentence ends, and any overlong stretch."""
    place = np.zeros(stops[-1] + 1, bool)
    place[stops], place[sentences] = True, True
    places = np.flatnonzero(place)
    gaps = np.diff(places, prepend=0)
    inside = [np.arange(end - gap + length, end, length) for end, gap in zip(places[gaps > length], gaps[gaps > length])]
    if inside:
        place[np.concatenate(inside)] = True
        places = np.flatnonzero(place)
    place[:] = False
    place[stops] = True
    return places, np.where(place[places], 0, SENTENCE_PENALTY)


def choose_cuts(places: list[int], penalties: list[int], length: int, last: bool) -> list[int]:
    """The cuts with the least padding plus penalties; the final cut is the last place, unless more rows follow."""
    places = [0, *places]
    costs, back, queue = [0], [0], deque([0])  # costs: padding and penalties, plus the position
    for at, penalty in enumerate(penalties, 1):
        while places[queue[0]] < places[at] - length:
            queue.popleft()
        back.append(queue[0])
        cost = costs[queue[0]] + length + penalty
        costs.append(cost)
        while queue and costs[queue[-1]] > cost:
            queue.pop()
        queue.append(at)
    at = len(places) - 1 if last else queue[0]
    cuts = []
    while at:
        cuts.append(places[at])
        at = back[at]
    return cuts[::-1]


class Packer:
    """Packs a stream of documents; holds those that are not in a finished sequence yet."""

    def __init__(self, ends: np.ndarray, length: int, first_sequence: int, with_ids: bool):
        self.ends, self.length, self.sequence, self.with_ids = ends, length, first_sequence, with_ids
        self.held: list[tuple[int | None, int, int, bytes]] = []  # id, tokens of the whole, start, ids from there
        self.count = 0

    def add(self, number: int | None, ids: bytes) -> None:
        self.held.append((number, len(ids) // 4, 0, ids))
        self.count += len(ids) // 4

    def pack(self, last: bool) -> pa.RecordBatch:
        """Rows for the pieces of all sequences that are complete."""
        stream = b"".join(ids for *_, ids in self.held)
        tokens = np.frombuffer(stream, "<u4")
        stops = np.cumsum([len(ids) // 4 for *_, ids in self.held])
        places, penalties = boundaries(stops, np.flatnonzero(self.ends[tokens]) + 1, self.length)
        cuts = np.array(choose_cuts(places.tolist(), penalties.tolist(), self.length, last))
        edges = np.union1d([0, *cuts], stops[stops < cuts[-1]])
        begin, end = edges[:-1], edges[1:]
        document = np.searchsorted(stops, begin, side="right")
        sequence = np.searchsorted(cuts, begin, side="right")
        owners = [self.held[at] for at in document]
        first = np.array([start for _, _, start, _ in self.held]) - np.concatenate([[0], stops[:-1]])
        columns = [
            pa.array([number for number, *_ in owners], pa.int64()),
            pa.array(begin + first[document]),
            pa.array(end - begin),
            pa.array([crc32(stream[4 * a : 4 * b]) for a, b in zip(begin, end)], pa.int64()),
            pa.array([total for _, total, _, _ in owners], pa.int64()),
            pa.array(sequence + self.sequence),
            pa.array(begin - np.concatenate([[0], cuts])[sequence]),
        ]
        names = [column.split()[0] for column in PIECES.split(", ")]
        if self.with_ids:
            columns.append(pa.array([stream[4 * a : 4 * b] for a, b in zip(begin, end)], pa.binary()))
            names.append("ids")
        self.sequence += len(cuts)
        self.keep_from(int(cuts[-1]), stops)
        return pa.RecordBatch.from_arrays(columns, names)

    def keep_from(self, cut: int, stops: np.ndarray) -> None:
        """Hold on to what lies behind the last cut."""
        at = int(np.searchsorted(stops, cut, side="right"))
        self.held = self.held[at:]
        self.count = int(stops[-1]) - cut
        if self.held:
            number, total, start, ids = self.held[0]
            done = len(ids) // 4 - (int(stops[at]) - cut)
            self.held[0] = (number, total, start + done, ids[4 * done :])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document in a sequence; ``with_ids`` adds its ids as little-endian 32-bit integers."""
    definition = share_definition(docs.sparkSession, tokenizer_path)
    end = as_bytes([end_id])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder = encoder(definition.value)
        packer = Packer(sentence_ends(text_encoder), length, TaskContext.get().partitionId() << 33, with_ids)
        for batch in batches:
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(number, text_encoder.encode(text.as_py()) + end)
                if packer.count >= TOKENS_AT_ONCE:
                    yield packer.pack(last=False)
        if packer.held:
            yield packer.pack(last=True)

    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return texts.mapInArrow(pieces, PIECES + (", ids binary" if with_ids else ""))


def document_packing(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack all documents into sequences and list their pieces."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizer_folder))
