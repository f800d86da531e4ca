"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library, word by word.

Encoding the same word again and again is what makes tokenizing slow, so each process remembers the
ids of words and of their parts, up to a fixed number of them.  A tokenizer that drops white space gives
a text the ids of its words in order; any other one is given the whole text.  Words of plain Latin
characters are split here and merged by the tokenizer's model; other words are left to the tokenizer.
Both shortcuts are tried on sample words first and are used only if they agree with the tokenizer.

The file is read where the job starts and sent to the tasks, so executors need no copy of it.
"""

from __future__ import annotations

import os
import re
import string
import struct
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from intakeflow.llm.words import split_words

REMEMBERED = 400_000

# Latin letters, with which Python and the tokenizers' split patterns agree in every Unicode version.
LETTERS = "A-Za-zÀ-ÖØ-öø-įĲ-ſ"
PLAIN = re.compile(f" ?[!-~{LETTERS}]+").fullmatch
WORD_PARTS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+").findall
LETTERS_ONLY = re.compile(f"[{LETTERS}]+").fullmatch
MARKS = string.punctuation.encode()
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_definition(spark: SparkSession, path: str) -> Broadcast:
    """Send the text of a tokenizer file, a few megabytes at any size of the data, to all tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class Remembered(dict):
    """Results of ``compute`` by key; starts anew when it holds too many."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def byte_letters() -> dict[int, int]:
    """The byte-level alphabet: bytes that are visible Latin-1 characters stay, the others follow from 256 on."""
    hidden = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174)]
    return {byte: 256 + number for number, byte in enumerate(hidden)}


BYTE_LETTERS = byte_letters()


def byte_level(text: str) -> str:
    """A text's UTF-8 bytes in the byte-level alphabet."""
    if text.isascii() and (text.isalpha() or text.isprintable() and " " not in text):
        return text
    return text.encode().decode("latin-1").translate(BYTE_LETTERS)


def special_search(tokenizer: Tokenizer):
    """A search for the strings of a tokenizer's special tokens."""
    specials = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
    return re.compile("|".join(specials) or "(?!)").search


class Encoder:
    """Texts to token ids, as little-endian unsigned 32-bit integers, without added special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.has_special = special_search(self.tokenizer)
        self.merge = self.model.tokenize
        self.pieces = Remembered(self.encode_piece)
        self.words = Remembered(self.encode_word)
        sample = "It's", "ÀB1234(ß).", "«x»"
        self.by_word = self.encode_whole(" \n\n ".join(sample)) == b"".join(map(self.encode_whole, sample))
        self.by_part = all(self.encode_whole(word) == self.encode_parts(word) for word in sample[:2])

    def encode_whole(self, text: str) -> bytes:
        return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_piece(self, part: str) -> bytes:
        """The ids of a part that the tokenizer doesn't split."""
        return as_bytes([token.id for token in self.merge(byte_level(part))])

    def encode_parts(self, word: str) -> bytes:
        """The ids of a word of plain characters, lower-cased and split as the tokenizer does it."""
        return b"".join(map(self.pieces.__getitem__, WORD_PARTS(word.lower())))

    def encode_word(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)  # most new words are letters, with or without marks behind them
        text = stem.decode()
        if self.by_part and (stem.isalpha() or LETTERS_ONLY(text)):
            ids = self.pieces[text.lower()]
            return ids if stem == word else ids + self.pieces[word[len(stem) :].decode()]
        text = word.decode()
        if self.by_part and PLAIN(text) and not self.has_special(text):
            return self.encode_parts(text)
        return self.encode_whole(text)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null text."""
        if not self.by_word:
            return self.encode_whole(text or "")
        return b"".join(b"".join(map(self.words.__getitem__, words)) for words in split_words((text or "").encode()))


PACKERS = [struct.Struct(f"<{count}I").pack for count in range(16)]


def as_bytes(ids: list[int]) -> bytes:
    return PACKERS[len(ids)](*ids) if len(ids) < len(PACKERS) else struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The process's encoder for a tokenizer definition, kept from task to task."""
    return Encoder(definition)
