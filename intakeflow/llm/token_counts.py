"""Token counts of whole texts under a byte-level BPE tokenizer, merging as little as possible.

Before the job starts, every string of the vocabulary is encoded alone; those that come out as one
token are proven whole.  A text is cut where the tokenizer cuts it too, in front of each word's space.
Pieces that are whole tokens count one; only the others are merged by the tokenizer's own model, and
their counts are remembered.  Texts that hold a special token's string are given to the tokenizer whole,
which then counts it as that token.

Null and empty texts have no bytes and no tokens.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from intakeflow.llm.tokens import BYTE_TOKENIZER, LETTERS, PLAIN, Remembered, byte_level, share_definition, special_search, tokenizer_file
from intakeflow.sources.tables import read_table

TOKEN_LIMIT = 512

# The white space of the tokenizer's split pattern: Unicode's White_Space property.
SPACES = r" \t-\r\x85\xa0  -     　"
PIECES = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")

# The same split pattern for pieces of plain Latin characters.
PARTS = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^{LETTERS}0-9 ]+").findall


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that the tokenizer encodes alone as one token."""
    decoder = decoders.ByteLevel()
    texts = [text for text in (decoder.decode([token]) for token in tokenizer.get_vocab()) if "�" not in text]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return sorted(text for text, encoding in zip(texts, encoded) if len(encoding.ids) == 1)


class Counter:
    """Counts the tokens of texts."""

    def __init__(self, definition: str, whole: list[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.has_special = special_search(self.tokenizer)
        self.whole = dict.fromkeys(whole, 1)
        self.merged = Remembered(lambda part: self.whole.get(part) or len(self.model.tokenize(byte_level(part))))
        self.pieces = Remembered(self.count_piece)

    def count_piece(self, piece: str) -> int:
        if piece in self.whole:
            return 1
        if PLAIN(piece):
            return sum(map(self.merged.__getitem__, PARTS(piece)))
        return sum(len(self.model.tokenize(part)) for part, _ in self.splitter.pre_tokenize_str(piece))

    def count(self, text: str) -> int:
        if self.has_special(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.pieces.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=1)
def counter(definition: str, whole: tuple[str, ...]) -> Counter:
    """The process's counter for a tokenizer, kept from task to task."""
    return Counter(definition, whole)


def count_tokens(docs: DataFrame, tokenizer_path: str, text_column: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit; columns of those names are replaced."""
    spark = docs.sparkSession
    definition = share_definition(spark, tokenizer_path)
    whole = spark.sparkContext.broadcast(tuple(whole_tokens(Tokenizer.from_file(tokenizer_path))))

    @F.pandas_udf("long")
    def tokens_of(texts: pd.Series) -> pd.Series:
        count = counter(definition.value, whole.value).count
        return texts.map(lambda text: count(text or ""))

    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": tokens_of(text)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_folder)).drop("text")
