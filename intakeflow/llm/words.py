"""Words of a text as 64-bit hashes, and hashes of every run of consecutive words, in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd

SPACE = re.compile(rb"[ \t-\r]")
WORDS = r"[^ \t-\r]+"
STEP = 1 << 22  # bytes of a text that are split into words at a time
MULTIPLIER = 0x9E3779B97F4A7C15


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, in lists from about four megabytes of text each."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + STEP)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word; empty for a null text."""
    parts = [
        pd.util.hash_array(np.array(words, dtype=object), categorize=False)
        for words in split_words((text or "").encode())
        if words
    ]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive entries, by doubling the run length."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    runs, length = words, 1
    for bit in bin(size)[3:]:
        runs = runs[:-length] * np.uint64(pow(MULTIPLIER, length, 1 << 64)) + runs[length:]
        length *= 2
        if bit == "1":
            runs = runs[:-1] * np.uint64(MULTIPLIER) + words[length:]
            length += 1
    return mixed(runs)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Index of the first entry of every run of equal neighbours."""
    changed = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=changed[1:])
    return np.flatnonzero(changed)
