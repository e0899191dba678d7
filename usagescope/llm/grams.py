"""Character n-grams of words as hashed slots, computed for many words at once in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

#: A run of letters (and other word characters that are neither decimal digits nor underscores).
WORD = re.compile(r"[^\W\d_]+")
START, END = "\2", "\3"
WORDS_AT_ONCE = 1 << 16

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def blocks(words: Iterable[str]) -> Iterator[list[str]]:
    """The words in lists of bounded length, so that arrays over their characters stay small."""
    words = list(words)
    for i in range(0, len(words), WORDS_AT_ONCE):
        yield words[i : i + WORDS_AT_ONCE]


def word_grams(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each character of each word, and the word's end, with the `order` - 1 characters before it.

    Returns the windows (one row of code points each; before the word stand START marks) and the index of
    the word that each belongs to.
    """
    text = "".join(START * (order - 1) + w + END for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    owner = np.repeat(np.arange(len(words)), lengths)
    # A word's windows start at its first mark; `order` - 1 positions between two words start no window.
    starts = np.arange(len(owner)) + owner * (order - 1)
    return np.lib.stride_tricks.sliding_window_view(codes, order)[starts], owner


def slots(grams: np.ndarray, bits: int) -> np.ndarray:
    """A slot below 2**bits for each row of code points, the same in every process."""
    h = np.zeros(len(grams), np.uint64)
    with np.errstate(over="ignore"):
        for column in grams.T:
            h = (h + column + np.uint64(1)) * _STEP
            h ^= h >> np.uint64(29)
        return ((h * _MIX) >> np.uint64(64 - bits)).astype(np.int64)
