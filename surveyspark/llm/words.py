"""Words of many texts as flat numpy arrays, so that tasks work on whole batches at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd

WORD = re.compile(r"\w+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def slices(texts: list[str | None], chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``chars`` characters each; a longer text stands alone."""
    start = total = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and total + n > chars:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(texts):
        yield start, len(texts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, and where each text's words end (from 0)."""
    words: list[str] = []
    ends = [0]
    for text in texts:
        words.extend(WORD.findall((text or "").lower()))
        ends.append(len(words))
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    hashes = pd.util.hash_array(np.asarray(distinct, dtype=object), categorize=False)
    return hashes[codes], np.array(ends)


def ramp(counts: np.ndarray) -> np.ndarray:
    """0, 1, .. count-1 for each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def windows(hashes: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and how many each text has."""
    counts = np.maximum(np.diff(ends) - size + 1, 0)
    if not counts.sum():
        return np.empty(0, np.uint64), counts
    n = len(hashes) - size + 1
    rolled = np.zeros(n, np.uint64)
    for j in range(size):
        rolled = rolled * _ODD + hashes[j:j + n]
    return mix(rolled[np.repeat(ends[:-1], counts) + ramp(counts)]), counts


def occurrences(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many equal values stand before each one in the same text."""
    seen = np.zeros(len(values), np.uint64)
    if len(values):
        text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        keyed = mix(values + text * _ODD)
        order = np.argsort(keyed, kind="stable")
        ranked = keyed[order]
        starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        seen[order] = ramp(np.diff(np.r_[starts, len(values)])).astype(np.uint64)
    return seen


def keep_values(values: np.ndarray, counts: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values marked in ``keep``, and how many each text has of them."""
    text = np.repeat(np.arange(len(counts)), counts)
    return values[keep], np.bincount(text[keep], minlength=len(counts))
