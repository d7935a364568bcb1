"""Column-wise text work inside Arrow batches.

A word that occurs a thousand times in a batch is looked at once: texts become numbers that point
into the batch's list of distinct words, and everything that follows is arithmetic on those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that are worked on at a time; bounds a task's memory whatever the batch holds.
SLICE_BYTES = 4_000_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Each batch in runs of rows with about SLICE_BYTES of text, with the texts (null: empty)."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Where each run starts in the flat array, and at last where it ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


class Words:
    """The words of some texts: ``codes`` point into ``distinct``; text i has codes[bounds[i]:bounds[i + 1]]."""

    def __init__(self, lists: pa.Array):
        flat, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        encoded = flat.dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        blank = pc.index(self.distinct, "").as_py()
        bounds = bounds_of(sizes)
        if blank >= 0:  # what a split leaves before, between and after separators
            full = codes != blank
            bounds = bounds_of(full)[bounds]
            codes = codes[full]
        self.codes, self.bounds = codes, bounds

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every task."""
        return hash_words(self.distinct)[self.codes] if len(self.codes) else np.zeros(0, np.uint64)

    def rows(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def ascii_words(texts: pa.Array) -> Words:
    """Words between blanks, tabs and line ends (the six ASCII white-space characters)."""
    return Words(pc.ascii_split_whitespace(texts))


def hash_words(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum along the first axis within each run; 0 for empty runs."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return out


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the text of each. Texts with fewer words, but one
    at least, have their whole sequence as one."""
    hashes, rows = words.hashes(), words.rows()
    mixed = np.zeros(len(hashes), np.uint64)
    left = words.bounds[1:][rows] - np.arange(len(hashes)) if len(rows) else np.zeros(0, np.int64)
    for step in range(size):
        ahead = np.zeros(len(hashes), np.uint64)
        ahead[: max(0, len(hashes) - step)] = hashes[step:]
        mixed = np.where(left > step, mix(mixed * np.uint64(0x9E3779B97F4A7C15) + ahead + np.uint64(step + 1)), mixed)
    first = np.arange(len(hashes)) == words.bounds[:-1][rows] if len(rows) else np.zeros(0, bool)
    use = (left >= size) | first
    return mixed[use], rows[use]
