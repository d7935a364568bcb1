"""Byte-pair encoding of whole tables with public vocabularies.

A text is cut where the tokenizer cuts it in any case, and every distinct piece of a batch is encoded
once. Ids are those that the ``tokenizers`` library gives for the whole text.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from fleetpulse.llm.batches import bounds_of

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A blank after white space: the tokenizer doesn't surely cut there.
AFTER_SPACE = r"[\s\x0b\x85\p{Z}] "
ENDS_IN_SPACE = r"[\s\x0b\x85\p{Z}]$"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def take_runs(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """pool[start:start + size] of every run, one after the other."""
    ends = np.cumsum(sizes, dtype=np.int64)
    at = np.repeat(starts - ends + sizes, sizes)
    at += np.arange(len(at))
    return pool.take(at)


def shown_bytes() -> dict[str, int]:
    """The characters by which vocabulary files show bytes: printable ones as themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def joined(strings: pa.Array) -> str:
    """All strings in one."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(strings)], pa.int32()), strings), "")[0].as_py()


def pooled(plain: np.ndarray, ids: np.ndarray, counts: np.ndarray, single: list[np.ndarray]):
    """All ids in one array, with the start and number of every piece's: ``counts`` of ``ids`` for the plain
    pieces, and one array for each of the others."""
    sizes, starts = np.zeros(len(plain), np.int64), np.zeros(len(plain), np.int64)
    sizes[plain], sizes[~plain] = counts, [len(x) for x in single]
    starts[plain], starts[~plain] = bounds_of(sizes[plain])[:-1], len(ids) + bounds_of(sizes[~plain])[:-1]
    return np.concatenate((ids, *single)), starts, sizes


class ByteEncoder:
    """A byte-level vocabulary, read from a ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        byte = shown_bytes()
        ranks = {bytes(byte[c] for c in piece): i for piece, i in stored["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.core = tiktoken.Encoding("stored", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.pieces = [b""] * (max(max(ranks.values()), *special.values()) + 1)
        for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.pieces[i] = piece
        self.widths = np.array([len(p) for p in self.pieces])

    def ids(self, text: str) -> np.ndarray:
        return self.core.encode_to_numpy(text, allowed_special="all").astype(np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pieces' ids, and where they start and how many they are. A piece that starts with a
        blank and doesn't end in white space has the same ids wherever it stands, so these go in one call."""
        plain = pc.and_not(pc.starts_with(pieces, " "), pc.match_substring_regex(pieces, ENDS_IN_SPACE))
        together = pieces.filter(plain)
        ids = self.ids(joined(together))
        at = bounds_of(pc.binary_length(together).to_numpy(zero_copy_only=False))
        return pooled(plain.to_numpy(zero_copy_only=False), ids,
                      np.diff(np.searchsorted(bounds_of(self.widths[ids]), at)),
                      [self.ids(p) for p in pieces.filter(pc.invert(plain)).to_pylist()])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text i has ids[bounds[i]:bounds[i + 1]]."""
        whole = pc.match_substring_regex(texts, AFTER_SPACE)
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        bounds = bounds_of(counts)
        flat = lists.flatten().dictionary_encode()
        codes = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = pc.if_else(whole, texts, flat.dictionary.take(pa.array(codes[bounds[:-1]])))
        codes[bounds[:-1]] = len(flat.dictionary) + np.arange(len(texts))
        pieces = pa.concat_arrays([pc.binary_join_element_wise("", flat.dictionary, " "), firsts.cast(pa.string())])
        pool, starts, sizes = self._pieces(pieces)
        return take_runs(pool, starts[codes], sizes[codes]), bounds_of(sizes[codes])[bounds]


class WordEncoder:
    """A vocabulary whose tokenizer lowers case and drops white space, so that words are independent.

    Its pieces tell whether they end a word. An END behind each part of a word says the same, which lets
    words of Latin letters be merged in one go; all other words take the library's whole way.
    """

    END = "\0"
    LATIN = r"^[!-~\xa1-\x{12f}\x{131}-\x{24f}]+$"
    PARTS = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte, end = shown_bytes(), "</w>"
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(byte[c] for c in piece.removesuffix(end)) + self.END.encode() * piece.endswith(end): i
                 for piece, i in self.tokenizer.get_vocab().items() if piece not in special}
        self.core = tiktoken.Encoding("stored", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        for piece, i in ranks.items():
            self.widths[i] = len(piece)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text i has ids[bounds[i]:bounds[i + 1]]."""
        # Letters lose their case in any case; special tokens are told apart by it.
        lists = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        bounds = bounds_of(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        flat = lists.flatten().dictionary_encode()
        words = flat.dictionary
        plain = pc.and_not(pc.match_substring_regex(words, self.LATIN), pc.match_substring(words, "<|"))
        lower = pc.utf8_lower(words.filter(plain))
        mixed = pc.invert(pc.match_substring_regex(lower, r"^\p{L}+$"))
        marked = pc.replace_with_mask(pc.binary_join_element_wise(lower, self.END, ""), mixed,
                                      pc.replace_substring_regex(lower.filter(mixed), self.PARTS, "\\1" + self.END))
        ids = self.core.encode_to_numpy(joined(marked), allowed_special=set(), disallowed_special=()).astype(np.uint32)
        at = bounds_of(pc.binary_length(marked).to_numpy(zero_copy_only=False))
        odd = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(
            words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)]
        pool, starts, sizes = pooled(plain.to_numpy(zero_copy_only=False), ids,
                                     np.diff(np.searchsorted(bounds_of(self.widths[ids]), at)), odd)
        codes = flat.indices.to_numpy(zero_copy_only=False)
        return take_runs(pool, starts[codes], sizes[codes]), bounds_of(sizes[codes])[bounds]


@lru_cache(2)
def byte_encoder(path: str) -> ByteEncoder:
    """One per Python worker."""
    return ByteEncoder(path)


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    """One per Python worker."""
    return WordEncoder(path)
