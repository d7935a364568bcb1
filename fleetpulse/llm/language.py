"""Language identification by unigram pieces over every way to cut a word.

For each language, each piece of a fixed public vocabulary has a probability. A word's probability is the sum
over all its segmentations into pieces, which a forward pass finds letter by letter; a text's is the product
of its words'. The probabilities are fitted to labelled texts by expectation-maximisation over the same sums.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window, functions as F

from fleetpulse.llm.batches import Words, ascii_words, mix, sum_runs, text_slices

#: The classifier is fitted to about so many documents of each language, drawn at random,
#: and to so many of a language's most frequent words in them of at most so many letters. Everything that is
#: scored is scored whole.
TRAIN_DOCUMENTS, TRAIN_WORDS, TRAIN_LETTERS = 400, 20_000, 32
ROUNDS, SMOOTHING = 4, 0.1
#: Letters of words that are summed over at a time, and distinct words whose scores a Python worker remembers.
LETTERS_AT_ONCE, REMEMBERED = 40_000, 200_000
UNDETERMINED = "und"


def letter_words(texts: pa.Array) -> Words:
    """Runs of letters and their marks, in lower case."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " ")
    return Words(pc.ascii_split_whitespace(plain))


@lru_cache(2)
def vocabulary_pieces(path: str) -> Pieces:
    """The pieces of letters in a public vocabulary; the sign for a word's start counts as a letter."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
    return Pieces([p for p in pieces if p.lower() == p and (letters := p.replace("▁", ""))
                   and all(category(c)[0] in "LM" for c in letters)])


def _substring_hashes(words: list[str], width: int, longest: int) -> Iterator[np.ndarray]:
    """For each length up to ``longest``: [word, end], the hash of the characters before ``end``."""
    letters = np.zeros((len(words), width + 1), np.uint64)
    letters[:, 1:] = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    hashes = np.zeros_like(letters)
    for _ in range(min(longest, width)):
        before = np.zeros_like(hashes)
        before[:, 1:] = hashes[:, :-1]
        hashes = before * np.uint64(0x9E3779B97F4A7C15) + mix(letters)
        yield hashes


class Pieces:
    """Finds many substrings at once in a vocabulary, by their hashes. Pieces whose slot is taken in one
    table go to the next."""

    SLOTS = 19

    def __init__(self, pieces: list[str]):
        self.count, self.tables, self.longest = len(pieces), [], max(map(len, pieces))
        hashes = np.array(list(_substring_hashes(pieces, self.longest, self.longest)))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        rest, keys = np.arange(len(pieces)), hashes[lengths - 1, np.arange(len(pieces)), lengths]
        while len(rest):
            slots, first = np.unique(self._slots(keys[rest], len(self.tables)), return_index=True)
            key, piece = np.zeros(1 << self.SLOTS, np.uint64), np.full(1 << self.SLOTS, -1, np.int32)
            key[slots], piece[slots] = keys[rest[first]], rest[first]
            self.tables.append((key, piece))
            rest = np.delete(rest, first)

    def _slots(self, hashes: np.ndarray, table: int) -> np.ndarray:
        return (hashes * np.uint64(0xD6E8FEB86659FD93 + 2 * table)) >> np.uint64(64 - self.SLOTS)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(hashes.shape, -1, np.int32)
        for table, (key, piece) in enumerate(self.tables):
            slots = self._slots(hashes, table)
            found = np.where(key[slots] == hashes, piece[slots], found)
        return found


def _lattice(words: list[str], pieces: Pieces) -> np.ndarray:
    """For words of equal length, [word, end, length - 1]: the piece of that length which ends there, or -1.
    A character that is no piece has the number behind the last piece."""
    width = len(words[0])
    found = np.full((len(words), width + 1, pieces.longest), -1, np.int32)
    for size, hashes in enumerate(_substring_hashes(words, width, pieces.longest), 1):
        found[:, size:, size - 1] = pieces.find(hashes[:, size:])
    found[:, 1:, 0][found[:, 1:, 0] < 0] = pieces.count
    return found


def _forward(lattice: np.ndarray, probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """[end, word, language]: the sum over all segmentations of the first ``end`` characters, and the log
    of what it has been divided by to stay in a float's range. ``probs`` has a last row of 0, for no piece."""
    words, ends, longest = lattice.shape
    sums, scales = np.zeros((ends, words, probs.shape[1])), np.zeros((ends, words, probs.shape[1]))
    sums[0] = 1
    for end in range(1, ends):
        for size in range(1, min(end, longest) + 1):
            sums[end] += probs[lattice[:, end, size - 1]] * sums[end - size]
        scales[end] = scales[end - 1]
        if end % longest == 0:
            window = sums[end - longest + 1: end + 1]
            top = window.max(0)
            top[top == 0] = 1
            window /= top
            scales[end - longest + 1: end + 1] += np.log(top)
    return sums, scales


def _alike(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Some words of equal length at a time: their places, and themselves behind the sign of a start."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        step = max(1, LETTERS_AT_ONCE // lengths[same[0]]) if len(same) else 1
        for at in range(0, len(same), step):
            yield same[at: at + step], ["▁" + words[i] for i in same[at: at + step]]


def fit_pieces(words: list[str], counts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Probabilities of the pieces, and of any other character, that explain ``words`` best."""
    lattices = [(at, _lattice(some, pieces)) for at, some in _alike(words) if len(some)]
    probs = np.full((pieces.count + 2, 1), 1 / (pieces.count + 1))
    probs[-1] = 0
    for _ in range(ROUNDS):
        expected = np.full(pieces.count + 1, SMOOTHING)
        for at, lattice in lattices:
            last = lattice.shape[1] - 1
            back = np.full_like(lattice, -1)  # the same words, read from their ends
            for size in range(1, min(pieces.longest, last) + 1):
                back[:, size:, size - 1] = lattice[:, last - np.arange(size, last + 1) + size, size - 1]
            ahead, behind = (s[..., 0] * np.exp(c[..., 0]) for s, c in (_forward(x, probs) for x in (lattice, back)))
            word, end, size = np.nonzero(lattice >= 0)
            piece = lattice[word, end, size]
            share = ahead[end - size - 1, word] * probs[piece, 0] * behind[last - end, word] / ahead[last, word]
            expected += np.bincount(piece, share * counts[at][word], minlength=len(expected))
        probs[:-1, 0] = expected / expected.sum()
    return probs[:-1, 0]


@dataclass
class LanguageModel:
    """Probabilities of the vocabulary's pieces and of any other character (rows) in each language (columns)."""

    languages: list[str]
    vocabulary: str
    probs: np.ndarray
    priors: np.ndarray
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        probs = np.vstack((self.probs, np.zeros((1, len(self.languages)))))
        out = np.empty((len(words), len(self.languages)))
        for at, some in _alike(words):
            if len(some):
                sums, scales = _forward(_lattice(some, vocabulary_pieces(self.vocabulary)), probs)
                out[at] = np.log(sums[-1]) + scales[-1]
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's most probable language and that probability; UNDETERMINED and 0 without a letter."""
        chunks = ascii_words(texts)
        inner = letter_words(chunks.distinct)
        words = sum_runs(remembered_scores(self, inner.distinct.to_pylist())[inner.codes], inner.bounds)
        logs = sum_runs(words[chunks.codes], chunks.bounds) + np.log(self.priors)
        lettered = pc.match_substring_regex(chunks.distinct, r"\p{L}").to_numpy(zero_copy_only=False)
        letters = sum_runs(lettered[chunks.codes].astype(np.int64), chunks.bounds)
        shares = np.exp(logs - logs.max(1, keepdims=True))
        names = [self.languages[i] if some else UNDETERMINED for i, some in zip(shares.argmax(1), letters, strict=True)]
        return names, np.where(letters > 0, 1 / shares.sum(1), 0.0)


#: What this Python worker has scored: the model's name, each word's row, and the rows.
_seen: dict[str, tuple[dict[str, int], np.ndarray]] = {}


def remembered_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    """Scores of distinct words; those of earlier batches and tasks of this worker are looked up."""
    known, scores = _seen.get(model.name, ({}, np.zeros((0, len(model.languages)))))
    if len(known) > REMEMBERED:
        known, scores = {}, scores[:0]
    new = [w for w in words if w not in known]
    if new:
        scores = np.vstack((scores, model.word_scores(new)))
        known.update(zip(new, range(len(known), len(scores)), strict=True))
    _seen.clear()
    _seen[model.name] = known, scores
    return scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]


def train_language_model(labelled: DataFrame, vocabulary: str) -> LanguageModel | None:
    """Fit to the rows of ``labelled`` (text, lang) that have both; None if there are none."""
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row for each language
    if not sizes:
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = letter_words(texts)
            table = pa.table({"lang": batch.column("lang").take(pa.array(words.rows())),
                              "word": words.distinct.take(pa.array(words.codes))})
            yield from table.group_by(["lang", "word"]).aggregate([([], "count_all")]).rename_columns(
                ["lang", "word", "n"]).to_batches()

    def fit(table: pa.Table) -> pa.Table:
        probs = fit_pieces(table["word"].to_pylist(), table["n"].to_numpy(), vocabulary_pieces(vocabulary))
        return pa.table({"lang": table["lang"].slice(0, 1), "probs": pa.array([probs])})

    sample = rows.sampleBy("lang", {x: min(1.0, TRAIN_DOCUMENTS / n) for x, n in sizes.items()}, seed=7)
    counted = sample.mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.length("word") <= TRAIN_LETTERS).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
    fitted = frequent.where(F.col("rank") <= TRAIN_WORDS).groupBy("lang").applyInArrow(fit, "lang string, probs array<double>")
    found = sorted(fitted.collect(), key=lambda r: r["lang"])
    if not found:
        return None
    shares = np.array([sizes[r["lang"]] for r in found], float)
    return LanguageModel([r["lang"] for r in found], vocabulary, np.array([r["probs"] for r in found]).T,
                         shares / shares.sum())


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score): the most probable language of every whole text, and its probability.

    One row for each row of ``docs``; only the text counts. UNDETERMINED with score 0: null texts, texts
    without a letter, and all texts if there was nothing to learn from. Ties go to the language whose name
    sorts first.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            names, scores = model.predict(texts) if model else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` whose text has a recognisable language, which also fills a null ``lang``.

    Dropped: null texts, texts without a letter, and those for which no language has half of the probability.
    Without a model, all rows with a letter stay.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            if model:
                names, scores = model.predict(texts)
                if "lang" in batch.schema.names:
                    at = batch.schema.get_field_index("lang")
                    batch = batch.set_column(at, batch.schema.field(at), pc.coalesce(batch.column(at), pa.array(names)))
                yield batch.filter(pa.array(scores >= 0.5))
            else:
                yield batch.filter(pc.match_substring_regex(texts, r"\p{L}"))

    return docs.mapInArrow(keep, docs.schema)
