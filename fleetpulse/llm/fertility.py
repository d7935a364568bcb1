"""Text quality by how public vocabularies cut it up.

Ordinary prose gives a vocabulary long pieces, few raw bytes and a varied mix of pieces. Texts of symbols,
capitals, word lists or one repeated word fall short of what their language has. Garbling only ever lowers
these measures, so what is usual is read off the upper part of each language's distinct texts, where garbled
ones don't reach even if they are half of all. A few plain rules reject very short and very repetitive texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F, types as T

from fleetpulse.llm.batches import Words, ascii_words, bounds_of, mix, sum_runs, text_slices
from fleetpulse.llm.bpe import take_runs
from fleetpulse.storage import materialize

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
SYMBOLS = "[#*$%&|<>]"
MEASURES = ("chars_per_piece", "byte_share", "piece_entropy", "piece_variety")
#: What texts are judged by: the sign that makes higher better, and the least and the most that counts as one step.
STEPS = {"chars_per_piece": (1, 0.02, 0.2), "byte_share": (-1, 0.01, 0.1), "piece_variety": (1, 0.08, 0.5)}
#: Steps short of the usual, over all measures, above which a text is rejected.
MAX_STEPS = 7.0
#: The least step is that of texts of so many words; shorter ones have a larger one, as chance spreads them more.
STEP_WORDS = 600
#: Where the vocabulary covers a language (less than this share of raw bytes), its prose is at least as varied as
#: sixteen pieces used equally often, whatever most of its texts are like.
COVERED, LEAST_VARIETY = 0.05, 4.0
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@lru_cache(2)
def piece_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """One per Python worker."""
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _total(words: Words, values: pa.Array) -> np.ndarray:
    """Sum over each text's words of what ``values`` gives for the distinct words."""
    return sum_runs(values.to_numpy(zero_copy_only=False)[words.codes].astype(np.int64), words.bounds)


def _repeats(rows: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which entries occur more than once in their text."""
    mixed = rows.astype(np.uint64)
    for key in keys:
        mixed = mix(mixed * np.uint64(0x9E3779B97F4A7C15) + key.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(mixed)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(rows), bool)
    return twice[np.minimum(np.searchsorted(twice, mixed), len(twice) - 1)] == mixed


def repeated_words(words: Words) -> np.ndarray:
    """Words of each text inside three-word windows that occur twice or more in it."""
    rows, codes = words.rows(), words.codes
    inside = rows[2:] == rows[:-2] if len(rows) > 2 else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    hit = at[_repeats(rows[at], codes[at], codes[at + 1], codes[at + 2])]
    covered = np.zeros(len(rows), np.int64)
    for step in range(3):
        covered[hit + step] = 1
    return sum_runs(covered, words.bounds)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    lists = pc.split_pattern(texts, "\n")
    bounds = bounds_of(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    full = pc.match_substring_regex(flat.dictionary, r"[^ \t-\r]").to_numpy(zero_copy_only=False)[codes]
    keys = (np.repeat(np.arange(len(texts)), np.diff(bounds)) * (len(full) + 1) + codes)[full]
    first = np.unique(keys)
    return (np.bincount(keys // (len(codes) + 1), minlength=len(texts))
            - np.bincount(first // (len(codes) + 1), minlength=len(texts)))


def piece_measures(words: Words, model: sentencepiece.SentencePieceProcessor) -> dict[str, np.ndarray]:
    """Characters per piece, the share of pieces that are raw bytes, the entropy of the pieces as a share of
    what as many pieces could have, and their variety: the bits of the chance that two of them are the same,
    which doesn't depend on the text's length."""
    found = model.encode(words.distinct.to_pylist(), num_threads=1)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    pool = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
    is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
    n = sum_runs(sizes[words.codes], words.bounds)
    raw = sum_runs(sum_runs(is_byte[pool].astype(np.int64), bounds_of(sizes))[words.codes], words.bounds)
    chars = _total(words, pc.utf8_length(words.distinct))
    pieces = take_runs(pool, bounds_of(sizes)[:-1][words.codes], sizes[words.codes])
    keys = np.sort(np.repeat(np.arange(len(n)), n) * model.vocab_size() + pieces)
    edges = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(np.append(edges, len(keys)))
    doc = keys[edges] // model.vocab_size()
    spread = np.bincount(doc, counts * np.log2(counts), minlength=len(n))
    some = np.maximum(n, 1)
    entropy = (np.log2(some) - spread / some) / np.log2(np.minimum(np.maximum(n, 2), model.vocab_size()))
    same = np.bincount(doc, counts * (counts - 1.0), minlength=len(n)) / np.maximum(n * (n - 1.0), 1)
    variety = -np.log2(np.maximum(same, 1 / model.vocab_size()))
    return dict(zip(MEASURES, (chars / some, raw / some, entropy, variety), strict=True))


def measure_documents(docs: DataFrame, vocabulary: str, name: str, with_text: bool) -> DataFrame:
    """``docs``, with or without their texts, and a column ``name`` that holds the counts and measures of every whole text."""
    measures = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField(m, T.DoubleType()) for m in MEASURES])
    kept = [c for c in docs.columns if c != "text" or with_text]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(vocabulary)
        for batch, texts in text_slices(batches):
            words = ascii_words(texts)
            counts = [np.diff(words.bounds), _total(words, pc.utf8_length(words.distinct)),
                      _total(words, pc.count_substring_regex(words.distinct, SYMBOLS)),
                      repeated_lines(texts), repeated_words(words)]
            found = pa.StructArray.from_arrays([*map(pa.array, counts), *map(pa.array, piece_measures(words, model).values())],
                                               [*COUNTS, *MEASURES])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, name])

    return docs.mapInArrow(measure, T.StructType([docs.schema[c] for c in kept]).add(name, measures))


def judge(docs: DataFrame, vocabulary: str, name: str, with_text: bool) -> DataFrame:
    """Stored ``docs`` with their measures in ``name`` and the verdict: base_failed, steps and kept in ``name``_verdict.

    Rejected outright (base_failed): fewer than MIN_WORDS words, or more than MAX_REPEAT_PERCENT of them in
    repeated three-word windows. All others are held against the other texts of their language, each distinct
    one counted once. The distance between the upper quartile and the upper tenth, within the limits of STEPS,
    is one step, and the usual lies one step under the quartile. ``steps`` sums how far a text has shorter
    pieces, more raw bytes and less varied pieces than that.
    """
    measured = materialize(measure_documents(docs, vocabulary, name, with_text), "fertility")
    n_words, repeated = F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
    group = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    # Copies agree in all counts and measures.
    texts = measured.where(~failed).select(group.alias("group"), f"{name}.*").distinct()
    upper = texts.groupBy("group").agg(
        F.struct(*(F.percentile_approx(sign * F.col(m), [0.75, 0.9], 1000).alias(m) for m, (sign, *_) in STEPS.items())).alias("upper"))

    def usual(measure: str) -> tuple[Column, Column]:
        """The usual value, higher being better, and the step."""
        quartile, tenth = (F.col(f"{name}_upper.{measure}")[i] for i in range(2))
        _, least, most = STEPS[measure]
        # In a normal distribution the median is 1.1 times as far below the quartile as the tenth is above it.
        step = F.least(F.greatest(1.1 * (tenth - quartile), F.lit(least)), F.lit(most))
        return quartile - step, step

    def steps(measure: str) -> Column:
        (sign, least, _), (middle, step) = STEPS[measure], usual(measure)
        if measure == "piece_variety":
            covered = -usual("byte_share")[0] < COVERED
            middle = F.when(covered, F.greatest(middle, F.lit(LEAST_VARIETY))).otherwise(middle)
        by_chance = least * F.sqrt(STEP_WORDS / F.greatest(n_words, F.lit(1)))
        return F.greatest((middle - sign * F.col(f"{name}.{measure}")) / F.greatest(step, by_chance), F.lit(0.0))

    total = sum((steps(m) for m in STEPS), F.lit(0.0))
    verdict = F.struct(failed.alias("base_failed"), total.alias("steps"), (~failed & (total <= MAX_STEPS)).alias("kept"))
    # One row for each language: some thousands at most, whatever the number of documents.
    upper = upper.select(F.col("group").alias(f"{name}_group"), F.col("upper").alias(f"{name}_upper"))
    return measured.join(F.broadcast(upper), group == F.col(f"{name}_group"), "left").withColumn(f"{name}_verdict", verdict)


def judge_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, the counts, base_failed, kept, the measures, steps) for each row of ``docs``; see ``judge``.

    A null text has no words and fails. Rows without a language form a group of their own. In a group of one
    distinct text, only LEAST_VARIETY can reject it.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "lang", F.col("text").cast("string"))
    return judge(rows, vocabulary, "found", with_text=False).select(
        "doc_id", *(f"found.{c}" for c in COUNTS), "found_verdict.base_failed", "found_verdict.kept",
        *(f"found.{m}" for m in MEASURES), "found_verdict.steps")


def keep_good_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps. They are stored with their measures, so that texts aren't shuffled."""
    name = "measures"
    while any(c.startswith(name) for c in docs.columns):
        name += "_"
    return judge(docs, vocabulary, name, with_text=True).where(f"{name}_verdict.kept").select(docs.columns)
