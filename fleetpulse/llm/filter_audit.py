"""How the filters of a corpus interact: what each one removes, alone and after the others, in every order.

Every document gets a mask with one bit for each filter that it fails. Masks are counted, and the counts of any order
of the filters are sums over them, so the orders cost nothing in passes over the texts.

Exact copies are found in two steps. A counting Bloom filter over all texts, summed over the tasks, shows which texts
are certain to occur once; only the others are grouped to find the smallest id that has the same text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fleetpulse.storage import materialize

FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 50, 65, 5
#: Cells of the Bloom filter: a text has HASHES of them, all in one segment, and there are CELLS_PER_TEXT for each
#: text. At MAX_SEGMENTS, 32 MB of bits reach every task; with still more texts, more of them are grouped in vain.
HASHES, CELLS_PER_TEXT, SEGMENT_CELLS, MAX_SEGMENTS = 4, 8, 65_536, 4_096


def failed_rules(text: Column, words: Column) -> Column:
    """A mask of the filters A to D that a text fails: few words, few distinct words, many capitals, markup signs."""
    few = F.size(words) < MIN_WORDS
    repetitive = 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words)
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text)
    markup = text.rlike("[#$%&*|]")
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate((few, repetitive, capitals, markup))),
               F.lit(0))


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's share of the filter, one row for each segment. A cell counts up to two."""
    cells = [batch.column("cells").flatten().to_numpy() for batch in batches]
    met, times = np.unique(np.concatenate(cells), return_counts=True) if cells else (np.zeros(0, np.int64),) * 2
    met = np.repeat(met, np.minimum(times, 2))
    segments, starts = np.unique(met // SEGMENT_CELLS, return_index=True)
    slots = (met % SEGMENT_CELLS).astype("<u2")
    yield pa.RecordBatch.from_arrays(
        [pa.array(segments), pa.array([part.tobytes() for part in np.split(slots, starts[1:])][: len(segments)], pa.binary())],
        ["segment", "slots"])


def _cells_met_twice(key: tuple, shares: pa.Table) -> pa.Table:
    """The segment's cells that two texts or more have, as bits of 1,024 numbers."""
    counts = np.bincount(np.frombuffer(b"".join(shares.column("slots").to_pylist()), "<u2"), minlength=SEGMENT_CELLS)
    bits = np.packbits(counts > 1, bitorder="little").view("<i8")
    return pa.table({"segment": pa.array([key[0].as_py()], pa.int64()), "twice": pa.array([bits], pa.list_(pa.int64()))})


def with_possible_copies(texts: DataFrame) -> DataFrame:
    """Add ``possible``: false only where no other row has the same ``digest``."""
    segments = F.lit(max(1, min(MAX_SEGMENTS, -(-texts.count() * CELLS_PER_TEXT // SEGMENT_CELLS))))
    segment = F.pmod(F.xxhash64("digest"), segments)
    slots = [F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(SEGMENT_CELLS)) for i in range(HASHES)]
    cells = texts.select(F.array_distinct(F.array(*(segment * SEGMENT_CELLS + slot for slot in slots))).alias("cells"))
    shares = cells.mapInArrow(_count_cells, "segment bigint, slots binary")
    twice = shares.groupBy("segment").applyInArrow(_cells_met_twice, "segment bigint, twice array<bigint>")
    possible = F.lit(True)
    for slot in slots:
        word = F.get("twice", (slot / 64).cast("int"))
        possible = possible & (F.getbit(word, (slot % 64).cast("int")) == 1)
    return (texts.withColumn("segment", segment).join(F.broadcast(materialize(twice, "bloom-filter")), "segment")
            .withColumn("possible", possible).drop("segment", "twice"))


def document_masks(docs: DataFrame, part: str) -> DataFrame:
    """(doc_id, part, mask): which filters each document fails.

    Filter E fails documents with exactly the text of a smaller doc_id (SHA-256 of the whole text). Null texts are
    empty, a null part is the empty string, and a document without a doc_id is never a copy.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    texts = materialize(split.select("doc_id", "part", failed_rules(F.col("text"), F.col("words")).alias("mask"),
                                     F.unhex(F.sha2("text", 256)).alias("digest")), "failed-rules")
    known = with_possible_copies(texts)
    possible = known.where("possible and doc_id is not null")
    first = possible.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copies = possible.join(first, ["doc_id", "digest"], "left").withColumn(
        "mask", F.col("mask") + F.when(F.col("first"), 0).otherwise(1 << FILTERS.index("E")))
    columns = ["doc_id", "part", "mask"]
    return known.where("not possible or doc_id is null").select(*columns).union(copies.select(*columns))


def _steps() -> Column:
    """Every step of every order: the filter's bit, and the bits of those before it."""
    steps = [{"filter_order": "".join(order), "step": at + 1, "bit": 1 << FILTERS.index(letter),
              "before": sum(1 << FILTERS.index(x) for x in order[:at])}
             for order in permutations(FILTERS) for at, letter in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, bit int, before int>>")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter removes at each step of each order, within every part of the corpus.

    ``docs`` has doc_id, text and the column named by ``part``; ``labels`` has doc_id, quality and toxic. Returns for
    each part, filter_order (its letters are applied from left to right) and step: ``kept`` after it, ``removed`` by
    it, ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed by it, labelled quality 1 or toxic 1) and ``shapley``: what its filter
    removes, summed over all orders. A document that several rows label is good or toxic if one of them says so.
    Repeated documents count as often as they occur. No documents, no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    counts = (document_masks(docs, part).join(marks, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count("*").alias("all"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "all", "good", "toxic")).alias("masks"))
    steps = parts.select("part", "masks", F.explode(_steps()).alias("s"))
    bit, before = F.col("s.bit"), F.col("s.before")

    def total(which, count=lambda m: m["all"]) -> Column:
        return F.aggregate("masks", F.lit(0).cast("bigint"),
                           lambda so_far, m: so_far + F.when(which(m["mask"]), count(m)).otherwise(0).cast("bigint"))

    def fails(mask: Column) -> Column:
        return mask.bitwiseAND(bit) != 0

    def gone(mask: Column) -> Column:
        return mask.bitwiseAND(before) != 0

    def removed(mask: Column) -> Column:
        return fails(mask) & ~gone(mask)

    # A document that fails n filters is removed by each of them in one n-th of all orders.
    orders = 120
    return steps.select(
        "part", "s.filter_order", "s.step", total(lambda m: ~fails(m) & ~gone(m)).alias("kept"),
        total(removed).alias("removed"), total(lambda m: fails(m) & gone(m)).alias("redundant"),
        total(lambda m: m == bit).alias("unique_fails"), total(removed, lambda m: m["good"]).alias("good_lost"),
        total(removed, lambda m: m["toxic"]).alias("toxic_lost"),
        total(fails, lambda m: m["all"] * orders / F.bit_count(m["mask"])).alias("shapley"))
