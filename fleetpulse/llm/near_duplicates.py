"""Near-duplicate documents by their word shingles.

Documents with equal shingle sets are one class. A class has a SuperMinHash signature: every shingle ranks the
places of the signature by its own random order and bids in that order, so that the places depend on each
other and vary less than independent ones, and bidding stops once no place can change. Bands of the signature
bring similar classes together; what is reported has been confirmed on the full sets.

A large group of near copies isn't compared pair by pair. In each band its members are held against the member
that shares most with all others, the hub. Most are then in one component. Only members outside the band's largest one are
compared with the rest, and only if their distances from the hub and a finer signature allow them to be similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from fleetpulse.llm.batches import ascii_words, bounds_of, mix, shingle_hashes, text_slices
from fleetpulse.llm.components import components
from fleetpulse.storage import materialize

SHINGLE = 5
#: Two sets are near duplicates from this share of their union on, in percent.
SIMILAR = 75
#: Bands and places in each. A pair at the threshold shares no band once in 200,000 cases.
BANDS, ROWS = 32, 4
PLACES = BANDS * ROWS
#: Places of the finer signature by which similar sets are told from nearly similar ones; one bit is kept of
#: each. So many standard errors below the threshold, a pair isn't compared any more.
FINE_PLACES, ERRORS = 1024, 4.5


def document_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the distinct shingles of text i are hashes[bounds[i]:bounds[i + 1]], in order."""
    hashes, rows = shingle_hashes(ascii_words(pc.ascii_lower(texts)), SHINGLE)
    edges = np.searchsorted(rows, np.arange(len(texts) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return np.concatenate(sets) if sets else hashes, bounds_of(np.fromiter(map(len, sets), np.int64, len(sets)))


def superminhash(hashes: np.ndarray, bounds: np.ndarray, places: int = PLACES) -> np.ndarray:
    """[set, place]: signatures; places of two sets agree with the probability of their similarity."""
    sets = len(bounds) - 1
    least = np.full((sets, places), np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    drawn: list[np.ndarray] = []
    for level in range(places):
        bid = mix(hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
        # The next place in the shingle's own order: one Fisher-Yates step, its swaps traced backwards.
        pick = (level + (bid & np.uint64(0xFFFFFFFF)) % np.uint64(places - level)).astype(np.int16)
        place = pick.copy()
        for earlier in range(level - 1, -1, -1):
            place[place == drawn[earlier]] = earlier
        drawn.append(pick)
        np.minimum.at(least.reshape(-1), owner * places + place, (bid >> np.uint64(10)) | np.uint64(level << 54))
        # Later levels bid more: a set is done when all its places are taken at this level or before.
        open_ = (least >> np.uint64(54)).max(1) > level
        stay = open_[owner]
        if not stay.any():
            break
        if stay.mean() < 0.8:
            hashes, owner, drawn = hashes[stay], owner[stay], [d[stay] for d in drawn]
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """[set, band]: one number for what a band holds."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[..., row])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        hashes, bounds = document_shingles(texts)
        sizes = np.diff(bounds)
        sums = [np.append(np.cumsum(mix(hashes ^ np.uint64(salt))), np.uint64(0)) for salt in (11, 13)]
        totals = [np.where(bounds[1:] > 0, s[bounds[1:] - 1], 0) - np.where(bounds[:-1] > 0, s[bounds[:-1] - 1], 0)
                  for s in sums]
        keys = band_keys(superminhash(hashes, bounds))
        edges = bounds_of(np.where(sizes > 0, BANDS, 0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), *(pa.array(t.astype(np.uint64).view(np.int64)) for t in totals),
             pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys[sizes > 0].reshape(-1)))],
            ["doc_id", "n_shingles", "one", "two", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        hashes, bounds = document_shingles(texts)
        bits = np.packbits((superminhash(hashes, bounds, FINE_PLACES) >> np.uint64(7) & np.uint64(1)).astype(bool), axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64))),
             pa.FixedSizeListArray.from_arrays(pa.array(bits.view(np.int64).reshape(-1)), FINE_PLACES // 64).cast(pa.list_(pa.int64()))],
            ["id", "shingles", "bits"])


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared, union = [], []
        for one, two in zip(batch.column("left"), batch.column("right"), strict=True):
            both = np.sort(np.concatenate((one.values.to_numpy(), two.values.to_numpy())))
            shared.append(int((both[1:] == both[:-1]).sum()))
            union.append(len(both) - shared[-1])
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()),
                                          pa.array(union, pa.int64())], ["a", "b", "shared", "total"])


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with how many shingles their full sets share, and how many they have in total."""
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    return materialize(both.select("a", "b", "left", "right").mapInArrow(
        _overlap, "a bigint, b bigint, shared bigint, total bigint"), "compared")


def different_bits(one: str, two: str) -> Column:
    return sum((F.bit_count(F.col(one)[i].bitwiseXOR(F.col(two)[i])) for i in range(1, FINE_PLACES // 64)),
               F.bit_count(F.col(one)[0].bitwiseXOR(F.col(two)[0])))


def most_different(percent: int) -> int:
    """Bits of the fine signature in which two similar sets differ at most: half of the places that differ."""
    expected = (1 - percent / 100) / 2
    return int(FINE_PLACES * expected + ERRORS * (FINE_PLACES * expected * (1 - expected)) ** 0.5) + 1


def group_near_duplicates(docs: DataFrame, percent: int = SIMILAR) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, ``kept`` marks the document that has it. Texts
    without a word, null ones among them, link with nothing. Rows with equal doc_id are one document with
    several texts. Rows without a doc_id are in no component (null) and kept.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sketches = materialize(texts.mapInArrow(
        _sketch, "doc_id bigint, n_shingles bigint, one bigint, two bigint, bands array<bigint>"), "sketches")
    same = ["n_shingles", "one", "two"]
    classes = materialize(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "classes")

    members = classes.select("id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").count().where("count > 1")
    shared = materialize(members.join(sizes, "band"), "bands")
    fame = shared.groupBy("id").agg(F.sum("count").alias("fame"))
    hubs = shared.join(fame, "id").groupBy("band").agg(F.max(F.struct("fame", "id"))["id"].alias("hub"))
    held = materialize(shared.join(hubs, "band").select("band", "id", "hub"), "held")
    wanted = shared.select(F.col("id").alias("doc_id")).distinct()
    sets = materialize(texts.join(wanted, "doc_id").mapInArrow(_sets, "id bigint, shingles array<bigint>, bits array<bigint>"), "sets")
    near = F.expr(f"100 * shared >= {percent} * total")
    to_hub = compare(held.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), sets)
    links = to_hub.where(near).select("a", "b")
    groups = components(links)

    # What is still apart in a band is compared if it can be similar: by the triangle inequality, the distances
    # (1 - similarity) of two similar sets from the hub differ by no more than the two are apart.
    reach = 1 - percent / 100
    distance = F.when(F.col("id") == F.col("hub"), 0.0).otherwise(1 - F.col("shared") / F.col("total"))
    grouped = held.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = grouped.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("band").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts"),
                                      F.sum("n").alias("n")).where("parts > 1 and n > 2").select("band", "main")
    open_ = grouped.join(mixed, "band").join(to_hub.withColumnsRenamed({"a": "id", "b": "hub"}), ["id", "hub"], "left").select(
        "band", "id", "component", "main", distance.alias("distance"))
    bands = open_.groupBy("id").agg(F.collect_set("band").alias("bands"))
    open_ = materialize(open_.join(bands, "id").join(sets.select("id", "bits"), "id").withColumn(
        "ring", F.floor(F.col("distance") / reach)), "open")
    names = ("id", "component", "distance", "bands", "bits")
    outside = open_.where("component != main").withColumnsRenamed({n: f"{n}_a" for n in names})
    one = outside.withColumn("ring", F.explode(F.sequence(F.col("ring") - 1, F.col("ring") + 1)))
    two = open_.withColumnsRenamed({n: f"{n}_b" for n in names})
    late = one.join(two, ["band", "ring"]).where(
        (F.col("component_a") != F.col("component_b")) & (F.abs(F.col("distance_a") - F.col("distance_b")) <= reach + 1e-9)
        & (different_bits("bits_a", "bits_b") <= most_different(percent))
        & (F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("band"))  # each pair in one band only
    ).select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
    tried = to_hub.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    late = late.join(tried, ["a", "b"], "left_anti")
    groups = components(links.union(compare(late, sets).where(near).select("a", "b")))

    found = classes.select(*same, F.col("id").alias("node")).join(groups, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component"))
    return sketches.drop("bands").join(found, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILAR) -> DataFrame:
    """``docs`` with one row for each group of near duplicates, that of the smallest doc_id.

    Texts without a word are in no group and stay. Of rows with equal doc_id one stays; rows without one all do.
    """
    gone = group_near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id is null")).select(docs.columns)
