"""Pack documents into training sequences of fixed length with little waste.

The best fit is planned over the histogram of piece lengths, which has no more rows than a sequence has
places. Pieces then take their planned places by their rank among the pieces of their length, so that no
task sees more than its own rows and the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from fleetpulse.llm.batches import text_slices
from fleetpulse.llm.bpe import byte_encoder
from fleetpulse.llm.token_files import checksums, with_end
from fleetpulse.operators.encode import broadcast_if_small
from fleetpulse.storage import materialize

#: Rows of the table of first ranks, one for each task and length, that still fit in every executor.
MAX_BASES = 2_000_000


def plan_best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length in sequences of ``size``.

    Longest first, each piece goes where it leaves the least room, else to a new sequence. Sequences with
    equal room are handled together. Returns blocks (length, first_rank, end_rank, each, first_sequence,
    offset): the piece of rank r has place (r - first_rank) % each in sequence
    first_sequence + (r - first_rank) // each, the first place being at ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, sequences)
    rooms: list[int] = []
    plan, opened = [], 0

    def keep(left: int, first: int, number: int) -> None:
        if left and number:
            if left not in room:
                insort(rooms, left)
            room.setdefault(left, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                first, number = room[left].pop()
                if not room[left]:
                    del room[left], rooms[at]
            else:
                left, first, number = size, opened, -(-(end - rank) // (size // length))
                opened += number
            each = left // length
            used = min(number, -(-(end - rank) // each))
            taken = min(end - rank, used * each)
            plan.append((length, rank, rank + taken, each, first, size - left))
            rank += taken
            last = taken - (used - 1) * each  # the last sequence may get fewer
            keep(left - each * length, first, used - 1)
            keep(left - last * length, first + used - 1, 1)
            keep(left, first + used, number - used)
    return plan


def cut_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, with_ids: bool) -> DataFrame:
    """Tokenise and cut. part and nth: the task that made the piece, and how many of its length came before."""
    schema = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
              + ", ids array<int>" * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch, texts in text_slices(batches):
            ids, bounds = with_end(*encoder.encode(texts), end_id)
            total = np.diff(bounds)
            pieces = -(-total // size)
            doc = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = (total - 1) % size + 1  # the first piece is the shorter one
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * size)
            length = np.where(piece == 0, first[doc], size)
            order = np.argsort(length, kind="stable")
            runs = np.bincount(length, minlength=size + 1)
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(seen, runs)
            seen += runs
            edges = np.append(bounds[doc] + start, bounds[-1])
            columns = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                       pa.array(length), pa.array(checksums(ids, edges)),
                       pa.array(np.full(len(doc), part, np.int32)), pa.array(nth)]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view(np.int32))))
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"] + ["ids"] * with_ids)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """One row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset (and ids).

    Every row's text gets the end id; a null text is an empty one. Texts with more than ``size`` ids are cut
    from their end, so that only the first piece may be shorter. Rows with equal or null doc_id are packed
    like any others. No rows give no pieces.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_pieces(docs, tokenizer, size, end_id, with_ids), "pieces")
    by_part = pieces.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_best_fit(counts, size),
        "length bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint, at bigint")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    rank = F.col("base") + F.col("nth")
    place = rank - F.col("first_rank")
    # The plan has at most a few blocks for each length: its size depends on ``size`` alone.
    # Broadcast, since a shuffle would move all ids, and most of them to the few tasks that get the full pieces.
    placed = pieces.join(broadcast_if_small(bases, MAX_BASES), ["length", "part"]).join(
        F.broadcast(plan), (pieces["length"] == plan["length"]) & (rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
    return placed.select(
        "doc_id", "piece", "start", pieces["length"], "ids_crc32",
        (F.col("first_sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
        (F.col("at") + place % F.col("each") * pieces["length"]).alias("offset"), *["ids"] * with_ids)
