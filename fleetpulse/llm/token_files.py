"""Token ids of a corpus in ORC files.

ORC run-length encodes the integers, keeps the smallest and largest document id of every stripe and row
group, and, as asked for here, a Bloom filter on document ids. Stripes are read in parallel, and a lookup of
a few documents skips what can't hold them.

Documents lie in ascending order of ``doc_id`` (nulls first, equal ids by their text). A null text is an empty
one; it has the end id alone. No rows give a folder without documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetpulse.llm.batches import bounds_of, text_slices
from fleetpulse.llm.bpe import word_encoder

#: part: the file's place in the order; start: ids before the document within its part.
SCHEMA = "doc_id bigint, part int, start bigint, ids array<int>"


def with_end(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end`` behind each document's."""
    after = bounds + np.arange(len(bounds))
    out = np.full(after[-1], end, ids.dtype)
    inner = np.ones(len(out), bool)
    inner[after[1:] - 1] = False
    out[inner] = ids
    return out, after


def checksums(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """CRC-32 of each run's ids as little-endian 32-bit integers."""
    raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    edges = (bounds * 4).tolist()
    return np.fromiter(map(lambda a, b: zlib.crc32(raw[a:b]), edges[:-1], edges[1:]), np.int64, len(edges) - 1)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, stripe_bytes: int = 64 << 20) -> None:
    """Encode every whole text and write the ids to new ORC files in ``path``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch, texts in text_slices(batches):
            ids, bounds = with_end(*encoder.encode(texts), end_id)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(texts), part, np.int32)),
                 pa.array(before + bounds[:-1]), lists], ["doc_id", "part", "start", "ids"])
            before += int(bounds[-1])

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange(F.col("doc_id").asc_nulls_first())
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text")))
    (ordered.mapInArrow(encode, SCHEMA).write.option("orc.bloom.filter.columns", "doc_id")
     .option("orc.stripe.size", stripe_bytes).option("compression", "none").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path``: doc_id, part, start (within the part) and ids. A filter on doc_id is
    answered from the stripes' metadata where it can be."""
    return spark.read.schema(SCHEMA).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read all files back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    stored = read_token_files(spark, path)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            sizes = np.diff(lists.offsets.to_numpy())
            sums = checksums(lists.flatten().to_numpy(zero_copy_only=False), bounds_of(sizes))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("doc_id", "part", "start")), pa.array(sizes.astype(np.int64)), pa.array(sums)],
                ["doc_id", "part", "start", "n_tokens", "ids_crc32"])

    sums = stored.groupBy("part").agg(F.sum(F.size("ids")).alias("n"))  # one row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    measured = stored.mapInArrow(measure, "doc_id bigint, part int, start bigint, n_tokens bigint, ids_crc32 bigint")
    return measured.join(bases, "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"),
                                               "n_tokens", "ids_crc32")
