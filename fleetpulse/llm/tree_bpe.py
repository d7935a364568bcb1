"""Encode and decode texts of any length by joining the encodings of their parts.

A long text is cut into leaves that many tasks encode at once. Neighbours are then joined two by two: a
window around the seam is encoded anew and grows until it ends, on both sides, in the ids that the parts had
there. From those ids outwards nothing can change, so the joined ids are those of the uncut text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from fleetpulse.llm.batches import text_slices
from fleetpulse.llm.bpe import ByteEncoder, byte_encoder

#: Ids at each end of a window that must agree, and the ids on each side that the first window takes in.
AGREE, FIRST_WINDOW = 4, 32
RESULT = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def _starts_character(encoder: ByteEncoder, token: int) -> bool:
    return encoder.pieces[token][0] & 0xC0 != 0x80


def join_ids(encoder: ByteEncoder, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of a text whose two parts have the ids ``left`` and ``right``."""
    reach = FIRST_WINDOW
    while True:
        a, b = max(0, len(left) - reach), min(len(right), reach)
        while a and not _starts_character(encoder, left[a]):
            a -= 1
        while b < len(right) and not _starts_character(encoder, right[b]):
            b += 1
        window = encoder.ids(encoder.decode(np.concatenate((left[a:], right[:b]))))
        agree = AGREE if len(window) >= 2 * AGREE else len(window) + 1
        if (a == 0 or np.array_equal(window[:agree], left[a: a + agree])) and (
                b == len(right) or np.array_equal(window[-agree:], right[max(0, b - agree): b])):
            return np.concatenate((left[:a], window, right[b:]))
        reach *= 2


def join_tree(encoder: ByteEncoder, parts: list[np.ndarray]) -> np.ndarray:
    """Join neighbours, then pairs, then pairs of pairs."""
    while len(parts) > 1:
        parts = [join_ids(encoder, *parts[i: i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


def _row_digests(encoder: ByteEncoder, names: list[str], ids: np.ndarray) -> tuple[int, str, str]:
    numbers = ids.tolist()
    return (len(numbers), hashlib.sha256(",".join(map(names.__getitem__, numbers)).encode()).hexdigest(),
            hashlib.sha256(encoder.decode(ids).encode()).hexdigest())


def _names(encoder: ByteEncoder) -> list[str]:
    return list(map(str, range(len(encoder.pieces))))


def _table(doc_ids: pa.Array, rows: list[tuple[int, str, str]]) -> dict:
    return dict(zip(("doc_id", "n_tokens", "ids_sha256", "decoded_sha256"),
                    [doc_ids, *map(pa.array, (zip(*rows, strict=True) if rows else ([], [], [])))], strict=True))


def encoding_digests(docs: DataFrame, tokenizer: str, leaf: int = 1 << 15) -> DataFrame:
    """Encode every whole text and decode its ids: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    Texts of more than ``leaf`` characters are cut into leaves of that many, which are spread over the tasks.
    One row for each row of ``docs``; a null text is an empty one, without ids.
    """

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        names = _names(encoder)
        for batch, texts in text_slices(batches):
            ids, bounds = encoder.encode(texts)
            rows = [_row_digests(encoder, names, ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_pydict(_table(batch.column("doc_id"), rows), schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text")), strict=True):
                for k in range(0, len(text), leaf):
                    yield pa.RecordBatch.from_pylist(
                        [{"doc_id": doc_id, "row": row, "leaf": k // leaf, "text": text[k: k + leaf]}], leaves)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        for batch, texts in text_slices(batches):
            found = [encoder.ids(t).astype(np.int32) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("doc_id", "row", "leaf")), pa.array(found, pa.list_(pa.int32()))],
                ["doc_id", "row", "leaf", "ids"])

    def join(table: pa.Table) -> pa.Table:
        encoder, table = byte_encoder(tokenizer), table.sort_by("leaf")
        parts = [x.values.to_numpy().view(np.uint32) for x in table["ids"]]
        rows = [_row_digests(encoder, _names(encoder), join_tree(encoder, parts))]
        return pa.Table.from_pydict(_table(pc.cast(table["doc_id"].slice(0, 1), pa.int64()), rows), schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string())])
    leaves = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("leaf", pa.int32()), ("text", pa.string())])
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    small = texts.where(F.length("text") <= leaf).mapInArrow(short, RESULT)
    # Rows with equal or null ids are told apart by a number of their own, given before the first shuffle.
    long = texts.where(F.length("text") > leaf).withColumn("row", F.monotonically_increasing_id())
    spread = long.mapInArrow(cut, "doc_id bigint, row bigint, leaf int, text string").repartition("row", "leaf")
    encoded = spread.mapInArrow(encode, "doc_id bigint, row bigint, leaf int, ids array<int>")
    return small.union(encoded.groupBy("row").applyInArrow(join, RESULT))
