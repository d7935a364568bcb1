"""Encoding, token files and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm.bpe import byte_encoder, tokenizer_file, word_encoder
from fleetpulse.llm.packing import pack_documents, plan_best_fit
from fleetpulse.llm.token_files import read_token_files, token_index, write_token_files
from fleetpulse.llm.tree_bpe import encoding_digests, join_tree

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
PARTS = ["a", "the", "tion", " ", "  ", "\n", "\t", "'s", "'", "é", "Σ", "ς", "<|endoftext|>", "<|ENDOFTEXT|>", "1", "22",
         ".", "!!", " ", "́", "\x00", "\x85", "漢", "🙂", "İ", "aaaa"]


def expected(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize(("name", "encoder"), [(BYTES, byte_encoder), (WORDS, word_encoder)])
def test_encoders_give_the_librarys_ids(name, encoder):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(3000)]
    ids, bounds = encoder(tokenizer_file(name)).encode(pa.array(texts))
    wanted = Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)
    assert all(ids[a:b].tolist() == w.ids for a, b, w in zip(bounds[:-1], bounds[1:], wanted, strict=True))


def test_joined_parts_equal_the_whole():
    encoder, rng = byte_encoder(tokenizer_file(BYTES)), random.Random(2)
    library = Tokenizer.from_file(tokenizer_file(BYTES))
    for _ in range(800):
        text, size = "".join(rng.choices(PARTS, k=rng.randint(40, 200))), rng.randint(5, 60)
        parts = [encoder.ids(text[k: k + size]) for k in range(0, len(text), size)]
        assert join_tree(encoder, parts).tolist() == library.encode(text, add_special_tokens=False).ids


def test_round_trip_of_all_rows(odd_docs, odd_rows):
    found = encoding_digests(odd_docs, tokenizer_file(BYTES), leaf=500).collect()
    wanted = []
    for doc_id, text, _ in odd_rows:
        ids = expected(BYTES, text)
        wanted.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                       hashlib.sha256((text or "").encode()).hexdigest()))
    assert Counter(map(tuple, found)) == Counter(wanted)


def test_token_files_hold_all_rows_in_order(spark, odd_docs, odd_rows, scratch):
    write_token_files(odd_docs, f"{scratch}/ids", tokenizer_file(WORDS))
    found = token_index(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in odd_rows), key=lambda i: -1 if i is None else i)
    texts, start = {r[0]: r[1] for r in odd_rows}, 0
    for row in found:
        ids = [*expected(WORDS, texts[row["doc_id"]]), 2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)
    assert [r["ids"] for r in read_token_files(spark, f"{scratch}/ids").where("doc_id = 100").collect()] == [[2]]


def test_no_documents_no_tokens(spark, no_docs, scratch):
    write_token_files(no_docs, f"{scratch}/ids", tokenizer_file(WORDS))
    assert token_index(spark, f"{scratch}/ids").isEmpty()
    assert pack_documents(no_docs, tokenizer_file(BYTES)).isEmpty()
    assert encoding_digests(no_docs, tokenizer_file(BYTES)).isEmpty()


def test_ids_are_not_shuffled_to_their_places(spark, odd_docs):
    """Without size estimates to go by, as for a large table."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pack_documents(odd_docs, tokenizer_file(BYTES), with_ids=True)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_pieces_fill_sequences_without_gaps(odd_docs, odd_rows):
    size, pieces = 64, pack_documents(odd_docs, tokenizer_file(BYTES), size=64, with_ids=True).collect()
    by_sequence: dict[int, list] = {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        assert p["length"] == len(p["ids"]) and p["ids_crc32"] == crc(p["ids"])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    for doc_id in (3, 100, 104):
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        ids = [i for p in own for i in p["ids"]]
        assert ids == [*expected(BYTES, next(t for d, t, _ in odd_rows if d == doc_id)), 2]
        assert all(p["length"] == size for p in own[1:]) and [p["start"] for p in own] == [
            sum(q["length"] for q in own[:i]) for i in range(len(own))]


def test_plan_is_tight():
    counts = {length: 5000 // length + 3 for length in range(1, 257)}
    plan = plan_best_fit(counts, 256)
    total = sum(length * n for length, n in counts.items())
    sequences = max(first + -(-(end - start) // each) for _, start, end, each, first, _ in plan)
    assert sequences <= 1.01 * total / 256 + 1
