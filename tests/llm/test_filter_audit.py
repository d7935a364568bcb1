from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from fleetpulse.llm import filter_audit
from fleetpulse.llm.filter_audit import audit_filters, document_masks


def fails(text: str, copy: bool) -> str:
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    return "".join(letter for letter, failed in zip("ABCDE", (
        len(words) < 50, 100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search("[#$%&*|]", text)), copy)) if failed)


def documents() -> list[tuple]:
    """Made-up texts that fail every combination of filters but E, then copies of some."""
    rows = []
    for i in range(160):
        words = [f"w{i}x{j % (80 if i & 2 else 20)}" for j in range(90 if i & 1 else 40)]
        text = " \n".join(words) + ("ABCDEFGHIJ" * 12 if i & 4 else "") + (" a|b" if i & 8 else "")
        rows.append((1000 - i, text, f"s{i % 3}" if i % 7 else None))
    return rows + [(2000 + i, rows[i % 20][1], "s1") for i in range(90)] + [(3000, None, "s0"), (3001, "", None), (3002, "\x85 é", "s2")]


def test_matches_filters_applied_one_by_one(spark):
    rows = documents()
    labels = [(row[0], i % 2, int(i % 5 == 0)) for i, row in enumerate(rows[::2])] + [(None, 1, 1), (1000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4).withColumn("mask", F.lit("x"))
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit_filters(
        docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()}
    least: dict[str, int] = {}
    for doc_id, text, _ in rows:
        least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    failed = {d: fails(text or "", least[text or ""] < d) for d, text, _ in rows}
    want, shapley = {}, {}
    for part in ("", "s0", "s1", "s2"):
        ids = [d for d, _, source in rows if (source or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                out = {d for d in left if letter in failed[d]}
                fail = {d for d in ids if letter in failed[d]}
                want[part, "".join(order), step] = [len(left - out), len(out), len(fail - left), sum(failed[d] == letter for d in ids),
                                                    len(out & good), len(out & toxic)]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(out)
                left -= out
    assert len(got) == 4 * 600
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_a_crowded_bloom_filter_loses_no_copy(spark, monkeypatch):
    """With one segment for all texts most are possible copies, and the result is the same."""
    docs = spark.range(40_000).selectExpr("id doc_id", "concat('text ', id % 39000) text", "'a' source").repartition(5)
    monkeypatch.setattr(filter_audit, "MAX_SEGMENTS", 1)
    copies = document_masks(docs, "source").where("mask >= 16")
    assert sorted(r["doc_id"] for r in copies.collect()) == list(range(39_000, 40_000))


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    rows = audit_filters(odd_docs, labels, part="lang").where("filter_order = 'EABCD'").collect()
    assert {r["part"] for r in rows} == {"", "en", "fr"}
    assert sum(r["removed"] for r in rows if r["step"] == 1) == 1  # the empty text of doc 101; doc 100 has none
    assert audit_filters(no_docs, labels, part="lang").isEmpty()
