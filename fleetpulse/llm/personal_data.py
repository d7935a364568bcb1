"""Find personal data: by form, and by the words that usually stand before it.

E-mail addresses, IP addresses, card and phone numbers of known form are the seeds. The two words before each
one make a lexical pattern. Patterns and the strings that follow them are a graph on which confidence spreads
in rounds: a pattern is as good for a kind as the strings that follow it, and an unknown string as good as its
best pattern. What follows patterns of high confidence is reported although its form is new.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from fleetpulse.llm.batches import text_slices
from fleetpulse.storage import materialize

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9]{3,}")
REST = re.compile(r"[^\s,;:!?\"')\]]*")

#: A pattern counts from so many different strings of its kind on, and from this share of all that follow it.
SUPPORT, CONFIDENCE, ROUNDS = 5, 0.9, 3
#: Strings longer than this aren't identifiers; nor are words for a pattern further away.
REACH = 64
MENTION = "struct<kind:string,start:int,end:int,pattern:string,value:string>"


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Searched from each @, so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.fullmatch(text, start - 1, start):
            start -= 1
        if start < at and (found := DOMAIN.match(text, at)):
            yield start, found.end()
            free = found.end()
        at = text.find("@", max(at + 1, free))


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data of known form, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if NUMBER.search(text) or "." in text:
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def _pattern(text: str, start: int) -> str | None:
    words = text[max(0, start - REACH): start].lower().split()[-2:]
    return " ".join(words) if len(words) == 2 else None


def _others(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Strings with a number in them that have no known form."""
    taken = iter([*known, (len(text) + 1, 0, len(text) + 1)])
    ahead, free = next(taken), 0
    for m in NUMBER.finditer(text):
        if m.start() < free:
            continue
        start = m.start()
        while start > max(free, m.start() - REACH) and REST.fullmatch(text, start - 1, start) and not text[start - 1].isspace():
            start -= 1
        end = free = REST.match(text, m.end()).end()
        while text[end - 1] == ".":
            end -= 1
        while ahead[2] <= start:
            ahead = next(taken)
        if end <= ahead[0] and 5 <= end - start <= REACH:
            yield start, end


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("value", pa.string())])
    for batch, texts in text_slices(batches):
        found = []
        for text in texts.to_pylist():
            known = known_forms(text)
            spans = [(KINDS[k], a, b) for a, k, b in known] + [(None, a, b) for a, b in _others(text, known)]
            found.append([dict(kind=k, start=a, end=b, pattern=_pattern(text, a), value=text[a:b]) for k, a, b in spans])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(range(row, row + len(texts)), pa.int64()), pa.array(found, pa.list_(kinds))],
            ["doc_id", "row", "mentions"])
        row += len(texts)


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Score the graph of ``mentions`` (kind, pattern, value): the (pattern, kind) pairs to be trusted."""
    links = materialize(mentions.where("pattern is not null").select("pattern", F.xxhash64("value").alias("value"), "kind").distinct(), "patterns")
    totals = links.groupBy("pattern").agg(F.countDistinct("value").alias("n"))
    seeds = links.where("kind is not null").select("pattern", "value", "kind", F.lit(1.0).alias("score"))
    scored = seeds
    for step in range(ROUNDS):
        patterns = scored.groupBy("pattern", "kind").agg(F.sum("score").alias("mass")).join(totals, "pattern").where(
            (F.col("mass") >= SUPPORT) & (F.col("mass") >= CONFIDENCE * F.col("n"))).select(
            "pattern", "kind", (F.col("mass") / F.col("n")).alias("score"))
        patterns = materialize(patterns, "patterns")
        if step < ROUNDS - 1:
            # Unknown strings take the score of their best pattern to all other patterns that they follow.
            unknown = links.where("kind is null").select("pattern", "value")
            learnt = unknown.join(patterns, "pattern").groupBy("value", "kind").agg(F.max("score").alias("score"))
            scored = seeds.union(unknown.join(learnt, "value").select("pattern", "value", "kind", "score"))
    return patterns.groupBy("pattern").agg(F.max(F.struct("score", "kind"))["kind"].alias("kind"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, known, learnt) for each row of ``docs``: spans as arrays of (start, rank, end, kind), in order.

    Places count characters from 0, the end excluded; rank is the kind's place in KINDS. ``known`` has what is
    of known form, ``learnt`` what only its context gives away. A null text has none.
    """
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    stored = materialize(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _mentions, f"doc_id bigint, row bigint, mentions array<{MENTION}>"), "mentions")
    mentions = stored.select("row", F.inline("mentions"))
    span = F.struct("start", rank.alias("rank"), "end", "kind")
    learnt = mentions.where("kind is null").drop("kind").join(trusted_patterns(mentions), "pattern").groupBy("row").agg(
        F.array_sort(F.collect_list(span)).alias("learnt"))
    known = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: F.struct(
        m["start"].alias("start"), (F.array_position(F.array(*map(F.lit, KINDS)), m["kind"]).cast("int") - 1).alias("rank"),
        m["end"].alias("end"), m["kind"].alias("kind")))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return stored.join(learnt, "row", "left").select(
        "doc_id", known.alias("known"), F.coalesce("learnt", none).alias("learnt"))
