"""Find secrets in texts with built-in column functions alone.

Known forms (assigned values, access keys, long hexadecimal strings) are found by pattern. Any other long
string counts as a secret if one of its windows is as varied as random characters of its class. The entropy
follows the window by the counts of the character that enters and of the one that leaves. Long words are as
varied as random letters, so strings of one case or of letters alone must also have pairs of neighbours that
words hardly have. Known harmless strings are let through.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Kind: pattern, the group whose length counts, and its least length.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character classes, the first that fits counts: the whole string's pattern, the bits per character of a window from
#: which on it is a secret, and whether it must be unlike words. One in a hundred random windows of the class has fewer
#: bits; the last class, whose alphabet isn't known, has a stricter limit.
CLASSES = {
    "hexadecimal": (r"^([0-9a-f]+|[0-9A-F]+)$", 2.9, False),
    "letters of one case": (r"^([a-z]+|[A-Z]+)$", 3.2, True),
    "letters": (r"^[A-Za-z]+$", 3.58, True),
    "base32": (r"^([a-z2-7]+|[A-Z2-7]+)=*$", 3.34, True),
    "letters of one case and digits": (r"^([a-z0-9]+|[A-Z0-9]+)$", 3.4, True),
    "base64": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.64, False),
    "other": (r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]", 3.8, False),
}
#: Pairs of letters that at most 6 of 14,000 words in public vocabularies have.
RARE_PAIRS = ("a[oq]|b[cdfghkmnpqvwxz]|c[bdfgjmnpvwxz]|d[bfkpqxz]|f[bcdghjkmnpqsvwxz]|g[bcdjkpqvwxz]|h[cfghjkpqvwxz]|i[iwy]"
              "|j[bcdfghijklmnpqrstvwxyz]|k[bcdfgjmpqvwxz]|l[jqrwxz]|m[dfghjklqrtvwxz]|n[wxz]|o[qz]|p[bcfgjkmnqvwxz]|q[a-tv-z]"
              "|r[jqx]|s[jvxz]|t[jkqvx]|u[hjkquwyz]|v[bcdfghjklmnpqrstuvwxyz]|w[bcdfgjkmpqtuvwxz]|x[bdfgjklmnoqrsuvwxyz]"
              "|y[fghjkquvxyz]|z[bcdfghjklmnpqrstuvwxyz]")
#: Places unlike words: a rare pair (not where a capital begins a new word), a letter beside a digit, or a lone small
#: letter between capitals. Of random strings of WINDOW characters, about one in a hundred has fewer than LEAST_ODD.
ODD = rf"(?=(?![a-z][A-Z])(?i:{RARE_PAIRS})|[A-Za-z][0-9]|[0-9][A-Za-z]|[A-Z][a-z][A-Z])"
LEAST_ODD = 3
#: Harmless: placeholders, runs of the alphabet, UUIDs and content hashes that say so.
ALLOWED = (r"(?i)example|dummy|placeholder|0123456789|abcdefghij"
           r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$|^sha(1|256|384|512)-")
MASK = "<secret>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost matches in order: array of (start, end, text, size). What lies between them gives their places."""
    found = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("sized"))
    none = F.array().cast("array<struct<start:int,end:int,text:string,size:int>>")

    def place(x: Column) -> Column:
        def add(seen: Column, i: Column) -> Column:
            start = seen["at"] + F.length(x["between"][i])
            end = start + F.length(x["hits"][i])
            one = F.struct(start.alias("start"), end.alias("end"), x["hits"][i].alias("text"), F.length(x["sized"][i]).alias("size"))
            return F.struct(end.alias("at"), F.concat(seen["all"], F.array(one)).alias("all"))

        return F.aggregate(F.sequence(F.lit(0), F.size(x["hits"]) - 1), F.struct(F.lit(0).alias("at"), none.alias("all")),
                           add, lambda seen: seen["all"])

    return F.when(text.rlike(pattern), _with(found, place)).otherwise(none)


def window_entropy(text: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``width`` characters in a row."""
    weigh = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(width + 2)))  # n log n of a count n

    def slide(letters: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            window = F.slice(letters, F.greatest(i - width, F.lit(0)) + 1, F.least(i, F.lit(width)))
            count = lambda letter: F.size(F.filter(window, lambda other: other == letter))
            enters, leaves = letters[i], letters[F.greatest(i - width, F.lit(0))]
            before = count(enters)
            total = state["total"] + weigh[before + 1] - weigh[before]
            gone = count(leaves) + (enters == leaves).cast("int")
            total = F.when(i < width, total).otherwise(total - weigh[gone] + weigh[F.greatest(gone - 1, F.lit(0))])
            bits = F.when(i >= width - 1, F.lit(math.log2(width)) - total / width).otherwise(F.lit(0.0))
            return F.struct(total.alias("total"), F.greatest(state["most"], bits).alias("most"))

        return F.aggregate(F.sequence(F.lit(0), F.size(letters) - 1),
                           F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("most")), step, lambda s: s["most"])

    return _with(F.split(text, "(?!^)(?!$)"), slide)


def _varied(text: Column) -> Column:
    """Whether a candidate is as varied as random characters of its class, and isn't known to be harmless."""
    bits = F
    for pattern, least, unlike_words in CLASSES.values():
        limit = F.lit(least)
        bits = bits.when(text.rlike(pattern), F.when(F.regexp_count(text, F.lit(ODD)) >= LEAST_ODD, limit) if unlike_words else limit)
    return F.when(bits.isNull() | text.rlike(ALLOWED), F.lit(False)).otherwise(window_entropy(text) >= bits)


def find_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """``docs`` with a column ``name``: array of (start, rank, end, kind), in order.

    Places count characters from 0, the end excluded. Kinds are those of KINDS, then ``entropy`` for other
    strings, given only where no known form overlaps. A null text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = {kind: rank for rank, kind in enumerate([*KINDS, "entropy"])}

    def known_form(kind: str, pattern: str, group: int, least: int) -> Column:
        return spans(F.filter(_matches(text, pattern, group), lambda m: m["size"] >= least), kind)

    def spans(matches: Column, kind: str) -> Column:
        return F.transform(matches, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order[kind]).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    known = F.concat(*(known_form(kind, *form) for kind, form in KINDS.items()))
    others = spans(F.filter(_matches(text, CANDIDATE), lambda m: _varied(m["text"])), "entropy")
    free = lambda found: F.filter(found["others"], lambda o: ~F.exists(
        found["known"], lambda k: (k["start"] < o["end"]) & (o["start"] < k["end"])))
    return docs.withColumn(name, _with(F.struct(known.alias("known"), others.alias("others")),
                                            lambda found: F.array_sort(F.concat(found["known"], free(found)))))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with MASK in place of every secret in ``text``; texts without one, null ones among them, stay."""
    text, name = F.col("text"), "secrets"
    while name in docs.columns:
        name += "_"

    def cut(state: Column, s: Column) -> Column:
        here = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], here).otherwise(state["out"]).alias("out"))

    masked = F.aggregate(name, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                         lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    found = find_secrets(docs, name)
    return found.withColumn("text", F.when(F.size(name) > 0, masked).otherwise(text)).select(docs.columns)


def of_kind(spans: Column, kind: str) -> Column:
    """Those of the spans that are of one kind."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
