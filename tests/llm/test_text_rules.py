"""Languages, quality rules, personal data, secrets and licences on small rows and against plain versions."""

from __future__ import annotations

import random
import re
import string
import textwrap
from collections import Counter
from dataclasses import replace
from functools import lru_cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.batches import ascii_words
from fleetpulse.llm.bpe import tokenizer_file
from fleetpulse.llm.fertility import judge_documents, keep_good_documents, repeated_lines, repeated_words
from fleetpulse.llm.language import LanguageModel, identify_languages, keep_identified, train_language_model, vocabulary_pieces
from fleetpulse.llm.licenses import WINDOWS, WORDINGS, fit_licenses, named_notices, paragraph_features, scan_licenses, train_license_model
from fleetpulse.llm.personal_data import find_personal_data, known_forms, luhn
from fleetpulse.llm.secret_scan import KINDS, find_secrets, mask_secrets
from tests.llm.conftest import prose

PIECES = "piece_bpe_32k.model"


def test_held_out_texts_get_their_language(spark, odd_docs):
    model = train_language_model(odd_docs, tokenizer_file(PIECES))
    fresh = spark.createDataFrame([(i, prose(lang, 30, 1000 + i), lang) for i, lang in enumerate(["en", "fr"] * 30)],
                                  "doc_id bigint, text string, want string")
    found = identify_languages(fresh, model).join(fresh, "doc_id")
    assert found.where("lang_pred != want or score < 0.5").isEmpty()
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(odd_docs, model).where("doc_id >= 100").collect()}
    assert all(odd[i] == ("und", 0.0) for i in (100, 101, 102, 103)) and odd[104][0] != "und"
    marks = spark.createDataFrame([(1, "\u0301 \u093f")], "doc_id bigint, text string")
    assert identify_languages(marks, model).first()["lang_pred"] == "und"
    kept = keep_identified(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.where("lang is null or doc_id between 100 and 103").isEmpty()
    assert kept.count() == odd_docs.count() - 4


@pytest.mark.parametrize("word", ["there", "information", "unterschiedliche", "की"])
def test_word_probability_sums_over_all_segmentations(word):
    """Long pieces and pieces with vowel signs included."""
    pieces = vocabulary_pieces(tokenizer_file(PIECES))
    model = LanguageModel(["x"], tokenizer_file(PIECES), pa.array([1 / (pieces.count + 1)] * (pieces.count + 1)).to_numpy()[:, None], None)
    import sentencepiece
    known = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    p = 1 / (pieces.count + 1)
    whole = {known.id_to_piece(i) for i in range(known.vocab_size())}

    @lru_cache(None)
    def total(rest: str) -> float:
        return 1.0 if not rest else sum(p * total(rest[n:]) for n in range(1, len(rest) + 1)
                                        if n == 1 or (rest[:n] in whole))

    assert abs(2.718281828459045 ** model.word_scores([word])[0, 0] / total("▁" + word) - 1) < 1e-9


def test_nothing_to_learn_from(no_docs, odd_docs):
    assert train_language_model(no_docs, tokenizer_file(PIECES)) is None
    assert identify_languages(odd_docs, None).where("lang_pred != 'und' or score != 0").isEmpty()
    assert judge_documents(no_docs, tokenizer_file(PIECES)).isEmpty() and find_personal_data(no_docs).isEmpty()


def test_repeats_equal_a_plain_count():
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a", "b", "c ", " ", "\n", "\t", "\x0b"], k=60)) for _ in range(400)]
    texts += ["", "a b c a b c"]
    words, lines = repeated_words(ascii_words(pa.array(texts))), repeated_lines(pa.array(texts))
    for text, n_words, n_lines in zip(texts, words, lines, strict=True):
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(own, own[1:], own[2:], strict=False))
        assert n_words == len({i + k for i in range(len(own) - 2) for k in range(3) if runs[tuple(own[i: i + 3])] > 1})
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert n_lines == len(full) - len(set(full))


def test_garbled_and_short_texts_are_rejected(spark):
    good = [(i, prose("en", 100, i), "en") for i in range(60)]
    caps = [(100 + i, prose("en", 100, 500 + i).upper().replace(" ", "!! ") + "!!", "en") for i in range(3)]
    other = [(200, "short text", "en"), (201, "one two three " * 40, "en"), (202, None, None)]
    docs = spark.createDataFrame(good + caps + other, "doc_id bigint, text string, lang string")
    found = {r["doc_id"]: r for r in judge_documents(docs, tokenizer_file(PIECES)).collect()}
    assert sum(not found[i]["kept"] for i, *_ in good) <= 1
    assert not any(found[i]["kept"] for i, *_ in caps + other) and all(found[i]["base_failed"] for i, *_ in other)
    assert {r["doc_id"] for r in keep_good_documents(docs, tokenizer_file(PIECES)).collect()} == {i for i, r in found.items() if r["kept"]}


def test_frequent_garbled_texts_are_rejected(spark):
    def garbled(seed: int) -> str:
        """Deliberately garbled for the test: capitals and signs."""
        return prose("en", 300, seed).upper().replace(" ", "!! ") + "!!"

    good = [(i, prose("en", 260 + i, i), "en") for i in range(80)]
    copies = [(1000 + i, garbled(1), "en") for i in range(60)]
    source = [(2000 + i, garbled(100 + i), "en") for i in range(40)]
    alone = [(3000, garbled(7), "fr")]
    for bad in (copies, source, copies + source + alone):
        docs = spark.createDataFrame(good + bad, "doc_id bigint, text string, lang string")
        kept = {r["doc_id"] for r in keep_good_documents(docs, tokenizer_file(PIECES)).collect()}
        assert not kept & {i for i, *_ in bad} and len(kept) >= len(good) - 1


#: Made up for the tests: no address, number or key below is real.
PRIVATE = ["a", "b.c", "@", "x@y.z", "1.2.3.4", "255", "256", ".", "-", "+", "12", "4111111111111111", "4111 1111 1111 1111",
           " ", "(", "é", "\n", "+1 (555) 123-4567"]


def plain_forms(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) <= 255]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def test_known_forms_equal_plain_patterns():
    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choices(PRIVATE, k=rng.randint(1, 9)))
        assert known_forms(text) == plain_forms(text)
    assert known_forms("1" * 50_000 + "a" * 200_000) == []


def test_context_gives_unknown_forms_away(spark, odd_docs):
    rows = [(i, f"{prose('en', 5, i)} mail me: user{i}@mail.example now", "en") for i in range(30)]
    rows += [(50, "please mail me: user-5550 soon", "en"), (51, "the number 5550123 of things", "en")]
    found = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert [(s["start"], s["end"], s["kind"]) for s in found[50]["learnt"]] == [(16, 25, "email")]
    assert not found[51]["learnt"] and all(len(found[i]["known"]) == 1 and not found[i]["learnt"] for i in range(30))
    assert find_personal_data(odd_docs).count() == odd_docs.count()


def test_secrets_equal_plain_patterns_and_are_masked(spark, odd_docs):
    #: Made-up keys and passwords.
    parts = ["token", "api_key", "SECRET", "=", ": ", "\"", "abcdef0123456789", "AKIA", "ABCDEF12345678", "é🙂", " ", "deadbeefdeadbeef", "x"]
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 12)))) for i in range(1500)]
    rows += [(9000, "key q8Zt4LmX0vRb7NcK2sWd9PyH end"), (9001, "id 123e4567-e89b-12d3-a456-426614174000 end"), (9002, "z" * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r["secrets"] for r in find_secrets(docs).collect()}
    plain = KINDS | {"access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}
    for doc_id, text in rows:
        wanted = sorted((m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(plain.items())
                        for m in re.finditer(pattern, text) if len(m[group]) >= least)
        assert [tuple(s) for s in found[doc_id] if s["kind"] != "entropy"] == wanted
    assert [tuple(s) for s in found[9000]] == [(4, 3, 28, "entropy")] and not found[9001] and not found[9002]
    masked = {r["doc_id"]: r["text"] for r in mask_secrets(docs).collect()}
    assert masked[9000] == "key <secret> end" and masked[9001] == rows[-2][1]
    assert mask_secrets(odd_docs).exceptAll(odd_docs).isEmpty()


def test_random_keys_of_every_alphabet_are_found(spark):
    #: Random strings made up for the test; none is a real key.
    rng, small, big, digits = random.Random(6), string.ascii_lowercase, string.ascii_uppercase, string.digits
    alphabets = [small, big, small + big, small + digits, big + "234567", small + big + digits]
    rows = [(n, "key " + "".join(rng.choices(letters, k=size)) + " end") for n, letters in enumerate(alphabets) for size in (20, 24, 32) for _ in range(100)]
    words = ["internationalization", "rechtsschutzversicherung", "anticonstitutionnellement", "UserAccountSettingsController", "userprofilepicture2024"]
    docs = spark.createDataFrame(rows + [(100, w) for w in words], "doc_id bigint, text string")
    missed = Counter(r["doc_id"] for r in find_secrets(docs).where(F.size("secrets") == 0).collect())
    assert missed.pop(100) == len(words) and all(n <= 12 for n in missed.values()), missed


def test_license_families(spark, odd_docs):
    model = train_license_model(odd_docs)
    rows = [(i, f"{prose('en', 40, i)}\n{wordings[0]}\n", family) for i, (family, wordings) in enumerate(WORDINGS.items())]
    rows += [(50, prose("fr", 60, 9), None), (51, "All rights reserved. No part of this work may be copied.", "unknown")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, want string")
    found = {r["doc_id"]: r["family"] for r in scan_licenses(docs, model).collect()}
    assert found == {i: family for i, _, family in rows if family}
    assert scan_licenses(odd_docs.where(F.col("doc_id") >= 100), model).where("family != 'unknown'").isEmpty()


def test_wrapped_notices_and_notices_inside_long_lines(spark, odd_docs):
    model = train_license_model(odd_docs)
    long = {family: max(wordings, key=len) for family, wordings in WORDINGS.items()}
    rows = [(i, f"{prose('en', 40, i)}\n\n{textwrap.fill(w, 60)}\n\n{prose('en', 40, i)}", f) for i, (f, w) in enumerate(long.items())]
    rows += [(100 + i, f"{prose('en', 300, i)} {w} {prose('en', 300, i + 50)}", f) for i, (f, w) in enumerate(long.items())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, want string")
    found = sorted((r["doc_id"], r["family"]) for r in scan_licenses(docs, model).collect())
    assert found == [(i, family) for i, _, family in rows]


@pytest.fixture(scope="module")
def license_model():
    return fit_licenses([prose("en", 40 + i % 60, i) for i in range(300)])


def test_classifier_names_the_families(license_model):
    """Templates only confirm: a classifier that has learnt nothing leaves every notice without a family."""
    text = f"{prose('en', 30, 1)} {WORDINGS['MIT'][1]} {prose('en', 30, 2)}"
    assert [f for *_, f, _ in named_notices(text, license_model)] == ["MIT"]
    blank = replace(license_model, weights=license_model.weights * 0, bias=license_model.bias * 0)
    assert not any(named_notices(w, blank) for wordings in WORDINGS.values() for w in wordings)


def test_windows_have_the_scores_of_paragraphs(license_model):
    """Every window's family equals that of the same words read as a paragraph."""
    words = re.findall(r"[^\W_]+", f"{prose('en', 9, 3)} {WORDINGS['GPL-2.0'][1]} {WORDINGS['ISC'][0]} {prose('en', 9, 4)}".lower())
    wanted: dict[str, set[int]] = {}
    for size in WINDOWS:
        size = min(size, len(words))
        for start in range(0, len(words) - size + 1, max(1, size // 8)):
            scores = license_model.scores(*paragraph_features(pa.array([" ".join(words[start: start + size])])))[0]
            wanted.setdefault(license_model.classes[scores.argmax()], set()).update(range(start, start + size))
    found = {f: set(places.nonzero()[0].tolist()) for f, places in license_model.predicted_places(words).items()}
    assert found == {f: places for f, places in wanted.items() if f in WORDINGS} and "GPL-2.0" in found


def test_neighbouring_families_are_told_apart(license_model):
    for family, wordings in WORDINGS.items():
        for wording in wordings:
            assert [f for *_, f, _ in named_notices(f"some words {wording} and more of them", license_model)] == [family], wording
    for other in ("This work is licensed under the GNU General Public License, version 1.", "SPDX-License-Identifier: Zlib",
                  "This work is licensed under a Creative Commons Attribution 3.0 International License."):
        assert not named_notices(other, license_model), other
