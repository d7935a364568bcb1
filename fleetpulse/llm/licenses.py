"""Find licence notices and name their family.

A logistic regression over hashed words and word pairs is fitted to wordings of the known notices, varied at random, and
to ordinary paragraphs of the corpus. Its probabilities are calibrated on paragraphs that it hasn't seen. Around each word
that notices use, it reads windows of many sizes, over line ends and inside long lines, and names the likeliest family of
each. A predicted family counts if its windows hold a stretch that shares enough word pairs with one of its wordings.
Lines that read like a licence, but have no confirmed family, are ``unknown``.
"""

from __future__ import annotations

import bisect
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from fleetpulse.llm.batches import Words, bounds_of, hash_words, mix, sum_runs, text_slices

BSD_TERMS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
             "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
             "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
#: Usual wordings of licence notices, by SPDX identifier.
WORDINGS = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "SPDX-License-Identifier: Apache-2.0"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
                 "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", BSD_TERMS, "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.",
                     f"{BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
                     "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                     "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                     "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
                        "SPDX-License-Identifier: CC-BY-NC-ND-4.0"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
                        "SPDX-License-Identifier: CC-BY-NC-SA-4.0"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
                        "SPDX-License-Identifier: CC-BY-ND-4.0"],
    "CC0-1.0": ["Released under CC0 1.0 Universal, a public domain licence.",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work under the CC0 1.0 Universal License.",
                "SPDX-License-Identifier: CC0-1.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
                "SPDX-License-Identifier: GPL-2.0-or-later"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
                "SPDX-License-Identifier: GPL-3.0-or-later"],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
            "SPDX-License-Identifier: ISC"],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
                 "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
                 "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
            "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0"],
}
_CC = {"NC": "nc|noncommercial", "ND": "nd|noderivatives|noderivs", "SA": "sa|sharealike"}
#: What a stretch and the few words after it must say to be of a family, in small words with blanks between them: its
#: neighbours share most of the wording.
TELLING = {
    "Apache-2.0": r"\bapache\b.* 2\b",
    "AGPL-3.0": r"\b(affero|agpl)\b.* 3\b", "LGPL-3.0": r"\b(lesser|lgpl)\b.* 3\b", "LGPL-2.1": r"\b(lesser|lgpl)\b.* 2 1\b",
    "GPL-3.0": r"^(?!.*\b(affero|lesser|library general)\b).*(public|\bgpl)\b.* 3\b",
    "GPL-2.0": r"^(?!.*\b(affero|lesser|library general)\b).*(public|\bgpl)\b.* 2\b(?! 1\b)",
    "BSD-2-Clause": r"\bbsd 2\b|^(?!.*\bneither the name\b).*\bredistributions in binary\b", "BSD-3-Clause": r"\bbsd 3\b|\bneither the name\b",
    "CC0-1.0": r"\bcc0\b", "ISC": r"\bisc\b|\bwith or without fee\b", "MIT": r"\bmit\b|\bfree of charge\b", "MPL-2.0": r"\b(mozilla|mpl)\b.* 2\b",
} | {family: "^" + "".join(rf"(?{'=' if part in family.split('-') else '!'}.*\b({names})\b)" for part, names in _CC.items()) + r".*\b4 0\b"
     for family in WORDINGS if family.startswith("CC-")}
#: Versions may stand so many words after the last pair that is shared.
AHEAD = 3
#: Notices of no known family, from which the unknown class is learnt.
OTHER_NOTICES = ["All rights reserved. No part of this work may be copied without written permission.",
                 "This software is proprietary and licensed under the terms of a separate agreement.",
                 "Use of this document is subject to the licence terms of the publisher.",
                 "Distributed under the terms of a custom license; see the LICENSE file.",
                 "Copyright by the authors. Licensed for personal use only."]
NONE, UNKNOWN = "none", "unknown"
#: The classifier is fitted to so many ordinary paragraphs of the corpus, each cut to so many words, and to so
#: many variants of each notice. Everything that is scanned is scanned whole.
TRAIN_PARAGRAPHS, TRAIN_WORDS, VARIANTS = 3000, 200, 60
FEATURES = 1 << 16
#: Shorter paragraphs are no notices.
MIN_WORDS = 3
#: Every wording has one of these words; so many characters around them are searched for wordings.
CUE, AROUND = r"(?i)licen[cs]e|permission|permitted|redistribut", 1500
WORD = re.compile(r"[^\W_]+")
#: Words in the windows that the classifier reads; each size moves on by an eighth of itself. Words read at a time.
WINDOWS, READ = (3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96), 20_000
#: Least probability of a notice, and least share of a wording's word pairs that it must hold.
CERTAIN, ALIKE = 0.5, 0.6


def paragraph_features(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(features, bounds): hashed words and pairs of neighbours of each paragraph."""
    plain = pc.replace_substring_regex(pc.ascii_lower(paragraphs), r"[^\p{L}\p{N}]+", " ")
    words = Words(pc.ascii_split_whitespace(plain))
    hashes = hash_words(words.distinct)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    pairs = np.zeros(len(hashes), np.uint64)
    pairs[1:] = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    first = words.bounds[:-1][np.diff(words.bounds) > 0]
    pairs[first] = mix(hashes[first])  # a paragraph's first word pairs with its start
    both = np.stack((hashes, pairs), 1).reshape(-1) % np.uint64(FEATURES)
    return both.astype(np.int64), words.bounds * 2


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


@dataclass
class LicenseModel:
    classes: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A paragraph's features count by their share, so that length doesn't."""
        total = np.stack([sum_runs(w[features], bounds) for w in self.weights], 1)
        return total / np.maximum(np.diff(bounds), 1)[:, None] + self.bias

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        features, bounds = paragraph_features(paragraphs)
        shares = _softmax(self.scores(features, bounds) / self.temperature)
        shares[np.diff(bounds) < 2 * MIN_WORDS] = np.eye(len(self.classes))[-1]
        return shares

    def predicted_places(self, words: list[str]) -> dict[str, np.ndarray]:
        """For each known family that is the likeliest class of a window of ``words``: which words are in such windows."""
        edges = np.zeros((len(self.classes), len(words) + 1), np.int64)
        hashes = hash_words(pa.array(words, pa.string())) if words else np.zeros(0, np.uint64)
        for at in range(0, len(words), READ):
            own = hashes[at: at + READ + WINDOWS[-1]]
            single, first = (self.weights[:, (h % np.uint64(FEATURES)).astype(np.int64)].T for h in (own, mix(own)))
            pairs = self.weights[:, (mix(own[:-1] * np.uint64(3) + own[1:]) % np.uint64(FEATURES)).astype(np.int64)].T
            # Sums of single words, and of pairs with the word before.
            singles, pairs = (np.vstack((np.zeros(len(self.classes)), np.cumsum(w, 0))) for w in (single, pairs))
            for size in sorted({min(size, len(own)) for size in WINDOWS}):
                start = np.arange(0, len(own) - size + 1, max(1, size // 8))
                total = singles[start + size] - singles[start] + pairs[start + size - 1] - pairs[start] + first[start]
                scores = total / (2 * size) + self.bias
                best = scores.argmax(1)
                clear = (scores >= scores.max(1, keepdims=True)).sum(1) == 1
                np.add.at(edges, (best[clear], at + start[clear]), 1)
                np.add.at(edges, (best[clear], at + start[clear] + size), -1)
        inside = np.cumsum(edges, 1)[:, :-1] > 0
        return {family: places for family, places in zip(self.classes[:-2], inside, strict=False) if places.any()}


def fit_licenses(ordinary: list[str], steps: int = 300, seed: int = 5) -> LicenseModel:
    """Fit to varied notices and to ``ordinary`` paragraphs; a fifth of both calibrates the probabilities."""
    rng, classes = random.Random(seed), [*WORDINGS, UNKNOWN, NONE]
    filler = [w for p in ordinary for w in p.split()[:20]] or ["the"]
    rows = [(p, NONE) for p in ordinary]
    for family, wordings in [*WORDINGS.items(), (UNKNOWN, OTHER_NOTICES)]:
        for wording in wordings:
            for _ in range(VARIANTS):
                words = [w for w in wording.split() if rng.random() > 0.04]
                around = [rng.choices(filler, k=rng.choice((0, 0, 0, 1, 3))) for _ in range(2)]
                rows.append((" ".join([*around[0], *words, *around[1]]), family))
    rng.shuffle(rows)
    features, bounds = paragraph_features(pa.array([p for p, _ in rows]))
    target = np.eye(len(classes))[[classes.index(c) for _, c in rows]]
    used, place = np.unique(features, return_inverse=True)
    cut = len(rows) * 4 // 5
    model = LicenseModel(classes, np.zeros((len(classes), len(used))), np.zeros(len(classes)))
    share = np.repeat(1 / np.maximum(np.diff(bounds), 1), np.diff(bounds))[: bounds[cut]]
    row = np.repeat(np.arange(len(rows)), np.diff(bounds))[: bounds[cut]]
    squares = np.full_like(model.weights, 1e-8)
    for _ in range(steps):  # AdaGrad on all rows at once
        miss = (_softmax(model.scores(place[: bounds[cut]], bounds[: cut + 1])) - target[:cut]) / cut
        slope = np.stack([np.bincount(place[: bounds[cut]], m[row] * share, minlength=len(used)) for m in miss.T])
        squares += slope**2
        model.weights -= 1.0 * slope / np.sqrt(squares)
        model.bias -= 1.0 * miss.sum(0)
    held = model.scores(place[bounds[cut]:], bounds[cut:] - bounds[cut])
    loss = lambda t: -np.log(np.maximum((_softmax(held / t) * target[cut:]).sum(1), 1e-12)).mean()
    model.temperature = min(np.geomspace(0.1, 10, 41), key=loss) if len(held) else 1.0
    weights = np.zeros((len(classes), FEATURES))
    weights[:, used] = model.weights
    model.weights = weights
    return model


def _pairs(text: str) -> set[tuple[str, str]]:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return set(zip(words, words[1:], strict=False)) or {(w, "") for w in words}


TEMPLATES = {family: [_pairs(w) for w in wordings] for family, wordings in WORDINGS.items()}


def wording_share(paragraph: str, family: str) -> float:
    """The largest share of one of the family's wordings that the paragraph holds, in word pairs."""
    own = _pairs(paragraph)
    return max(len(own & t) / len(t) for t in TEMPLATES[family])


def named_notices(text: str, model: LicenseModel) -> list[tuple[int, int, str, float]]:
    """(start, end, family, alike) of each stretch of ``text`` where ``model`` predicts a family and a wording of that
    family confirms it, in order. Of those that overlap, the one that shares the most word pairs with its wording stays."""
    areas: list[list[int]] = []
    for cue in re.finditer(CUE, text):
        start, end = max(0, cue.start() - AROUND), cue.end() + AROUND
        if areas and start <= areas[-1][1]:
            areas[-1][1] = end
        else:
            areas.append([start, end])
    found = []
    for start, end in areas:
        words = [(m.start(), m.end(), m[0].lower()) for m in WORD.finditer(text, start, end)]
        places: dict[tuple[str, str], list[int]] = {}
        for i, (one, other) in enumerate(zip(words, words[1:], strict=False)):
            places.setdefault((one[2], other[2]), []).append(i)
        for family, predicted in model.predicted_places([w[2] for w in words]).items():
            for template in TEMPLATES[family]:
                if sum(pair in places for pair in template) < ALIKE * len(template):
                    continue
                hits = sorted((i, pair) for pair in template for i in places.get(pair, ()) if predicted[i])
                reach, last, inside = len(template) * 5 // 4 + 2, 0, Counter()
                for first, (i, pair) in enumerate(hits):
                    while last < len(hits) and hits[last][0] < i + reach:
                        inside[hits[last][1]] += 1
                        last += 1
                    stop = hits[last - 1][0] + 2
                    if len(inside) >= ALIKE * len(template) and re.search(TELLING[family], " ".join(w[2] for w in words[i: stop + AHEAD])):
                        found.append((len(inside), words[i][0], words[stop - 1][1], family, len(inside) / len(template)))
                    inside[pair] -= 1
                    if not inside[pair]:
                        del inside[pair]
    kept: list[tuple[int, int, str, float]] = []
    for _, start, end, family, alike in sorted(found, key=lambda f: (-f[0], -f[4], f[2] - f[1], f[1])):
        at = bisect.bisect(kept, (start,))
        if (not at or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
            kept.insert(at, (start, end, family, alike))
    return kept


def _whole_line(text: str, start: int, end: int) -> tuple[int, int]:
    """The stretch with the rest of its first and last line, unless that is longer than the stretch itself."""
    first, last = text.rfind("\n", 0, start) + 1, text.find("\n", end)
    last = len(text) if last < 0 else last
    return (first, last) if start - first + last - end <= end - start else (start, end)


def train_license_model(docs: DataFrame) -> LicenseModel:
    """Fit with ordinary paragraphs from a random part of ``docs``."""
    rows = docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
    count = rows.count()
    lines = rows.sample(min(1.0, TRAIN_PARAGRAPHS / max(count, 1)), seed=3).select(F.explode(F.split("text", "\n")).alias("line"))
    short = lines.select(F.array_join(F.slice(F.split("line", " ", TRAIN_WORDS + 1), 1, TRAIN_WORDS), " ").alias("line")).where("line != ''")
    found = [r["line"] for r in short.distinct().orderBy(F.xxhash64("line")).limit(TRAIN_PARAGRAPHS).collect()]
    return fit_licenses([p for p in found if max(wording_share(p, f) for f in TEMPLATES) < ALIKE / 2])


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """(doc_id, paragraph, family, probability, alike, notice): one row for each licence notice.

    ``paragraph`` is the line, from 0, in which the notice starts. ``probability`` is that of a notice. ``alike`` is the
    share of the family's closest wording that it holds; below ALIKE the family is ``unknown``. Null and empty texts
    have no notice. Repeated rows each have theirs.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            lists = pc.split_pattern(texts, "\n")
            bounds = bounds_of(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            flat = lists.flatten().dictionary_encode()
            shares = model.probabilities(flat.dictionary)
            best, notice = shares[:, :-2].argmax(1), 1 - shares[:, -1]
            hits = np.flatnonzero(notice > CERTAIN)
            unknown = {at: (line := flat.dictionary[int(at)].as_py(), wording_share(line, model.classes[best[at]])) for at in hits}
            codes = flat.indices.to_numpy(zero_copy_only=False)
            lines = np.flatnonzero(np.isin(codes, hits))
            rows, taken = [], set()
            for doc in np.flatnonzero(pc.match_substring_regex(texts, CUE).to_numpy(zero_copy_only=False)):
                text = texts[int(doc)].as_py()
                for start, end, family, alike in named_notices(text, model):
                    first = text.count("\n", 0, start)
                    taken.update((doc, i) for i in range(first, first + text.count("\n", start, end) + 1))
                    start, end = _whole_line(text, start, end)
                    rows.append((doc, first, family, None, alike, text[start:end]))
            sure = 1 - model.probabilities(pa.array([r[5] for r in rows], pa.string()))[:, -1] if rows else []
            rows = [(*r[:3], float(p), *r[4:]) for r, p in zip(rows, sure, strict=True)]
            for line, doc in zip(lines, np.searchsorted(bounds, lines, "right") - 1, strict=True):
                if (doc, line - bounds[doc]) not in taken:
                    text, alike = unknown[codes[line]]
                    rows.append((doc, line - bounds[doc], UNKNOWN, float(notice[codes[line]]), alike, text))
            doc, *columns = list(zip(*sorted(rows, key=lambda r: r[:2]), strict=True)) or [[]] * 6
            types = (pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "paragraph", "family", "probability", "alike", "notice"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id bigint, paragraph int, family string, probability double, alike double, notice string")
