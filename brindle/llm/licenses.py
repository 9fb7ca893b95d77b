"""Finding licence notices, on one line or wrapped over several.

Candidates are passages that hold enough of a template notice's word pairs, phrases
like "released under the ... License", SPDX tags and lines that are a licence's name.
Line breaks and comment marks between the words don't matter.  A sparse logistic
regression over word n-grams names the candidate's licence family, calls it a licence
of another kind, or ordinary text.  A family counts only if the passage also holds one
of its names, or enough of its text; otherwise the licence is ``unknown``.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brindle.llm import ftrl

ORDINARY, UNKNOWN = "none", "unknown"
FEATURES = 1 << 14
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
VERSION = re.compile(r"version|v?\d[\d.]*")
TAG = "spdx-license-identifier"

# Per licence family: its names, its SPDX identifiers, and words of which a notice that
# names the family holds one (alone or before a hyphen).
FAMILIES = {
    "AGPL": (["GNU Affero General Public License", "AGPL"], ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"], ["affero", "agpl", "agplv3"]),
    "Apache": (["Apache License", "Apache 2.0 License"], ["Apache-2.0"], ["apache"]),
    "BSD": (["BSD License", "BSD 3-Clause License", "BSD 2-Clause License"], ["BSD-3-Clause", "BSD-2-Clause"], ["bsd"]),
    "Boost": (["Boost Software License"], ["BSL-1.0"], ["boost", "bsl"]),
    "CC-BY": (["Creative Commons Attribution 4.0 International License", "CC BY 4.0"], ["CC-BY-4.0"], ["attribution", "by", "cc-by"]),
    "CC-BY-NC": (["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"], ["CC-BY-NC-4.0"],
                 ["attribution-noncommercial", "by-nc", "cc-by-nc"]),
    "CC-BY-SA": (["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"], ["CC-BY-SA-4.0"],
                 ["attribution-sharealike", "by-sa", "cc-by-sa"]),
    "CC0": (["Creative Commons Zero License", "CC0 1.0"], ["CC0-1.0"], ["zero", "cc0"]),
    "EPL": (["Eclipse Public License"], ["EPL-1.0", "EPL-2.0"], ["eclipse", "epl"]),
    "GPL": (["GNU General Public License", "GPL"], ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
            ["gnu", "gpl", "gplv2", "gplv3"]),
    "ISC": (["ISC License"], ["ISC"], ["isc"]),
    "LGPL": (["GNU Lesser General Public License", "LGPL"], ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-or-later"],
             ["lesser", "lgpl"]),
    "MIT": (["MIT License"], ["MIT"], ["mit"]),
    "MPL": (["Mozilla Public License"], ["MPL-2.0"], ["mozilla", "mpl"]),
    "Unlicense": (["Unlicense"], ["Unlicense"], ["unlicense"]),
    "Zlib": (["zlib License"], ["Zlib"], ["zlib"]),
}
# Sentences that name a licence.
SENTENCES = [
    "Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "This work is licensed under a {}",
    "This library is licensed under the {}", "Licensed under {}", "This project is distributed under the terms of the {}",
    "The source code is available under the {}",
    "This program and the accompanying materials are made available under the terms of the {}",
]
# Parts of the licences' own texts and headers that are found without a name, or with it inside.
TEXTS = {
    "Apache": ["Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "Boost": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.", "Dedicated to the public domain under CC0 1.0."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"],
}
# The header that the GNU licences share.
for _family in ("AGPL", "GPL", "LGPL"):
    TEXTS[_family] = [
        f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the {FAMILIES[_family][0][0]} "
        "as published by the Free Software Foundation" for thing in ("program", "library")]


def tokens(paragraph: str) -> list[str]:
    return WORD.findall(paragraph.lower())


def word_pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


def features(words: list[str]) -> ftrl.Features:
    """Hashed runs of one to three words, of length one together."""
    runs = {" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)}
    at = np.unique([crc32(run.encode()) % FEATURES for run in runs]).astype(np.int64)
    return at, np.full(len(at), 1 / np.sqrt(max(1, len(at))))


def notices_of(family: str) -> list[str]:
    """Notices of the family: its text, its names in sentences, and its tags."""
    names, tags, _ = FAMILIES[family]
    return [*TEXTS.get(family, []), *[s.format(name) for s in SENTENCES for name in names], *[f"{TAG}: {tag}" for tag in tags]]


class LicenseModel:
    """The classifier and, per family, the word pairs of its notices."""

    def __init__(self, classifier: ftrl.TextClassifier):
        self.classifier = classifier
        self.templates = {family: [word_pairs(tokens(n)) for n in notices_of(family)] for family in FAMILIES}
        self.texts = {family: [word_pairs(tokens(n)) for n in texts if not self.names(family, tokens(n))] for family, texts in TEXTS.items()}
        self.titles = {tuple(tokens(name)) for names, _, _ in FAMILIES.values() for name in names}
        self.numbered = [t for ts in self.templates.values() for t in ts if len(t) > 1]
        # The family that a template names, or none.
        self.named = [family if t not in self.texts.get(family, []) else None for family, ts in self.templates.items() for t in ts if len(t) > 1]
        self.holders = defaultdict(list)
        for k, template in enumerate(self.numbered):
            for pair in template:
                self.holders[pair].append(k)

    @staticmethod
    def names(family: str, words: list[str]) -> bool:
        """Whether the words hold one that tells the family."""
        telling = FAMILIES[family][2]
        return any(w == t or w.startswith(t + "-") for w in words for t in telling)

    def titled(self, line: list[str]) -> bool:
        """Whether the line is a licence's name and maybe its version."""
        words = line[line[:1] == ["the"]:]
        return any(tuple(words[:n]) in self.titles and all(map(VERSION.fullmatch, words[n:])) for n in range(1, min(len(words), 8) + 1))

    def phrases(self, by_line: list[list[str]], words: list[str]) -> list[tuple[int, int]]:
        """First and last word of the places that name some licence, known or not."""
        found, at = [], 0
        for line in by_line:
            if 0 < len(line) < 12 and self.titled(line):
                found.append((at, at + len(line) - 1))
            at += len(line)
        for k, word in enumerate(words[:-1]):
            if word == TAG:
                found.append((k, k + 1))
            elif word in ("licensed", "released", "distributed", "available") and words[k + 1] == "under":
                ends = [n for n in range(k + 3, min(k + 14, len(words))) if words[n] in ("license", "licence")]
                found += [(k, n) for n in ends[:1]]
        return found

    def passages(self, by_line: list[list[str]], words: list[str], lines: list[int], confirmed: float) -> list[tuple[int, int]]:
        """First and last word of the candidates, the likest ones where they overlap, in
        text order.

        A passage over several lines has at most twice its template's length.  Where the
        template names its family, the passage must do so too."""
        places = defaultdict(list)
        for k, pair in enumerate(zip(words, words[1:])):
            if pair in self.holders:
                for t in self.holders[pair]:
                    places[t].append((k, pair))
        found = [(0.0, end - start, start, end) for start, end in self.phrases(by_line, words)]
        for t, hits in places.items():
            size, inside, left = len(self.numbered[t]), Counter(), 0
            if len(hits) < confirmed * size:
                continue
            for at, pair in hits:
                inside[pair] += 1
                while True:
                    start, first = hits[left]
                    far = at - start > 2 * size and lines[start] != lines[at + 1]
                    if not far and inside[first] == 1:
                        break
                    inside[first] -= 1
                    if not inside[first]:
                        del inside[first]
                    left += 1
                named = self.named[t]
                if len(inside) >= confirmed * size and (named is None or self.names(named, words[start:at + 2])):
                    found.append((-len(inside) / size, at - start, start, at + 1))
        chosen, taken = [], bytearray(len(words))
        for _, _, start, end in sorted(found):
            if taken.find(1, start, end + 1) < 0:
                taken[start:end + 1] = b"\1" * (end + 1 - start)
                chosen.append((start, end))
        return sorted(chosen)

    def judge(self, words: list[str], confirmed: float) -> tuple[str, float, float] | None:
        """Family, its probability and the share of its best template found here."""
        chances = self.classifier.probabilities(features(words))
        best = int(chances.argmax())
        family, pairs = self.classifier.classes[best], word_pairs(words)

        def likeness(templates) -> float:
            return max((len(pairs & t) / len(t) for t in templates if t), default=0.0)

        if family in FAMILIES:
            if self.names(family, words):
                return family, float(chances[best]), likeness(self.templates[family])
            if (near := likeness(self.texts.get(family, []))) >= confirmed:
                return family, float(chances[best]), near
        if family != ORDINARY and not {"license", "licence", TAG}.isdisjoint(words):
            return UNKNOWN, float(chances[best]) if family == UNKNOWN else 0.0, likeness(self.numbered)
        return None

    def notices(self, text: str, confirmed: float) -> list[tuple[int, str, float, float]]:
        """The line where each notice starts, and what ``judge`` says of it.

        A licence's name above its own text belongs to that notice."""
        by_line = [tokens(line) for line in text.split("\n")]
        words = [w for line in by_line for w in line]
        lines = [k for k, line in enumerate(by_line) for _ in line]
        found = []
        for start, end in self.passages(by_line, words, lines, confirmed):
            if judged := self.judge(words[start:end + 1], confirmed):
                if found and found[-1][1] == judged[0] and self.titled(by_line[found[-1][0]]) and not any(by_line[found[-1][0] + 1:lines[start]]):
                    found.pop()
                found.append((lines[start], *judged))
        return found


def fit_licenses(df: DataFrame, key: str, text: str, *, max_texts: int = 400, max_lines: int = 3000, max_chars: int = 2000,
                 seed: int = 11) -> LicenseModel:
    """Learn the families from their notices and ordinary text from the table.

    Notices are varied by leaving words out and setting them among ordinary ones; those
    of unknown licences bear invented names.  Ordinary text is a bounded sample: at most
    ``max_lines`` lines of up to ``max_chars`` characters from at most ``max_texts`` rows,
    picked by hashes, without lines that hold half of a notice or are part of one."""
    picked = df.where(F.col(key).isNotNull()).select(key).orderBy(F.xxhash64(key), key).limit(max_texts)
    lines = df.select(key, text).join(F.broadcast(picked), key).select(F.explode(F.split(text, "\n")).alias("p"))
    lines = lines.where(F.length("p").between(1, max_chars)).orderBy(F.xxhash64("p"), "p").limit(max_lines)
    paragraphs = [tokens(row.p) for row in lines.collect()]
    notices = {family: [tokens(n) for n in notices_of(family)] for family in FAMILIES}
    templates = [word_pairs(n) for ns in notices.values() for n in ns]
    known = frozenset().union(*templates)
    ordinary = [w for w in paragraphs if w and 2 * len(word_pairs(w) & known) <= len(word_pairs(w))]
    ordinary = [w for w in ordinary if all(2 * len(word_pairs(w) & t) < len(t) for t in templates)] or [["text"]]
    random = np.random.default_rng(seed)
    rows, labels = [features(w) for w in ordinary], [ORDINARY] * len(ordinary)

    def learn(label: str, notice: list[str], kept: float) -> None:
        words = [w for w in notice if random.random() < kept]
        around = ordinary[random.integers(len(ordinary))][:random.integers(0, 12)] if random.random() < 0.3 else []
        rows.append(features(around + words))
        labels.append(label)

    def invented() -> str:
        return "".join(random.choice(list("bdfgklmnprstvz")) + random.choice(list("aeiou")) for _ in range(random.integers(2, 5)))

    for family, found in notices.items():
        for notice in found:
            for _ in range(max(4, 150 // len(found))):
                learn(family, notice, 0.95)
    for _ in range(400):
        name = f"{' '.join(invented() for _ in range(random.integers(1, 3)))} {random.choice(['License', 'Public License', 'Software License', 'General License'])}"
        sentence = random.choice([*SENTENCES, "{}", f"{TAG}: {invented()}-1.0"])
        learn(UNKNOWN, tokens(sentence.format(name)), 1.0)
    return LicenseModel(ftrl.fit(rows, labels, FEATURES, rate=1.0))


def license_notices(text: Column, model: LicenseModel, *, confirmed: float = 0.6) -> Column:
    """An array of structs, one per notice in the text: ``paragraph`` (number of
    the line where it starts, from 0), ``family``, ``score`` (its probability) and ``likeness``
    (share of the closest template's word pairs found).  Empty for NULL texts
    and for texts without a notice."""
    kind = "array<struct<paragraph:int,family:string,score:double,likeness:double>>"

    @F.arrow_udf(kind)
    def scanned(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            found = model.notices(value.as_py() or "", confirmed)
            rows.append([dict(zip(("paragraph", "family", "score", "likeness"), notice)) for notice in found])
        return pa.array(rows, pa.list_(pa.struct([
            ("paragraph", pa.int32()), ("family", pa.string()), ("score", pa.float64()), ("likeness", pa.float64())])))

    return scanned(text)
