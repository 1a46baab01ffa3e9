"""Find licence notices in documents.

A text's passages are compared with known notices by the Dice coefficient of their word
pairs, after both are put in lower case and freed of punctuation, comment marks included.
Passages are every line, every paragraph, and for each notice every run of as many words as
it has, so a notice is also found between other words.  Where passages overlap, the notice
that explains most of the words counts: a licence that quotes another is itself.

A passage can only be alike if it has most of a notice's pairs.  It then has at least one of
any few more than it may miss, so a text without those pairs, chosen for long words, is done.

A null text is empty and holds no notice.  Repeated rows get the same answer; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.llm.words import pieces

# Short notices by SPDX identifier, as authors usually write them; whole licences are in licence_texts.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD 3-Clause License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 "
                  "International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "GPL-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version 2 of the License, "
        "or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
        "License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "ISC": ["Licensed under the ISC License."],
}
LEAST_PARAGRAPH = 10  # word pairs; shorter paragraphs of a licence, such as headings, may stand anywhere
MARKS = re.compile(r"[^\w\s]|_")


def plain_words(text: str) -> list[str]:
    return MARKS.sub(" ", text.lower()).split()


def word_pairs(text: str) -> frozenset[tuple[str, str]]:
    words = plain_words(text)
    return frozenset(zip(words, words[1:]))


def size_bounds(size: int, least: float) -> tuple[float, float]:
    """How many pairs a text must have to reach the coefficient with a template of this size."""
    ratio = least / (2 - least)
    return size * ratio, size / ratio


class Pairs:
    """A text's word pairs in order, numbered, with the place where each pair last occurred before."""

    def __init__(self, words: list[str]):
        self.number: dict[tuple[str, str], int] = {}
        self.at = np.array([self.number.setdefault(p, len(self.number)) for p in zip(words, words[1:])], np.int64)
        order = np.argsort(self.at, kind="stable")
        again = self.at[order[1:]] == self.at[order[:-1]]
        self.before = np.full(len(self.at), -1)
        self.before[order[1:][again]] = order[:-1][again]

    def different(self, places: np.ndarray, width: int) -> np.ndarray:
        """How many different pairs, of those at the given places, each run of ``width`` pairs has."""
        size = len(self.at) + 1
        opens = np.maximum(self.before[places], places - width) + 1  # first run that has no earlier copy of the pair
        change = np.bincount(np.maximum(opens, 0), minlength=size) - np.bincount(places + 1, minlength=size)
        return np.cumsum(change)[:len(self.at) - width + 1]


def passages(text: str) -> Iterator[tuple[int, int]]:
    """First and last word of each line and each paragraph; a line without words ends a paragraph."""
    at = start = 0
    for line in [*text.split("\n"), ""]:
        n = len(plain_words(line))
        if n:
            yield at, at + n - 1
        elif at > start:
            yield start, at - 1
        at += n
        start = start if n else at


Match = tuple[float, float, int, int, str]  # pairs explained, coefficient, first pair, end, licence


class Templates:
    def __init__(self, notices: dict[str, list[str]], least: float):
        self.least = least
        self.known = [(name, pairs, *size_bounds(len(pairs), least))
                      for name, texts in notices.items() for pairs in map(word_pairs, texts)]
        self.widths = [len(plain_words(t)) - 1 for texts in notices.values() for t in texts]
        self.signs: dict[tuple[str, str], list[int]] = defaultdict(list)
        for k, (_, pairs, low, _) in enumerate(self.known):
            may_miss = len(pairs) - math.ceil(low - 1e-9)
            for pair in sorted(pairs, key=lambda p: (-len(p[0]) - len(p[1]), p))[:may_miss + 1]:
                self.signs[pair].append(k)

    def best(self, passage: str) -> tuple[float, str] | None:
        """The notice most like the whole passage and its coefficient, if it reaches the least one."""
        pairs = word_pairs(passage)
        found = [(2 * len(pairs & own) / (len(pairs) + len(own)), name)
                 for name, own, low, high in self.known if low <= len(pairs) <= high]
        return max((f for f in found if f[0] >= self.least), default=None)

    def matches(self, k: int, text: Pairs, bounds: np.ndarray, sizes: np.ndarray) -> Iterator[Match]:
        """Passages like the k-th notice: the given ones, and the best of each group of neighbouring runs."""
        name, own, low, high = self.known[k]
        is_own = np.zeros(len(text.number), bool)
        is_own[[text.number[p] for p in own & text.number.keys()]] = True
        places = np.flatnonzero(is_own[text.at])

        def match(start: int, end: int, common: int, size: int) -> Match:
            inside = places[np.searchsorted(places, start):np.searchsorted(places, end)]
            both = len(own) + size
            return 2 * common - both / 2, 2 * common / both, int(inside[0]), int(inside[-1]) + 1, name

        held = np.searchsorted(places, bounds[:, 1]) - np.searchsorted(places, bounds[:, 0])
        for i in np.flatnonzero((sizes >= low) & (sizes <= high) & (held >= low)):
            start, end = bounds[i]
            inside = places[np.searchsorted(places, start):np.searchsorted(places, end)]
            common = int(np.count_nonzero(text.before[inside] < start))
            if 2 * common >= self.least * (len(own) + sizes[i]):
                yield match(start, end, common, int(sizes[i]))
        width = min(self.widths[k], len(text.at))
        common = text.different(places, width)
        if common.max() < low:
            return
        size = text.different(np.arange(len(text.at)), width)
        score = 2 * common / (len(own) + size)
        alike = np.flatnonzero(score >= self.least)
        for group in np.split(alike, np.flatnonzero(np.diff(alike) > 1) + 1):
            if len(group):
                start = int(group[np.argmax(score[group])])
                yield match(start, start + width, int(common[start]), int(size[start]))

    def all_matches(self, text: str) -> tuple[int, list[tuple[int, Match]]]:
        """The text's number of word pairs, and every passage like a notice with that notice's number."""
        words = plain_words(text)
        if self.signs.keys().isdisjoint(zip(words, words[1:])):
            return 0, []
        pairs = Pairs(words)
        likely = sorted({k for p in self.signs.keys() & pairs.number.keys() for k in self.signs[p]})
        likely = [k for k in likely if len(self.known[k][1] & pairs.number.keys()) >= self.known[k][2]]
        if not likely:
            return 0, []
        bounds = np.array(list(passages(text)))
        sizes = np.array([np.count_nonzero(pairs.before[a:b] < a) for a, b in bounds])
        return len(pairs.at), [(k, match) for k in likely for match in self.matches(k, pairs, bounds, sizes)]

    def found_in(self, text: str) -> set[int]:
        """Numbers of the notices that the text has, whether or not others explain it better."""
        return {k for k, _ in self.all_matches(text)[1]}

    def scan(self, text: str | None) -> dict[str, float]:
        """Each licence named in the text with its highest coefficient."""
        size, found = self.all_matches(text or "")
        out: dict[str, float] = {}
        taken = np.zeros(size, bool)
        for _, score, start, end, name in sorted((match for _, match in found), reverse=True):
            if 2 * np.count_nonzero(taken[start:end]) < end - start:
                taken[start:end] = True
                out[name] = max(score, out.get(name, 0.0))
        return out


def standard_texts() -> dict[str, str]:
    """Complete licences by SPDX identifier."""
    return {file.name.removesuffix(".txt"): file.read_text("utf-8")
            for file in sorted(files("tickwright.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
            if file.name.endswith(".txt")}


@cache
def standard_templates(least: float) -> Templates:
    """The short notices, SPDX tags, whole licences, and those of their paragraphs that no other licence has."""
    whole = standard_texts()
    paragraphs = {name: [p for p in re.split(r"\n\s*\n", text) if len(word_pairs(p)) >= LEAST_PARAGRAPH]
                  for name, text in whole.items()}
    parts = Templates(paragraphs, least)
    shared = {k for name, text in whole.items() for k in parts.found_in(text) if parts.known[k][0] != name}
    numbers = iter(range(len(parts.known)))
    own = {name: [p for p in texts if next(numbers) not in shared] for name, texts in paragraphs.items()}
    names = sorted(NOTICES.keys() | whole.keys())
    return Templates({name: [*NOTICES.get(name, []), f"SPDX-License-Identifier: {name}",
                             *([whole[name]] if name in whole else []), *own.get(name, [])] for name in names}, least)


def find_licences(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  notices: dict[str, list[str]] | None = None, least: float = 0.85) -> DataFrame:
    """Each document's licences in alphabetical order, and how alike their notices are."""
    templates = Templates(notices, least) if notices else standard_templates(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            found = [sorted(templates.scan(t).items()) for t in piece.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column(key), pa.array([[name for name, _ in own] for own in found], pa.list_(pa.string())),
                 pa.array([[score for _, score in own] for own in found], pa.list_(pa.float64()))],
                [key, "licences", "scores"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, licences array<string>, scores array<double>")
