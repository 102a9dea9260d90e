"""Finds licence notices in texts by comparing passages with templates.

A passage is a line, a sentence, a paragraph (lines without a blank one between them), or any run of words in
a paragraph up to the length of the template, so a notice is found inside a longer line too. Passages and
templates are normalised to lower-case words and compared by the Dice coefficient of their word pairs: twice
the shared pairs over all pairs of both. Two sets can only reach a given Dice coefficient if their sizes are
close and most pairs are shared, so nearly all texts are dropped before any passage is made.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIMILARITY = 0.8
#: Paragraphs of a licence text with fewer words are headings.
HEADING_WORDS = 8
#: Short public notices by which a work names its licence; the names are SPDX identifiers where one exists.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
             "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
             "(at your option) any later version.") for name, kind in (("LGPL-3.0", "Lesser"), ("AGPL-3.0", "Affero"))),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    *((f"CC-BY-{name}-4.0", f"This work is licensed under a Creative Commons Attribution-{terms} 4.0 International License.")
      for name, terms in (("SA", "ShareAlike"), ("NC", "NonCommercial"), ("ND", "NoDerivatives"),
                          ("NC-SA", "NonCommercial-ShareAlike"), ("NC-ND", "NonCommercial-NoDerivatives"))),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
]


_WORD = re.compile(r"[^\W_]+")
_PARAGRAPH, _LINE, _SENTENCE = (re.compile(p) for p in (r"\n\s*\n", r"\n", r"[.!?][\"')]*\s+|\n\s*\n"))


def full_texts() -> list[tuple[str, str]]:
    """Every paragraph of the licence texts beside this module, under the name of its file.

    Headings are left out. A paragraph that several licences share names none of them: its name is empty.
    """
    found: dict[tuple[str, ...], list[tuple[str, str]]] = {}
    for file in sorted(Path(__file__).with_name("licence_texts").glob("*.txt")):
        for paragraph in dict.fromkeys(_PARAGRAPH.split(file.read_text(encoding="utf-8"))):
            words = tuple(_WORD.findall(paragraph.lower()))
            if len(words) >= HEADING_WORDS:
                found.setdefault(words, []).append((file.stem, paragraph))
    return [(same[0][0] if len({name for name, _ in same}) == 1 else "", same[0][1]) for same in found.values()]


def word_pairs(words: list[str]) -> list[tuple[str, str]]:
    """The pairs of neighbouring words; a single word counts as a pair with nothing."""
    return list(zip(words, words[1:])) if len(words) > 1 else [(w, "") for w in words]


class Matcher:
    """Finds passages that are like one of the templates."""

    def __init__(self, templates: list[tuple[str, str]], similarity: float):
        words = [_WORD.findall(template.lower()) for _, template in templates]
        self._known = [(name, len(w), len(set(word_pairs(w)))) for (name, _), w in zip(templates, words)]
        self._similarity, self._least = similarity, similarity / (2 - similarity)
        self._having: dict[tuple[str, str], list[int]] = {}
        for number, w in enumerate(words):
            for pair in set(word_pairs(w)):
                self._having.setdefault(pair, []).append(number)
        self._single = any(len(w) == 1 for w in words)

    def _candidates(self, words: list[str]) -> set[int]:
        """Templates of which the text has enough pairs anywhere."""
        pairs = self._having.keys() & set(zip(words, words[1:]))
        if self._single or len(words) == 1:
            pairs |= self._having.keys() & {(w, "") for w in words}
        counts = Counter(chain.from_iterable(map(self._having.__getitem__, pairs)))
        return {t for t, n in counts.items() if n >= self._least * self._known[t][2]}

    def find(self, text: str) -> list[tuple[str, str, float]]:
        """Passage, licence and Dice coefficient of every match; of those that overlap, the most alike.

        A template without a name takes its passages from the others, and is not reported.
        """
        near = self._candidates(_WORD.findall(text.lower()))
        if not near:
            return []
        places = [m.span() for m in _WORD.finditer(text)]
        words, starts = [text[a:b].lower() for a, b in places], [a for a, _ in places]
        hits: dict[int, list[int]] = {t: [] for t in near}
        for i, word in enumerate(words):
            for pair in ((word, words[i + 1] if i + 1 < len(words) else None), (word, "")):
                for t in self._having.get(pair, ()):
                    if t in near:
                        hits[t].append(i)

        def cut(separator: re.Pattern) -> list[tuple[int, int]]:
            edges = [0, *(bisect_left(starts, m.start()) for m in separator.finditer(text)), len(words)]
            return [(a, b) for a, b in zip(edges, edges[1:]) if a < b]

        paragraphs = cut(_PARAGRAPH)
        ends = [b for _, b in paragraphs]
        whole = {span: len(set(word_pairs(words[slice(*span)]))) for span in {*paragraphs, *cut(_LINE), *cut(_SENTENCE)}}
        matches = []
        for t in near:
            name, length, size = self._known[t]
            # What follows the last shared pair only makes a window less alike.
            windows = {(i, min(hits[t][bisect_left(hits[t], i + max(length - 1, 1)) - 1] + min(length, 2),
                               ends[bisect_right(ends, i)])) for i in hits[t]}
            for a, b in {*windows, *(s for s, n in whole.items() if self._least * size <= n <= size / self._least)}:
                shared = hits[t][bisect_left(hits[t], a):bisect_left(hits[t], max(b - 1, a + 1))]
                if len(shared) >= self._least * size:
                    pairs = set(word_pairs(words[a:b]))
                    common = sum(t in self._having.get(pair, ()) for pair in pairs)
                    dice = 2 * common / (size + len(pairs))
                    if dice >= self._similarity:
                        matches.append((-dice, a - b, name, a, b))
        taken, found = bytearray(len(words)), []
        for rank, _, name, a, b in sorted(matches):
            if not any(taken[a:b]):
                taken[a:b] = b"\1" * (b - a)
                if name:
                    found.append((text[places[a][0]:places[b - 1][1]], name, -rank))
        return found


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  similarity: float = SIMILARITY) -> DataFrame:
    """One row per passage that matches a licence: ``doc_id``, ``passage``, ``licence`` and ``dice``.

    Of matches that overlap the most alike wins, then the longest, then the first by name. A passage that a
    document repeats is found once. Null and empty texts match nothing. Rows without an id are searched too;
    rows that repeat an id count as one document. Other columns are ignored.
    """
    known = templates or [*TEMPLATES, *full_texts()]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(known, similarity)
        for batch in batches:
            ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            rows = [(i, *match) for i, text in zip(ids, batch["text"]) for match in matcher.find(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "passage", "licence", "dice"]).astype({"doc_id": "Int64"})

    return (docs.where("text IS NOT NULL").select("doc_id", "text")
            .mapInPandas(search, "doc_id long, passage string, licence string, dice double").distinct())


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named in every document of the folder, in alphabetical order, and the best match."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_licences(docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("licence")).alias("licences"), F.max("dice").alias("best_dice"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "best_dice")
