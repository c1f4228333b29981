"""License notices in texts, by phrase and by similarity to known notices.

Notices are matched by an exact set-similarity join between text blocks and
templates. Words are ordered by how often the corpus holds them, rarest first.
A block that holds a template's words to the wanted share must hold one of its
few rarest words (prefix), enough template words at all (length), and enough
words after the first common one (position). Only what passes is counted out.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookupforge.llm.words import lower_plain_words

#: Phrases that name a license outright.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The notices that the licenses themselves ask to be put into files.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in "
              "compliance with the License. You may obtain a copy of the License at. Unless required by "
              "applicable law or agreed to in writing, software distributed under the License is "
              "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either "
              "express or implied.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files, to deal in the Software without restriction, "
           "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
           "sublicense, and/or sell copies of the Software",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of "
           "the GNU General Public License as published by the Free Software Foundation, either "
           "version 3 of the License, or (at your option) any later version.",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of "
            "the GNU Lesser General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met: Redistributions of source code "
           "must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
           "without fee is hereby granted, provided that the above copyright notice and this permission "
           "notice appear in all copies.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
           "copy of the MPL was not distributed with this file, You can obtain one at",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free "
                 "to copy, modify, publish, use, compile, sell, or distribute this software",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                "License",
}


class TemplateIndex:
    """Finds the templates whose words a block holds to at least ``share``."""

    def __init__(self, templates: Mapping[str, str], frequency: Mapping[bytes, int], share: float):
        sets = {label: set(lower_plain_words(text)) for label, text in templates.items()}
        in_order = sorted(set().union(*sets.values()), key=lambda w: (frequency.get(w, 0), w))
        self.rank = {word: rank for rank, word in enumerate(in_order)}
        self.block_words = max(len(lower_plain_words(text)) for text in templates.values())
        self.templates = {}
        self.by_prefix: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for label, words in sets.items():
            ranks = sorted(map(self.rank.get, words))
            needed = math.ceil(share * len(ranks) - 1e-9)
            self.templates[label] = frozenset(ranks), needed
            for position, rank in enumerate(ranks[:len(ranks) - needed + 1]):
                self.by_prefix[rank].append((label, position))
        self.prefix_words = frozenset(in_order[rank] for rank in self.by_prefix)
        self.alike = {(a, b) for a in sets for b in sets
                      if a != b and len(sets[a] & sets[b]) >= share * len(sets[a])}

    def _in_block(self, words: list[bytes]) -> Iterator[tuple[str, float]]:
        block = sorted({self.rank[word] for word in words if word in self.rank})
        seen = set()
        for place, rank in enumerate(block):
            for label, position in self.by_prefix.get(rank, ()):
                if label in seen:
                    continue
                seen.add(label)
                ranks, needed = self.templates[label]
                if min(len(ranks) - position, len(block) - place) >= needed:
                    common = len(ranks.intersection(block))
                    if common >= needed:
                        yield label, common / len(ranks)

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """The best share by template over the blocks of a text.

        Blocks are twice as long as the longest template and overlap by half,
        so that every passage of a template's length lies within one.
        """
        best: dict[str, float] = {}
        if self.prefix_words.isdisjoint(words):
            return best
        step = self.block_words
        for start in range(0, max(1, len(words) - step), step):
            for label, share in self._in_block(words[start:start + 2 * step]):
                best[label] = max(share, best.get(label, 0.0))
        return best

    def labels(self, found: Mapping[str, float]) -> set[str]:
        """Found templates without those that a closer, nearly equal one explains."""
        def closeness(label: str) -> tuple[float, int]:
            return found[label], len(self.templates[label][0])

        return {a for a in found
                if not any((a, b) in self.alike and closeness(b) > closeness(a) for b in found)}


def word_frequency(documents: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """How often all documents hold each of the given words."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                total.update(filter(words.__contains__, lower_plain_words(text)))
        yield pd.DataFrame(total.items(), columns=["word", "n"])

    rows = (documents.select("text").mapInPandas(counts, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {bytes(row.word): row.n for row in rows}


def phrase_places(words: list[bytes], phrases: Mapping[bytes, str]) -> list[tuple[int, str]]:
    """``(first word's number, label)`` wherever a phrase's words follow one another."""
    joined = b" %b " % b" ".join(words)
    places = []
    for phrase, label in phrases.items():
        at, counted, number = joined.find(b" %b " % phrase), 0, 0
        while at >= 0:
            number += joined.count(b" ", counted, at)
            places.append((number, label))
            counted, at = at, joined.find(b" %b " % phrase, at + 1)
    return places


def scan_licenses(documents: DataFrame, templates: Mapping[str, str] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, share: float = 0.8) -> DataFrame:
    """License labels for every row's whole ``text``; a NULL text is an empty one.

    Returns ``doc_id, n_words``, the phrases' places (``n_base``, ``first_word``,
    ``last_word``), ``base_labels`` and ``labels`` (with those of templates), and
    ``score``: 1 with a phrase, else the best share of a template's words.
    Other columns are ignored; repeated rows are reported each.
    """
    vocabulary = frozenset(word for text in templates.values() for word in lower_plain_words(text))
    index = TemplateIndex(templates, word_frequency(documents, vocabulary), share)
    named = {phrase.encode(): label for phrase, label in phrases.items()}

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, "
                  "labels string, score double")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = lower_plain_words(text or "")
            places = phrase_places(words, named)
            base, similar = {label for _, label in places}, index.matches(words)
            starts = [start for start, _ in places]
            rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | index.labels(similar))),
                         1.0 if base else max(similar.values(), default=0.0)))
        frame = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word",
                                            "base_labels", "labels", "score"])
        return frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.select("doc_id", scanned("text").alias("s")).select("doc_id", "s.*")
