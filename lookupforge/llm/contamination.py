"""Benchmark items inside training texts, also where they were edited.

Three words out of four in a row that a text shares with an item are a seed: the
item may stand there. Around the seeds, a Smith-Waterman alignment of the item
with the passage scores how much of it is there. Items with the rarest seeds
come first, and where many items share a seed, those that have too few words in
the passage are put aside together before any is aligned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookupforge.llm.words import lower_plain_words
from lookupforge.session import checkpointed

MATCH, OTHER_WORD, GAP = 2, -1, -1
#: Places of a seed's words. A copy with two thirds of its words intact has one of these shapes somewhere.
SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
#: Size of the part of a benchmark that is compared with all documents at a time.
BLOCK_CHARACTERS = 4_000_000
#: A block has fewer words than this many bits can number, so three of them fit into 64 bits.
WORD_BITS = 21
#: Items that share a seed are counted together from this number on.
MANY_ITEMS = 16


def aligned(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The best local alignment's score, 1 for a full copy, and the word it ends before; the last of equal ones."""
    steps = np.arange(len(passage) + 1) * -GAP
    above, best, end = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, OTHER_WORD))
        above = np.maximum.accumulate(row + steps) - steps  # gaps in the item
        if above.max() > best:
            best = int(above.max())
            end = int(np.flatnonzero(above == best)[-1])
    return best / (MATCH * len(item)), end


def _seeds(words: np.ndarray, begins: np.ndarray, shape: tuple[int, int, int]) -> np.ndarray:
    """The seed that begins at each of the places, as one number."""
    a, b, c = (words[begins + place] for place in shape)
    return a << 2 * WORD_BITS | b << WORD_BITS | c


class SeedTable:
    """Where the seeds of one shape stand in the items."""

    def __init__(self, items: list[np.ndarray], shape: tuple[int, int, int]):
        self.shape = shape
        places = [np.arange(max(0, len(item) - shape[-1])) for item in items]
        seeds = np.concatenate([np.empty(0, np.int64), *(_seeds(item, own, shape) for item, own in zip(items, places))])
        order = np.argsort(seeds, kind="stable")
        self.numbers = np.repeat(np.arange(len(items)), [len(own) for own in places])[order].astype(np.int32)
        self.places = np.concatenate([np.empty(0, np.int64), *places])[order].astype(np.int32)
        self.seeds, begins = np.unique(seeds[order], return_index=True)
        self.begins = np.append(begins, len(seeds))

    def found(self, words: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each place in a text where a seed begins, with the seed's items and its places in them.

        ``known`` says which words are in an item.
        """
        size = len(words) - self.shape[-1]
        if size <= 0 or not len(self.seeds):
            return
        a, b, c = (known[place:size + place] for place in self.shape)
        begins = np.flatnonzero(a & b & c)
        seeds = _seeds(words, begins, self.shape)
        rows = np.minimum(np.searchsorted(self.seeds, seeds), len(self.seeds) - 1)
        hits = self.seeds[rows] == seeds
        for at, row in zip(begins[hits].tolist(), rows[hits].tolist()):
            own = slice(self.begins[row], self.begins[row + 1])
            yield at, self.numbers[own], self.places[own]


class ItemIndex:
    """Benchmark items by all their seeds; edits can leave any of them as the only ones intact."""

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        self.numbers: dict[bytes, int] = defaultdict(lambda: len(self.numbers) + 1)
        self.items = [(item_id, np.array([self.numbers[word] for word in words], np.int64)) for item_id, words in items]
        self.numbers.default_factory = None
        self.sizes = np.array([len(item) for _, item in self.items])
        self.ends = np.cumsum(self.sizes)
        self.words = np.concatenate([np.empty(0, np.int64), *(item for _, item in self.items)])
        self.tables = [SeedTable([item for _, item in self.items], shape) for shape in SHAPES]
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, item in self.items:
            if len(item) <= SHAPES[0][-1]:
                self.short[len(item)][tuple(item.tolist())].append(item_id)

    def _with_enough_words(self, numbers: np.ndarray, passage: np.ndarray, least: float) -> np.ndarray:
        """Which of the items have at least the share ``least`` of their words in the passage."""
        known = np.zeros(len(self.numbers) + 1, dtype=bool)
        known[passage] = True
        sizes = self.sizes[numbers]
        begins = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.ends[numbers] - sizes - begins, sizes)
        return np.add.reduceat(known[self.words[places]], begins, dtype=np.int64) >= least * sizes

    def _starts(self, text: np.ndarray, least: float) -> list[tuple[int, set[int]]]:
        """Items that have a seed in the text, rarest seeds first, with the places where each may begin."""
        starts: dict[int, set[int]] = defaultdict(set)
        sharing: dict[int, int] = {}
        known = text > 0
        for table in self.tables:
            for at, numbers, places in table.found(text, known):
                items = len(numbers)
                if items >= MANY_ITEMS:
                    reach = 3 * int(self.sizes[numbers].max())  # no passage that is aligned goes further
                    enough = self._with_enough_words(numbers, text[max(0, at - reach):at + reach], least)
                    numbers, places = numbers[enough], places[enough]
                for number, place in zip(numbers.tolist(), places.tolist()):
                    starts[number].add(at - place)
                    sharing[number] = min(items, sharing.get(number, items))
        return sorted(starts.items(), key=lambda found: (sharing[found[0]], found[0]))

    def matches(self, text: str | None, least: float) -> Iterator[tuple[int, float, int]]:
        """``(item, score, end)`` for the items that stand in the text."""
        words = lower_plain_words(text or "")
        passage_words = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        for size, runs in self.short.items():
            last = {run: at + size for at, run in enumerate(zip(*(passage_words[i:].tolist() for i in range(size))))
                    if run in runs}
            yield from ((item_id, 1.0, end) for run, end in last.items() for item_id in runs[run])
        for number, starts in self._starts(passage_words, least):
            item_id, item = self.items[number]
            item_words = item.tolist()
            best, free = (0.0, 0), min(starts)
            step = len(item) // 2
            reach = int(2 * len(item) * (1 - least))  # more words put in between lower the score below least
            for start in sorted(starts):
                if start < free:  # within the passage that was just aligned
                    continue
                free = start + step
                first = max(0, start - reach)
                passage = passage_words[first:free + len(item) + reach]
                known = set(passage.tolist())
                if sum(map(known.__contains__, item_words)) < least * len(item):  # too few words to reach the score
                    continue
                score, end = aligned(item, passage)
                best = max(best, (score, first + end))
            if best[0] >= least:
                yield item_id, *best


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The benchmark's items in parts of bounded size, without those that have no word."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        words = lower_plain_words(row.text or "")
        if block and size + len(row.text or "") > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        if words:
            block.append((row.item_id, words))
            size += len(row.text)
    if block:
        yield block


def _found_items(documents: DataFrame, items: list[tuple[int, list[bytes]]], least: float,
                 only_first: bool = False) -> Column:
    """The column of items that stand in ``text``, or of the first one found."""
    shared: Broadcast = documents.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf("array<struct<item_id: long, score: double, end_word: long>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(shared.value)
        for texts in batches:
            found = (index.matches(text, least) for text in texts)
            yield pd.Series([[{"item_id": item, "score": score, "end_word": end} for item, score, end in
                              (islice(matches, 1) if only_first else matches)] for matches in found], dtype=object)

    return find("text")


def find_contamination(documents: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """A row for each benchmark item that stands in a document: ``doc_id, item_id, score, end_word``.

    ``score`` is 1 for a full copy; edits and missing parts lower it. ``end_word``
    is the number of words up to the passage's end. Items of one or two words
    count where exactly these words stand. NULL and empty texts hold no item, and
    items without a word stand nowhere. Repeated documents are reported each,
    repeated items once.
    """
    found = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, end_word long")
    for items in _blocks(benchmark):
        matches = F.explode(_found_items(documents, items, least)).alias("m")
        found = found.unionByName(documents.select("doc_id", matches).select("doc_id", "m.*"))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Documents with a NULL or empty ``text`` stay; repeated ones stay or go together.
    """
    for number, items in enumerate(_blocks(benchmark)):
        if number:  # so that a worker holds the items of one block only
            documents = checkpointed(documents)
        documents = documents.where(F.size(_found_items(documents, items, least, only_first=True)) == 0)
    return documents
