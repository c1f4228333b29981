"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it. The rules are independent, so their
order changes only the cost: a bounded sample is timed, and the rule that
rejects most documents per second spent comes first. A document stops at the
first rule that rejects it, so the costly ones (compressing the text, looking at
each character) only see what the others let pass. A measure that several rules
use is taken once.
"""

from __future__ import annotations

import time
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookupforge.llm.words import spaced_words

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"


class Measured:
    """Measures of one text, each taken when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return spaced_words(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(BLANKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 3-word windows that the text holds at least twice."""
        words = self.words
        windows = Counter(zip(words, words[1:], words[2:]))
        if len(windows) == max(0, len(words) - 2):
            return 0
        total = covered = 0
        for start, window in enumerate(zip(words, words[1:], words[2:])):
            if windows[window] > 1:
                total += start + 3 - max(start, covered)
                covered = start + 3
        return total

    @cached_property
    def n_letters(self) -> int:
        return sum(map(str.isalpha, self.text))

    @cached_property
    def compressed_share(self) -> float:
        """Size after compression over size before; prose takes 0.3 to 0.5, text that repeats itself far less."""
        data = self.text.encode()
        return len(zlib.compress(data, 1)) / max(1, len(data))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measured], bool]


#: A text that either of these rejects is unusable whatever the other rules say.
BASE_RULES = (
    Rule("few_words", lambda m: m.n_words < 50),
    Rule("repeated_words", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule("repeated_lines", lambda m: 3 * m.n_dup_lines > 2 * len(m.lines)),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words),
    Rule("few_letters", lambda m: 10 * m.n_letters < 4 * m.word_chars),
    Rule("repeats_itself", lambda m: m.compressed_share < 0.12),
)


def cheapest_first(documents: DataFrame, rules: Sequence[Rule] = RULES,
                   sample_rows: int = 500, sample_chars: int = 50_000) -> list[Rule]:
    """The rules by documents rejected per second of work, most first.

    Timed on at most ``sample_rows`` texts of at most ``sample_chars`` characters,
    drawn at random from ten times as many rows. Every text is measured anew
    for each rule, so no rule profits from another's work.
    """
    short = documents.select("text").where(F.length("text") <= sample_chars)
    texts = [row.text for row in short.sample(0.1, seed=1).limit(sample_rows).collect()]

    def rejected_per_second(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sum(rule.rejects(Measured(text)) for text in texts)
        return rejected / max(time.perf_counter() - began, 1e-9)

    return sorted(rules, key=rejected_per_second, reverse=True)


def passes(text: Column, rules: Sequence[Rule]) -> Column:
    """True where none of the rules rejects the text; they are tried in order."""
    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        return pd.Series([not any(rule.rejects(measured) for rule in rules)
                          for measured in map(Measured, texts)], dtype=bool)

    return kept(text)


def keep_good(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, with all their columns.

    Needs a ``text`` column. A NULL text counts as empty and fails on its
    number of words. Repeated rows are judged alike, each on its own.
    """
    return documents.where(passes(F.col("text"), cheapest_first(documents, rules)))


def judge(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measures and verdict for every row of ``documents``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``; other columns are ignored. Measures
    are reported for all rows, so the cascade spares only rules with measures of their own.
    """
    others = [rule for rule in cheapest_first(documents, rules) if rule not in BASE_RULES]
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.pandas_udf(", ".join(f"{name} long" for name in counts) + ", base_failed boolean, kept boolean")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for m in map(Measured, texts):
                failed = any(rule.rejects(m) for rule in BASE_RULES)
                rows.append((*(getattr(m, name) for name in counts), failed,
                             not failed and not any(rule.rejects(m) for rule in others)))
            yield pd.DataFrame(rows, columns=[*counts, "base_failed", "kept"])

    return documents.select("doc_id", measured("text").alias("m")).select("doc_id", "m.*")
