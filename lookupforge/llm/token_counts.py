"""Token counts by a two-tier lookup on the map side.

First comes a compact table with the lengths of the pieces that the corpus
holds most often, broadcast once. What it lacks is encoded once a worker and
remembered there. No piece is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookupforge.llm.pieces import PieceCache, frequent_pieces, read_tokenizer, splitter


@lru_cache(maxsize=2)
def _token_counts(definition: str) -> PieceCache:
    """A process's cache of token counts by piece, kept from task to task."""
    return PieceCache(definition, len)


class Lengths(dict):
    """The broadcast table, which asks the worker's cache for what it lacks."""

    def __init__(self, frequent: dict[str, int], unseen: PieceCache):
        super().__init__(frequent)
        self._unseen = unseen

    def __missing__(self, piece: str) -> int:
        return self._unseen[piece]


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Tokens in every row's whole ``text``; a NULL text is an empty one.

    Returns ``doc_id, n_bytes, n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens). Other columns are ignored; repeated rows are counted each.
    """
    context = documents.sparkSession.sparkContext
    definition = read_tokenizer(tokenizer_file)
    frequent = {piece: _token_counts(definition)[piece] for piece in frequent_pieces(documents)}
    shared = context.broadcast((definition, frequent))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        definition, frequent = shared.value
        length, pieces = Lengths(frequent, _token_counts(definition)).__getitem__, splitter(definition)
        for texts in batches:
            yield pd.Series([sum(map(length, pieces(text))) if text else 0 for text in texts], dtype="int64")

    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
