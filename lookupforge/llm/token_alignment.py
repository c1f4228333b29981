"""Which tokens of two tokenizers cover the same text, and how often pairs meet.

Both token sequences are intervals over the same bytes. Sorted by start, with
the running maximum of their ends, they fall into groups: a new one begins
where a start reaches that maximum, which is where both tokenizers end a token.
Within a group, tokens whose bytes overlap are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookupforge.llm.batches import by_length
from lookupforge.llm.byte_encoder import encoder, token_bytes
from lookupforge.llm.pieces import read_tokenizer
from lookupforge.session import fresh_folder

#: Pairs that may be broadcast, 24 bytes each; more of them are joined by a shuffle.
MOST_BROADCAST_PAIRS = 5_000_000


class _Tokens:
    """One tokenizer's ids for a list of texts, laid end to end over their bytes."""

    def __init__(self, ids: list[list[int]], sizes: np.ndarray):
        self.counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        self.ids = np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=int(self.counts.sum()))
        self.ends = np.cumsum(sizes[self.ids])
        self.starts = self.ends - sizes[self.ids]


@lru_cache(maxsize=2)
def _tokenizers(definition: str, model: bytes) -> tuple:
    """Both encoders, each with the bytes and sizes of its tokens by id."""
    first = token_bytes(definition)
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    second = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
    sizes = np.zeros(max(first) + 1, dtype=np.int64)
    sizes[list(first)] = list(map(len, first.values()))
    return (encoder(definition, special=False), sizes, pieces, second,
            np.fromiter(map(len, second), dtype=np.int64, count=len(second)))


@lru_cache(maxsize=1)
def _numerals(count: int) -> np.ndarray:
    """Ids below ``count`` as text, followed by a comma, a bar or a semicolon."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(count)], dtype=object)


def _describe(first: _Tokens, second: _Tokens, groups: np.ndarray, order: np.ndarray, texts: int) -> list[str]:
    """Each text's groups, such as ``5,7|12;9|3,4``."""
    ids = np.concatenate([first.ids, second.ids])
    side = np.repeat([0, 1], [len(first.ids), len(second.ids)])
    text = np.concatenate([np.repeat(np.arange(texts), first.counts), np.repeat(np.arange(texts), second.counts)])
    of_token = np.empty(len(ids), dtype=np.int64)
    of_token[order] = groups
    listed = np.lexsort((np.arange(len(ids)), side, of_token))
    mark = np.full(len(ids), 2)
    mark[:-1] = np.where(np.diff(of_token[listed]) > 0, 2, np.diff(side[listed]))
    highest = int(ids.max(initial=0)) + 1
    numerals = _numerals(1 << highest.bit_length())
    words = numerals[mark * (len(numerals) // 3) + ids[listed]].tolist()
    edges = np.searchsorted(text[listed], np.arange(texts + 1))
    return ["".join(words[a:b])[:-1] for a, b in zip(edges, edges[1:])]


def _align(texts: list[str | None], definition: str, model: bytes) -> dict[str, pa.Array]:
    """The columns that ``align_tokens`` adds, for a few texts."""
    encode, sizes, pieces, second_bytes, second_sizes = _tokenizers(definition, model)
    ids_a, ids_b = [], []
    for text, ids in zip(texts, pieces.encode([text or "" for text in texts], num_threads=1)):
        usable = bool(text) and b"".join(map(second_bytes.__getitem__, ids)) == b" " + text.encode()
        ids_a.append(encode(" " + text) if usable else [])
        ids_b.append(ids if usable else [])
    a, b = _Tokens(ids_a, sizes), _Tokens(ids_b, second_sizes)
    starts, ends = np.concatenate([a.starts, b.starts]), np.concatenate([a.ends, b.ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = starts[order][1:] >= reached[:-1]
    groups = np.cumsum(opens)

    # Each first token meets the second tokens from the one over its first byte to the one over its last.
    low = np.searchsorted(b.ends, a.starts, side="right")
    partners = np.searchsorted(b.starts, a.ends, side="left") - low
    offset = np.arange(int(partners.sum())) - np.repeat(np.cumsum(partners) - partners, partners)
    text = np.repeat(np.repeat(np.arange(len(texts)), a.counts), partners)
    width = len(second_sizes)
    pairs = np.repeat(a.ids, partners) * width + b.ids[np.repeat(low, partners) + offset]
    span = len(sizes) * width
    distinct, links = np.unique(text * span + pairs, return_counts=True)
    bounds = np.arange(len(texts) + 1)
    edges = pa.array(np.searchsorted(distinct, bounds * span), pa.int32())
    of_text = np.repeat(np.arange(len(texts)), a.counts)[np.searchsorted(a.starts, starts[order][opens])]
    return {
        "n_a": pa.array(a.counts), "n_b": pa.array(b.counts),
        "n_groups": pa.array(np.bincount(of_text, minlength=len(texts)), pa.int64()),
        "n_links": pa.array(np.bincount(text, minlength=len(texts)), pa.int64()),
        "groups": pa.array(_describe(a, b, groups, order, len(texts)), pa.string()),
        "pairs": pa.ListArray.from_arrays(edges, pa.array(distinct % span)),
        "pair_links": pa.ListArray.from_arrays(edges, pa.array(links, pa.int32())),
    }


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Aligns every whole ``text``, led by a blank, under a byte-level tokenizer (A) and a piece model (B).

    Returns ``doc_id`` and: ``n_a, n_b`` tokens, ``n_groups`` smallest stretches
    where both end a token, ``n_links`` overlapping A-B tokens, ``groups`` (the ids
    of each group, as in ``5,7|12;9|3,4``), and the different id pairs linked:
    ``pairs`` (A id times B's vocabulary size plus B id) with ``pair_links``, how
    often each. Special tokens' strings are ordinary text. A text that is NULL or
    empty, or that B doesn't keep byte for byte, has zeros, an empty string and
    empty arrays. Every row counts, repeated ones and those without an id too;
    other columns are left out.
    """
    spark = documents.sparkSession
    with open(piece_model, "rb") as file:
        shared = spark.sparkContext.broadcast((read_tokenizer(byte_tokenizer), file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_length(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"]}
                                                 | _align(part["text"].to_pylist(), *shared.value))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        align, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "pairs array<long>, pair_links array<int>")


def count_pairs(aligned: DataFrame, second_ids: int) -> DataFrame:
    """How many links hold each id pair over all documents: ``pair, total, best``.

    ``best`` is true for the pairs with the most links of all that share their B
    id. A B id meets at most the other vocabulary's ids, so no group outgrows that.
    """
    totals = (aligned.select(F.explode(F.arrays_zip("pairs", "pair_links")).alias("link"))
              .groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.pair_links").alias("total")))
    most = F.max("total").over(Window.partitionBy(F.col("pair") % second_ids))
    return totals.withColumn("best", F.col("total") == most)


def score_alignments(aligned: DataFrame, piece_model: str) -> DataFrame:
    """``aligned`` with what the whole corpus says about each document's links.

    ``n_best`` counts the links whose pair is the most frequent one of its B id,
    ties included; ``count_sum`` adds up the corpus-wide counts of all its links.
    Both are 0 without links. ``pairs`` and ``pair_links`` are left out, and
    columns ``n_best`` and ``count_sum`` of the input are replaced. The alignment
    is written to the shared folder once and read twice from there. The table of
    pairs grows with the vocabularies, not with the corpus; it is broadcast only
    while it has at most ``MOST_BROADCAST_PAIRS`` rows.
    """
    spark = aligned.sparkSession
    second_ids = sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()
    folder = fresh_folder(spark, "alignment")
    (aligned.drop("n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(f"{folder}/documents"))
    stored = spark.read.parquet(f"{folder}/documents")
    count_pairs(stored, second_ids).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    if pairs.count() <= MOST_BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    links = (stored.select("_row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("link"))
             .select("_row", F.col("link.pairs").alias("pair"), F.col("link.pair_links").cast("long").alias("links")))
    scores = links.join(pairs, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("total")).alias("count_sum"))
    return (stored.drop("pairs", "pair_links").join(scores, "_row", "left").drop("_row")
            .fillna(0, ["n_best", "count_sum"]))
