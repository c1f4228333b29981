"""Exact tokenization piece by piece, so that repeated words are encoded once.

Byte-level tokenizers split a text before they merge anything, and a blank
followed by something visible always begins a new part. Encoding what lies
between such blanks gives the same ids as encoding the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Splits before each blank that something visible follows; the same in Java and Python.
PIECE_STARTS = r"(?= \S)"
_PIECE_STARTS = re.compile(PIECE_STARTS)
_WHOLE = re.compile(r"(?!)")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Where the tokenizer always splits within a piece: after a word, and after a single line end.
_WORD_EDGES = re.compile(rf"(?<=[{_LETTERS}])(?=[\x00-@\[-`{{-\x7f])|(?<=\S\n)(?=\S)")
_WORD = re.compile(rf" ?[{_LETTERS}]+")


def _byte_characters() -> dict[int, str]:
    """The characters that byte-level vocabularies write for bytes.

    Visible ones stand for themselves, the others for characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in visible)
    return {byte: chr(256 + i) for i, byte in enumerate(others)}


_BYTE_CHARACTERS = _byte_characters()
_CHARACTER_BYTES = {ord(character): byte for byte, character in _BYTE_CHARACTERS.items()}


def character_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for."""
    return token.translate(_CHARACTER_BYTES).encode("latin-1")


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def tokenizer(definition: str) -> Tokenizer:
    """A worker's tokenizer, without truncation or padding."""
    loaded = Tokenizer.from_str(definition)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


@lru_cache(maxsize=4)
def _splits(definition: str) -> bool:
    """Whether a tokenizer splits texts in the way that this module relies on."""
    parts = json.loads(definition)
    step = parts.get("pre_tokenizer") or {}
    return (parts.get("normalizer") is None and step.get("type") == "ByteLevel"
            and not step.get("add_prefix_space") and step.get("use_regex", True)
            and not any(" " in token["content"] or token["lstrip"] or token["rstrip"] or token["single_word"]
                        for token in parts.get("added_tokens", ())))


def splitter(definition: str) -> Callable[[str], list[str]]:
    """Splits a text where its tokens may be joined; not at all for other tokenizers."""
    return (_PIECE_STARTS if _splits(definition) else _WHOLE).split


class PieceCache(dict):
    """What ``value`` makes of each piece's token ids, worked out when first asked for.

    A piece of several words is put together from its parts, so ``value`` must
    give lengths or bytes. ``known`` may have
    the ids of some pieces. Bounded: the cache starts anew when full, and long
    pieces aren't kept.
    """

    def __init__(self, definition: str, value: Callable[[Sequence[int]], Any],
                 known: Callable[[str], Sequence[int] | None] = lambda piece: None,
                 most: int = 1_000_000, longest: int = 64):
        super().__init__()
        self._encode, self._merge = tokenizer(definition).encode, tokenizer(definition).model.tokenize
        self._value, self._known, self._most, self._longest = value, known, most, longest
        self._splits = _splits(definition)
        self._added = [token.content for token in tokenizer(definition).get_added_tokens_decoder().values()]

    def _new(self, piece: str) -> Any:
        if self._splits and not any(added in piece for added in self._added):
            if _WORD.fullmatch(piece):
                ids = self._known(piece)
                if ids is None:  # a single word needs no more than merging
                    characters = piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                    ids = [token.id for token in self._merge(characters)]
                return self._value(ids)
            parts = _WORD_EDGES.split(piece)
            if len(parts) > 1:
                values = [*map(self.__getitem__, parts)]
                return b"".join(values) if isinstance(values[0], bytes) else sum(values)
        ids = self._known(piece)
        return self._value(self._encode(piece, add_special_tokens=False).ids if ids is None else ids)

    def __missing__(self, piece: str) -> Any:
        value = self._new(piece)
        if len(piece) <= self._longest:
            if len(self) >= self._most:
                self.clear()
            self[piece] = value
        return value


def frequent_pieces(documents: DataFrame, count: int = 10_000, tracked: int = 20_000) -> list[str]:
    """The pieces that all documents hold most often, at most ``count``.

    Every task counts into a sketch of ``tracked`` pieces. Only sketches are
    shuffled; they meet in groups first, so no task merges one from each task.
    """
    sketches = (documents.select(F.explode(F.split("text", PIECE_STARTS)).alias("piece"))
                .where(F.length("piece") <= 64)
                .groupBy((F.spark_partition_id() % 16).alias("part"))
                .agg(F.expr(f"approx_top_k_accumulate(piece, {tracked})").alias("sketch")))
    # Grouped by a constant, an empty corpus gives no row; without a key the merge would fail.
    top = (sketches.groupBy(F.lit("all")).agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"))
           .select(F.expr(f"approx_top_k_estimate(sketch, {count})").alias("top")).first())
    return [row.item for row in top.top] if top else []
