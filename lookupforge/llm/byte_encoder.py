"""A faster encoder for byte-level tokenizers whose ids follow their merges.

It reads the same definition file and gives the same ids. Texts on which its
pattern gives up, such as millions of blanks in a row, go to the tokenizer itself.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

from lookupforge.llm.pieces import character_bytes, tokenizer

#: Byte-level splitting: contractions, letters, digits, other signs and white space.
_PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def token_bytes(definition: str) -> dict[int, bytes]:
    """What each ordinary token of a byte-level vocabulary stands for."""
    added = {token["id"] for token in json.loads(definition).get("added_tokens", ())}
    return {number: character_bytes(token)
            for token, number in tokenizer(definition).get_vocab(with_added_tokens=True).items() if number not in added}


@lru_cache(maxsize=4)
def decoder(definition: str) -> Callable[[Iterable[int]], str]:
    """A function from token ids to their text, special tokens included; unknown ids stand for nothing."""
    added = {token["id"]: token["content"].encode() for token in json.loads(definition).get("added_tokens", ())}
    of_token = defaultdict(bytes, token_bytes(definition) | added)
    return lambda ids: b"".join(map(of_token.__getitem__, ids)).decode("utf-8", "replace")


def _follows_merges(parts: dict) -> bool:
    """Whether the tokenizer is plain byte-level merging, with ids in the order of the merges."""
    model, step = parts["model"], parts.get("pre_tokenizer") or {}
    pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in model.get("merges", ()))
    merged = [model["vocab"][first + second] for first, second in pairs]
    return (parts.get("normalizer") is None and merged == sorted(merged) and step.get("type") == "ByteLevel"
            and not step.get("add_prefix_space") and step.get("use_regex", True) and not model.get("ignore_merges"))


@lru_cache(maxsize=4)
def encoder(definition: str, special: bool = True) -> Callable[[str], list[int]]:
    """A function from a text to its token ids, without added special tokens.

    ``special`` tells whether special tokens' strings inside a text are read as
    those tokens, which is the tokenizer's default, or as ordinary text.
    """
    parts = json.loads(definition)
    exact = Tokenizer.from_str(definition)
    exact.no_truncation()
    exact.no_padding()
    exact.encode_special_tokens = not special

    def encode_exactly(text: str) -> list[int]:
        return exact.encode(text, add_special_tokens=False).ids

    if not _follows_merges(parts):
        return encode_exactly
    ranks = {token: number for number, token in token_bytes(definition).items()}
    added = {token["content"]: token["id"] for token in parts.get("added_tokens", ())}
    fast = tiktoken.Encoding("byte-level", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=added)
    allowed = frozenset(added) if special else frozenset()

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special=allowed, disallowed_special=())
        except ValueError:
            return encode_exactly(text)

    return encode
