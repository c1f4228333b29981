"""A minimal acyclic transducer from words to token ids, read from a mapped file.

Words that end alike share their last states. A state's edges say how many
words come before theirs, so walking a word also gives its number, and the
number leads to its ids. The file is mapped into memory, so all workers of a
machine share one copy of it.
"""

from __future__ import annotations

import mmap
import struct
from collections.abc import Mapping, Sequence

import numpy as np

_HEADER = struct.Struct("<5I")


def _minimal_states(words: Sequence[bytes]) -> tuple[list[tuple[bool, tuple[tuple[int, int], ...]]], int]:
    """States ``(ends a word, ((byte, next state), ...))`` and the first one, for sorted words."""
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    known: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}

    def settle(state: tuple[bool, dict[int, int]]) -> int:
        frozen = (state[0], tuple(state[1].items()))
        if frozen not in known:
            known[frozen] = len(states)
            states.append(frozen)
        return known[frozen]

    last, path = b"", [(False, {})]
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        while len(path) > shared + 1:
            done = settle(path.pop())
            path[-1][1][last[len(path) - 1]] = done
        path += [(i == len(word) - 1, {}) for i in range(shared, len(word))]
        last = word
    while len(path) > 1:
        done = settle(path.pop())
        path[-1][1][last[len(path) - 1]] = done
    return states, settle(path[0])


def compile_lexicon(ids: Mapping[str, Sequence[int]]) -> bytes:
    """The lexicon's file: header, labels, word ends, edges, and the ids by word number."""
    words = sorted(word.encode() for word in ids if word)
    states, start = _minimal_states(words)
    below: list[int] = []  # words from each state on; next states come first in the list
    labels, targets, before, first = bytearray(), [], [], [0]
    for ends, edges in states:
        count = int(ends)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            before.append(count)
            count += below[target]
        below.append(count)
        first.append(len(targets))
    outputs = [ids[word.decode()] for word in words]
    offsets = np.cumsum([0, *map(len, outputs)])
    numbers = [first, targets, before, offsets, [i for output in outputs for i in output]]
    return b"".join([_HEADER.pack(start, len(states), len(targets), len(words), int(offsets[-1])),
                     *(np.asarray(part, dtype="<u4").tobytes() for part in numbers),
                     bytes(labels), bytes(ends for ends, _ in states)])


class Lexicon:
    """Reads a compiled lexicon."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self._start, states, edges, words, outputs = _HEADER.unpack_from(self._map)
        view, at, parts = memoryview(self._map), _HEADER.size, []
        for size in (states + 1, edges, edges, words + 1, outputs):
            parts.append(view[at:at + 4 * size].cast("I"))
            at += 4 * size
        self._first, self._targets, self._before, self._offsets, self._ids = parts
        self._labels, self._ends = at, view[at + edges:at + edges + states]

    def get(self, word: str) -> list[int] | None:
        """The word's ids, or None if the lexicon lacks it."""
        state, number, find, labels = self._start, 0, self._map.find, self._labels
        encoded = word.encode()
        for i in range(len(encoded)):
            edge = find(encoded[i:i + 1], labels + self._first[state], labels + self._first[state + 1]) - labels
            if edge < 0:
                return None
            number += self._before[edge]
            state = self._targets[edge]
        if not self._ends[state]:
            return None
        return self._ids[self._offsets[number]:self._offsets[number + 1]].tolist()
