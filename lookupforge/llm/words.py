"""Words of a text, as UTF-8 bytes.

Mapping bytes through a table and splitting on white space are single passes
in C, which is what makes whole texts affordable at corpus scale.
"""

from __future__ import annotations

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = _UPPER.lower()
_PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

LOWER_CASE = bytes.maketrans(_UPPER, _LOWER)
LOWER_WORDS_ONLY = bytes.maketrans(_UPPER + _PUNCTUATION, _LOWER + b" " * len(_PUNCTUATION))


def spaced_words(text: str) -> list[bytes]:
    """What stands between blanks, tabs and line ends; other white space belongs to words."""
    return text.encode().split()


def lower_spaced_words(text: str) -> list[bytes]:
    """The same with A-Z in lower case."""
    return text.encode().translate(LOWER_CASE).split()


def lower_plain_words(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(LOWER_WORDS_ONLY).split()
