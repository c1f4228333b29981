"""Personal data in texts, plain or disguised, with its place in the source.

Plain identifiers are found by pattern. To find disguised ones, transducers
rewrite the text step by step (look-alike characters, digits written as
words, "at" and "dot" in place of the signs), each remembering which source
characters an output stands for. The same detectors then run over the
rewritten text, and what they find is mapped back to the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int]
Edit = tuple[int, int, str]

# ---------------------------------------------------------------- detectors

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: Starts at the first digit of a run; later starts in it could only fail again.
_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_emails(text: str) -> list[Span]:
    """Addresses around each ``@``; looking back from it keeps long texts linear."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        if domain and start < at:
            spans.append((start, domain.end()))
        free = domain.end() if domain and start < at else at + 1
        at = text.find("@", free)
    return spans


def find_ips(text: str) -> list[Span]:
    return [m.span() for m in _ADDRESS.finditer(text)
            if all(len(part) < 4 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in m[0].split(".")))]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_cards(text: str) -> list[Span]:
    return [m.span() for m in _CARD.finditer(text)
            if 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19
            and passes_luhn(digits)]


def find_phones(text: str) -> list[Span]:
    return [m.span() for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]


DETECTORS: dict[str, Callable[[str], list[Span]]] = {
    "email": find_emails, "ip": find_ips, "card": find_cards, "phone": find_phones}

# -------------------------------------------------------------- transducers

#: Cyrillic and Greek letters drawn like Latin ones, with the letters they stand for.
LOOK_ALIKES = dict(zip("АВЕЅІЈКМНОРСТУХаеѕіјорсухΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
                       "ABESIJKMHOPCTYXaesijopcyxABEZHIKMNOPTYXo", strict=True))
#: One character for one: look-alikes, full-width ASCII, and the digits of every script.
PLAIN_CHARACTERS = str.maketrans(
    LOOK_ALIKES
    | {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
    | {c: str(unicodedata.decimal(c)) for c in map(chr, range(0x80, 0x20000)) if c.isdecimal()})
_DISGUISED_CHARACTERS = frozenset(map(chr, PLAIN_CHARACTERS))
_INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]")

#: Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {word: str(digit) for digit, words in enumerate((
    "zero null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres",
    "four vier quatre cuatro", "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete",
    "eight acht huit ocho", "nine neun neuf nueve")) for word in words.split()}
#: Last labels that make "name at host dot com" an address rather than a sentence.
COMMON_ENDINGS = "com org net edu gov info io co uk us eu de fr es it nl ch at ca au"

_DOT = r"(?:\s{0,3}[(\[{<]\s?(?:dot|\.)\s?[)\]}>]\s{0,3}|\s{1,3}dot\s{1,3})"
_TOKEN = rf"(?:[0-9]+|{'|'.join(sorted(DIGIT_WORDS, key=len, reverse=True))})"
_SPELLED = re.compile(rf"(?<!\w)(?:plus[ -])?{_TOKEN}(?:(?:[ -]|{_DOT}){_TOKEN}){{3,}}(?!\w)", re.I)
_SPELLED_PART = re.compile(rf"(?P<dot>{_DOT})|(?P<gap>[ -])|(?P<token>[0-9]+|[^\W\d_]+)", re.I)
#: A domain has 127 labels at most, two of which the patterns below name themselves.
_LABEL, _MORE_LABELS = r"[A-Za-z0-9-]{1,63}", "{0,125}"
#: Longest stretch that a name's 64 characters take when half of them are dots written as " (dot) ".
_NAME_REACH = 32 * 8
_BRACKETED_AT = re.compile(
    rf"\s{{0,3}}[(\[{{<]\s?(?:at|@)\s?[)\]}}>]\s{{0,3}}(?={_LABEL}(?:(?:\.|{_DOT}){_LABEL})+)", re.I)
_SPOKEN_AT = re.compile(
    rf"\s{{1,3}}(?:at|@)\s{{1,3}}(?={_LABEL}(?:(?:\.|{_DOT}){_LABEL}){_MORE_LABELS}{_DOT}"
    rf"(?:{'|'.join(COMMON_ENDINGS.split())})(?!\w))", re.I)
#: The sign itself is no word of a sentence, so any last label of letters will do.
_SPACED_AT = re.compile(rf"\s{{1,3}}@\s{{1,3}}(?={_LABEL}(?:(?:\.|{_DOT}){_LABEL}){_MORE_LABELS}\.[A-Za-z]{{2,63}}(?!\w))", re.I)
_DOTTED_DOMAIN = re.compile(rf"{_LABEL}(?:(?:\.|{_DOT}){_LABEL})+", re.I)
_DOTTED_NAME = re.compile(rf"[A-Za-z0-9._%+-]+(?:{_DOT}[A-Za-z0-9._%+-]+)*\Z", re.I)
_DOT_SIGN = re.compile(_DOT, re.I)

# Cheap tests that let most texts skip the patterns above.
_BRACKETED_SIGN = re.compile(r"[(\[{<]\s?(?:at|dot|@|\.)", re.I)
_SIGN_APART = re.compile(r"@\s")
_WORD = re.compile(r"\w+")
_WORD_CODES = {word: 2 for word in (*DIGIT_WORDS, "dot", "plus")}
_NEAR_SPELLED_DIGIT = re.compile(b"\2[\1\2]|\1\2")


def _may_spell_digits(text: str) -> bool:
    """Whether a spelled digit stands beside a number or another one, whatever signs are around them."""
    words = _WORD.findall(text.lower())
    return bool(_NEAR_SPELLED_DIGIT.search(bytes([_WORD_CODES.get(word) or word.isdigit() for word in words])))


def drop_invisible(text: str) -> Iterator[Edit]:
    for m in _INVISIBLE.finditer(text):
        yield m.start(), m.end(), ""


def write_digits(text: str) -> Iterator[Edit]:
    """Digits for runs of four or more spelled or mixed digits, "." for a spoken dot."""
    for run in _SPELLED.finditer(text):
        parts = list(_SPELLED_PART.finditer(run[0]))
        spelled = [m["token"] is not None and not m["token"].isdigit() for m in parts]
        for i, m in enumerate(parts):
            if m["dot"]:
                new = "."
            elif m["gap"]:
                new = "" if spelled[i - 1] or spelled[i + 1] else m[0]
            else:
                new = "+" if m[0].lower() == "plus" else DIGIT_WORDS.get(m[0].lower(), m[0])
            if new != m[0]:
                yield run.start() + m.start(), run.start() + m.end(), new


def write_signs(text: str) -> Iterator[Edit]:
    """``@`` and ``.`` where an address is written out, as in "ada (at) host dot org"."""
    free = 0
    marks = sorted({m.span() for p in (_BRACKETED_AT, _SPOKEN_AT, _SPACED_AT) for m in p.finditer(text)})
    for start, end in marks:
        window = max(free, start - _NAME_REACH)
        name = _DOTTED_NAME.search(text, window, start)
        if start < free or not name:
            continue
        domain = _DOTTED_DOMAIN.match(text, end)
        yield from ((*m.span(), ".") for m in _DOT_SIGN.finditer(text, name.start(), start))
        yield start, end, "@"
        yield from ((*m.span(), ".") for m in _DOT_SIGN.finditer(text, end, domain.end()))
        free = domain.end()


#: In their order, each with a test for texts that it may change.
TRANSDUCERS: list[tuple[Callable[[str], Iterator[Edit]], Callable[[str], object]]] = [
    (drop_invisible, lambda text: not text.isascii()),
    (write_digits, lambda text: _BRACKETED_SIGN.search(text) or _may_spell_digits(text)),
    (write_signs, lambda text: _BRACKETED_SIGN.search(text) or _SIGN_APART.search(text) or "dot" in text.lower()),
]


class Rewritten:
    """A text after edits, able to say which source characters a span stands for."""

    def __init__(self, source: str, edits: list[Edit]):
        pieces, self._out, self._edits, size, free = [], [], edits, 0, 0
        for start, end, new in edits:
            pieces += source[free:start], new
            size += start - free
            self._out.append((size, size + len(new)))
            size += len(new)
            free = end
        self.text = "".join([*pieces, source[free:]])

    def _source(self, position: int) -> Span:
        """Where the character at ``position`` comes from."""
        i = bisect_right(self._out, (position, len(self.text))) - 1
        while i >= 0 and self._out[i][0] == self._out[i][1] > position:
            i -= 1
        if i < 0:
            return position, position + 1
        (_, out_end), (start, end, _) = self._out[i], self._edits[i]
        if position < out_end:
            return start, end
        return end + position - out_end, end + position - out_end + 1

    def source_span(self, span: Span) -> Span:
        return self._source(span[0])[0], self._source(span[1] - 1)[1]


def disguised(text: str, plain: list[Span]) -> dict[str, list[Span]]:
    """Source spans by kind that only the rewritten text shows, apart from ``plain`` ones."""
    rewritten = text
    if not text.isascii() and not _DISGUISED_CHARACTERS.isdisjoint(set(text)):
        rewritten = text.translate(PLAIN_CHARACTERS)
    steps = []
    for transducer, needed in TRANSDUCERS:
        if needed(rewritten) and (edits := list(transducer(rewritten))):
            steps.append(Rewritten(rewritten, edits))
            rewritten = steps[-1].text
    if rewritten == text:
        return {}
    found: dict[str, list[Span]] = {}
    for kind, detect in DETECTORS.items():
        for span in detect(rewritten):
            for step in reversed(steps):
                span = step.source_span(span)
            if not any(span[0] < end and start < span[1] for start, end in plain):
                found.setdefault(kind, []).append(span)
    return found


# ---------------------------------------------------------------- DataFrames

def _joined(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in DETECTORS
                    for start, end in sorted(spans.get(kind, ())))


def _find(text: str | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain and disguised spans of a text by kind."""
    text = text or ""
    plain = {kind: detect(text) for kind, detect in DETECTORS.items()}
    return plain, disguised(text, [span for spans in plain.values() for span in spans])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Identifiers in every row's whole ``text``; a NULL text is an empty one.

    Returns ``doc_id``, the number of plain spans of each kind, ``base_sha256``
    (hash of the plain spans), ``spans`` (all spans as ``kind:start:end``, in
    code points, end exclusive) and ``n_disguised``. Other columns are ignored
    and repeated rows are reported each.
    """
    columns = [*(f"n_{kind}" for kind in DETECTORS), "base_sha256", "spans", "n_disguised"]

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                  "spans string, n_disguised long")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for plain, hidden in map(_find, texts):
            both = {kind: plain[kind] + hidden.get(kind, []) for kind in DETECTORS}
            rows.append((*map(len, plain.values()),
                         hashlib.sha256(_joined(plain).encode()).hexdigest(),
                         _joined(both), sum(map(len, hidden.values()))))
        return pd.DataFrame(rows, columns=columns)

    return documents.select("doc_id", found("text").alias("p")).select("doc_id", "p.*")


def masked(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind, as in ``[EMAIL]``."""
    if text is None:
        return None
    pieces, free = [], 0
    spans = sorted((start, -end, kind) for found in _find(text)
                   for kind, own in found.items() for start, end in own)
    for start, end, kind in spans:
        if start >= free:
            pieces += text[free:start], f"[{kind.upper()}]"
        free = max(free, -end)
    return "".join([*pieces, text[free:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """All rows and columns with identifiers masked in ``text``; NULL stays NULL.

    ``n_chars`` follows the new text where the table has that column.
    """
    mask = F.pandas_udf(lambda texts: texts.map(masked), "string")
    out = documents.withColumn("text", mask("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in out.columns else out
