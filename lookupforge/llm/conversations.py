"""Repairs the structure of chat transcripts with the fewest, cheapest edits.

A sound transcript is empty or an optional system turn followed by pairs of a
user and an assistant turn. The repair grammar is in Chomsky normal form: its
nonterminals ``(p, q)`` stand for turns that lead a transcript from state ``p``
to state ``q``, and ``(p, q)`` is ``(p, r) (r, q)``, or a single turn with its
edit. Each span of turns has a cell: for every nonterminal the least pair of
cost and audit. Cells of neighbouring spans combine bottom-up, by span length.

Two facts keep this exact and cheap. A way from ``p`` to ``q`` passes some state
at every boundary, so any one split of a span finds its best repair, not only
all splits together. And audits of equal cost are never beginnings of one
another, since what is added costs something, so the least ones stay least when
others are appended.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Cells = dict[tuple[int, int], tuple[int, str]]

#: Where a turn of a role leads from each state: start, after a system, a user and an assistant turn.
_STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_COMPLETE = (0, 3)
_KEEP, _REROLE, _DELETE, _INSERT, _TRUNCATED = 0, 1, 2, 5, 5
_BLANKS = " \t\n\x0b\x0c\r"
#: One letter says all that a repair needs to know of a turn: its role's initial (or another), by its fault.
_CODES = {"sound": "sua-", "truncated": "SUA_", "blank": "0123", "duplicate": "4567"}
_MEANING = {code: (role, fault) for fault, codes in _CODES.items() for role, code in zip("sua-", codes)}
_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
_OUTPUT_ROWS = 1_000


def _least(candidates: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    cells: Cells = {}
    for states, repair in candidates:
        if states not in cells or repair < cells[states]:
            cells[states] = repair
    return cells


def _combine(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    return _least(((p, q), (cost + more, audit + rest)) for (p, r), (cost, audit) in left.items()
                  for (s, q), (more, rest) in right.items() if r == s)


def _steps(roles: str, cost: int, letter: str) -> Cells:
    return {step: (cost, letter) for role in roles for step in _STEPS.get(role, {}).items()}


def _insertion_closure() -> Cells:
    """The cheapest insertions that lead from each state to each other, where there are no turns."""
    one = {(p, p): (0, "") for p in range(4)} | _steps("ua", _INSERT, "I")
    return reduce(_combine, [one] * 4)


_INSERTIONS = _insertion_closure()


def _turn(code: str) -> Cells:
    """The cells of a single turn, with insertions on both sides."""
    role, fault = _MEANING[code]
    cells = [((p, p), (_DELETE, "D")) for p in range(4)]
    if fault in ("sound", "truncated"):
        more = _TRUNCATED * (fault == "truncated")
        cells += [*_steps(role, _KEEP + more, "K").items(), *_steps("ua", _REROLE + more, "R").items()]
    return _combine(_combine(_INSERTIONS, _least(cells)), _INSERTIONS)


def _span(codes: str) -> Cells:
    """The cells of some turns, from those of their halves."""
    if len(codes) == 1:
        return _turn(codes)
    half = 1 << (len(codes) - 1).bit_length() - 1
    return _combine(*(_short_span(part) if len(part) <= 8 else _span(part) for part in (codes[:half], codes[half:])))


_short_span = lru_cache(maxsize=50_000)(_span)


def cheapest_repair(codes: str) -> tuple[int, str]:
    """The least cost and audit that make a transcript sound; each letter of ``codes`` is a turn."""
    cells = _span(codes) if codes else {(0, 0): (0, "")}
    return min(cells[0, end] for end in _COMPLETE if (0, end) in cells)


def _examine(transcripts: pd.Series) -> pd.DataFrame:
    rows = []
    for codes in transcripts:
        roles = [_MEANING[code][0] for code in codes]
        faults = (sum(map(codes.count, _CODES[fault])) for fault in ("blank", "duplicate", "truncated"))
        rows.append((*faults, sum(pair not in _LEGAL for pair in pairwise(roles)), *cheapest_repair(codes)))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := [*islice(rows, _OUTPUT_ROWS)]:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), schema)],
                                         schema=schema)


def _with_codes(turns: DataFrame) -> DataFrame:
    """``turns`` with ``code``, the letter for a turn's role and its first fault."""
    visible = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_BLANKS))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(visible == "", _CODES["blank"]).when(repeated, _CODES["duplicate"])
             .when(F.right(visible, F.lit(1)).isin(*".!?"), _CODES["sound"]).otherwise(_CODES["truncated"]))
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    return turns.withColumn("code", F.substring(fault, place, F.lit(1)))


def _transcripts(turns: DataFrame) -> DataFrame:
    """Each conversation's codes in order, as one text: ``conv_id, codes``.

    Turns are dealt out by their order, so a very long conversation is read by many
    tasks. Each spells out its part, and only these letters meet.
    """
    order = ["conv_id", "turn", "role", "text"]
    schema = pa.schema([("conv_id", pa.string()), ("part", pa.int32()), ("codes", pa.string())])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        yield from _batches(((conv_id, part, "".join(code for _, code in codes))
                             for conv_id, codes in groupby(_rows(batches), itemgetter(0))), schema)

    parts = (_with_codes(turns).repartitionByRange(*order).sortWithinPartitions(*order)
             .select(F.col("conv_id").cast("string"), "code")
             .mapInArrow(spell, "conv_id string, part int, codes string"))
    in_order = F.array_sort(F.collect_list(F.struct("part", "codes")))
    return (parts.groupBy("conv_id").agg(F.array_join(in_order["codes"], "").alias("codes"))
            .select(F.col("conv_id").cast(turns.schema["conv_id"].dataType), "codes"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how to repair it.

    Turns are taken by ``turn`` (NULL first), equal ones by role, then text. Returns
    ``conv_id`` (NULL is a conversation too) and: ``gaps``, numbers missing between
    the least and the greatest ``turn``; ``blank``, ``duplicate`` and ``truncated``
    turns, each counted by its first fault: no text, role and text seen earlier, no
    full stop, question or exclamation mark at the end; ``illegal``, neighbours
    whose roles can't follow each other; ``cost`` and ``audit`` of the best repair,
    an edit's initial for each step. Keeping a turn is free, giving it another role
    costs 1, deleting it 2, inserting an empty one 5, and not deleting a truncated
    one 5 more. Blank and duplicate turns must go. Of repairs that cost the same,
    the one whose audit comes first in ASCII order is taken.
    """
    turns = conversations.select("conv_id", F.col("turn").cast("long"), "role", "text")
    numbers = turns.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    transcripts = _transcripts(turns).withColumnRenamed("conv_id", "_conv_id")
    examine = F.pandas_udf(_examine, "blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return (numbers.join(transcripts, F.col("conv_id").eqNullSafe(F.col("_conv_id")))
            .select("conv_id", "gaps", examine("codes").alias("found")).select("conv_id", "gaps", "found.*"))


def _edited(audit: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that an audit leaves, changes or inserts: ``turn, role, text``."""
    last = ""
    for edit in audit:
        turn, role, text = (None, None, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[0]
        yield turn, role, text


def apply_repairs(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, position, turn, role, text, digest``.

    ``plans`` comes from ``plan_repairs`` for the same conversations. Inserted turns
    have no ``turn``. ``digest`` is the SHA-256 of the transcript up to this turn,
    lines of ``role:text``; a conversation's last one identifies it. Since a digest
    needs all that comes before, one task reads a conversation, a turn at a time.
    """
    nothing = F.lit(None).cast("string")
    turns = conversations.select("conv_id", F.col("turn").cast("long"), "role", "text", nothing.alias("audit"))
    headed = turns.unionByName(plans.select("conv_id", F.lit(None).cast("long").alias("turn"), nothing.alias("role"),
                                            nothing.alias("text"), "audit"))
    schema = pa.schema([("conv_id", pa.string()), ("position", pa.int64()), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string()), ("digest", pa.string())])

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, of_conversation in groupby(rows, itemgetter(0)):
            audit = next(of_conversation)[-1]
            digest = sha256()
            for position, (turn, role, text) in enumerate(_edited(audit, (row[1:4] for row in of_conversation))):
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield conv_id, position, turn, role, text, digest.hexdigest()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(repaired(_rows(batches)), schema)

    return (headed.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .withColumn("conv_id", F.col("conv_id").cast("string"))
            .mapInArrow(repair, "conv_id string, position long, turn long, role string, text string, digest string")
            .withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType)))
