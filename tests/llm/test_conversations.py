"""Conversation repair against a search through all repairs. All chat turns are made up for the test."""

import re
from hashlib import sha256
from itertools import product

import pytest

from lookupforge.llm import conversations as c

SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(turns, insertions):
    """Every way to edit ``(initial, fault)`` turns: cost, audit and the initials that result."""
    options = []
    for initial, fault in turns:
        more = 5 if fault == "truncated" else 0
        edits = [(2, "D", "")]
        if fault not in ("blank", "duplicate"):
            edits += [(more, "K", initial), (1 + more, "R", "u"), (1 + more, "R", "a")]
        options.append(edits)
    extra = [[(5 * len(word), "I" * len(word), word) for n in range(insertions + 1)
              for word in map("".join, product("ua", repeat=n))]] * (len(turns) + 1)
    order = [step for pair in zip(extra, options) for step in pair] + extra[-1:]
    for steps in product(*order):
        cost, audit, initials = zip(*steps)
        yield sum(cost), "".join(audit), "".join(initials)


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_no_repair_is_better(length):
    kinds = [code for code in c._MEANING if code not in "1235674"] if length < 3 else "suaUA-0"
    for codes in product(kinds, repeat=length):
        turns = [c._MEANING[code] for code in codes]
        best = min((cost, audit) for cost, audit, initials in all_repairs(turns, 2 if length < 2 else 1)
                   if SOUND.fullmatch(initials))
        assert c.cheapest_repair("".join(codes)) == best, codes


def by_turns(codes):
    """The same least costs and audits, found from the last turn backwards."""
    best = {0: (0, ""), 3: (0, "")}

    def inserted(best):
        for _ in range(4):
            best = c._least([*best.items(), *((p, (best[q][0] + 5, "I" + best[q][1])) for role in "ua"
                                              for p, q in c._STEPS[role].items() if q in best)])
        return best

    best = inserted(best)
    for code in reversed(codes):
        role, fault = c._MEANING[code]
        more = 5 * (fault == "truncated")
        edits = [(q, q, 2, "D") for q in best]
        if fault in ("sound", "truncated"):
            edits += [(p, q, more, "K") for p, q in c._STEPS.get(role, {}).items()]
            edits += [(p, q, 1 + more, "R") for new in "ua" for p, q in c._STEPS[new].items()]
        best = inserted(c._least((p, (best[q][0] + cost, letter + best[q][1]))
                                 for p, q, cost, letter in edits if q in best))
    return best[0]


def test_long_transcripts():
    codes = "sua-UuSaa0uU4uaau" * 150
    for length in (9, 16, 17, 33, 1000, len(codes)):
        assert c.cheapest_repair(codes[:length]) == by_turns(codes[:length])


@pytest.fixture(scope="module")
def chats(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
            (2, 0, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 3, "assistant", "So"),
            (3, None, None, None), (3, 5, "tool", " \n"), (3, 2, "assistant", "One."), (3, 2, "User", "Two."),
            (None, 1, "user", "Lost?"), (4, 7, "user", ""),
            *((5, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(3001))]
    return spark.createDataFrame([(*row, "x") for row in rows],
                                 "conv_id long, turn long, role string, text string, audit string")


def test_faults_costs_and_repaired_turns(spark, chats):
    plans = c.plan_repairs(chats)
    found = {row.conv_id: tuple(row)[1:] for row in plans.collect()}
    assert found == {
        # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 0, 1, 1, 1, 6, "RRDD"), 3: (2, 2, 0, 0, 3, 5, "DRKD"),
        4: (0, 1, 0, 0, 0, 2, "D"), 5: (0, 0, 0, 0, 0, 2, "K" * 3000 + "D"), None: (0, 0, 0, 0, 0, 2, "D")}
    repaired = c.apply_repairs(chats, plans).orderBy("conv_id", "position").collect()
    lines = {}
    for row in repaired:
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
        assert row.position == len(lines[row.conv_id]) - 1
        assert row.digest == sha256("\n".join(lines[row.conv_id]).encode()).hexdigest()
    assert lines[2] == ["user:Be kind.", "assistant:Why?"] and lines[3] == ["user:Two.", "assistant:One."]
    assert set(lines) == {1, 2, 3, 5} and len(lines[5]) == 3000


def test_inserted_turns(spark):
    rows = [(1, turn, "user", f"{turn}.") for turn in range(4)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = chats.select("conv_id").distinct().selectExpr("conv_id", "'KIKIDKI' AS audit")
    assert [(row.turn, row.role, row.text) for row in c.apply_repairs(chats, plans).orderBy("position").collect()] == [
        (0, "user", "0."), (None, "assistant", ""), (1, "user", "1."), (None, "assistant", ""),
        (3, "user", "3."), (None, "assistant", "")]


def test_no_conversations(spark, chats):
    plans = c.plan_repairs(chats.limit(0))
    assert not plans.collect() and not c.apply_repairs(chats.limit(0), plans).collect()
