"""Repair of made-up conversations, compared with a search over all edits."""

import heapq
import random

import pytest

from staylake.llm import repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns, faults):
    """Least cost and, among its edits, the first letters in alphabetical order, with the turns they give."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, letters, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        steps = [(2, "I", i, role, "") for role in repair.ROLES]
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, last, out))
            if faults[i] != "x":
                more = faults[i] == "t"
                steps += [(more, "K", i + 1, role, text), *[(2 + more, "R", i + 1, r, text) for r in repair.ROLES]]
        for price, letter, at, role, text in steps:
            if role[:1] and role[0] in NEXT[last]:
                heapq.heappush(heap, (cost + price, letters + letter, at, role[0], (*out, (role, text))))


@pytest.mark.parametrize("seed", range(4))
def test_edits_are_the_cheapest(seed):
    draw = random.Random(seed)
    for _ in range(300):
        turns = [(draw.choice(["system", *repair.ROLES * 3, "tool", ""]), f"t{i}") for i in range(draw.randint(0, 8))]
        faults = "".join(draw.choice("   xt") for _ in turns)
        cost, letters = repair.edits("".join(r[:1] if r[:1] in ("s", "u", "a") else "-" for r, _ in turns), faults)
        assert (cost, letters, repair.applied(turns, letters)) == cheapest(turns, faults)


def test_long_conversations_align():
    draw = random.Random(5)
    roles = "".join(draw.choice(["ua", "ua", "ua", "u", "a", "-"]) for _ in range(900))
    cost, letters = repair.edits("s" + roles, " " * (len(roles) + 1))
    left = repair.applied([({"s": "system", "u": "user", "a": "assistant"}.get(r, r), "") for r in "s" + roles], letters)
    assert "".join(r[0] for r, _ in left) == "s" + "ua" * (len(left) // 2)
    assert cost == 2 * (letters.count("I") + letters.count("R")) + 3 * letters.count("D")


def test_report(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, 0, "user", "Hi."), (2, 1, "user", " "), (2, 4, "assistant", "Hello. And"), (2, 5, "user", "Hi."),
        (3, None, None, None), (3, None, "assistant", "Yes."),
        (None, 2, "system", "Be kind."), (None, 3, "user", "Hi!"), (None, 3, "user", "Ho!"),
    ]
    frame = spark.createDataFrame([(*r, "kept") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in repair.with_repair(repair.grouped(frame)).collect()}
    report = lambda c: tuple(got[c][n] for n in (*repair.COUNTS, "audit"))
    assert report(1) == (0, 0, 0, 0, 0, 0, "KK")
    assert report(2) == (2, 1, 1, 1, 1, 7, "KDKD")
    assert report(3) == (0, 1, 0, 0, 1, 5, "DIK")
    assert report(None) == (0, 0, 0, 0, 1, 2, "KKR")
    assert [tuple(t) for t in got[None].repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Ho!")]


def test_no_turns(spark):
    none = spark.createDataFrame([(1, []), (2, None)], "id int, turns array<struct<turn: long, role: string, text: string>>")
    assert [tuple(r)[2:] for r in repair.with_repair(none).collect()] == [(0, 0, 0, 0, 0, 0, "", [])] * 2
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair.with_repair(repair.grouped(rows)).collect() == []
