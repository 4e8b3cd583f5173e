"""Repairs the turn structure of conversations: finds faults, then mends roles at least cost.

A sound conversation reads ``user, assistant`` again and again, after one ``system``
turn at most. Its roles are aligned with every feasible length of that pattern, and the
cheapest list of edits wins. The edits, one letter each:

* ``K`` keep a turn (0), ``R`` give it the role user or assistant (2),
* ``D`` delete it (3; blank and repeated turns must go),
* ``I`` insert an empty user or assistant turn (2).

A truncated turn that stays costs 1 more. Of equally cheap lists the first in
alphabetical order is taken, so results never depend on the run.
"""

from __future__ import annotations

from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = ("user", "assistant")
SOUND_PAIRS = {"su", "ua", "au"}
SPACES = " \t\n\x0b\f\r"
FAR = 1 << 29

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TURNS = "array<struct<role: string, text: string>>"


def first_guess(roles: str, faults: str) -> int:
    """Cost of a sound conversation found in one pass; the best alignment costs no more."""
    cost, system, placed = 0, False, 0
    for role, fault in zip(roles, faults):
        if fault == "x":
            cost += DELETE
            continue
        cost += TRUNCATED * (fault == "t")
        if role == "s" and not system and not placed:
            system = True
        elif role == "ua"[placed % 2]:
            placed += 1
        elif role in "ua":
            cost += INSERT
            placed += 2
        else:
            cost += REROLE
            placed += 1
    return cost + INSERT * (2 if system and not placed else placed % 2)


class Alignment:
    """Least costs of turning the turns from ``i`` on into the last ``m`` roles of the pattern.

    ``roles`` holds an initial per turn, ``faults`` an ``x`` for turns that must go and a
    ``t`` for truncated ones. All lengths of the pattern end alike, so one table serves
    them all; a second one is for odd lengths whose leading system turn is still to come.

    The band: cells that take more deletions or insertions than the first guess can pay
    for are left out. Column ``w`` of row ``i`` stands for ``m = left[i] + w - deletions``,
    where ``left`` counts the turns that may stay. Every ``step``-th row is kept, and the
    rows between are worked out again when the edits are read, so a long conversation
    needs little memory.
    """

    def __init__(self, roles: str, faults: str):
        self.roles, self.faults = roles, faults
        stays = np.array([f != "x" for f in faults], np.int64)
        self.left = np.append(np.cumsum(stays[::-1])[::-1], 0)
        spare = first_guess(roles, faults) - DELETE * int((1 - stays).sum())
        self.deletions = spare // DELETE
        self.columns = np.arange(self.deletions + spare // INSERT + 1)
        self.step = isqrt(len(roles)) + 1
        m = self.lengths(len(roles))
        row = np.where(m >= 0, INSERT * m, FAR), np.full(len(m), FAR)
        self.kept, self.block = {len(roles): row}, {}
        for i in range(len(roles) - 1, -1, -1):
            row = self._before(i, row)
            if i % self.step == 0:
                self.kept[i] = row

    def lengths(self, i: int) -> np.ndarray:
        return self.columns + (self.left[i] - self.deletions)

    def _fits(self, i: int, m: np.ndarray) -> np.ndarray:
        """Whether turn ``i`` has the first of the last ``m`` roles already."""
        return (self.roles[i] == np.where(m % 2 == 0, "u", "a")) & (m > 0)

    def _leads(self, i: int, m: np.ndarray) -> np.ndarray:
        """Whether turn ``i`` can be the system turn before ``m - 1`` more."""
        return (m > 2) & (m % 2 == 1) & (self.roles[i] == "s")

    def _before(self, i: int, after: tuple) -> tuple:
        """Row ``i`` of both tables from the row after it."""
        rest, waiting = after
        if self.faults[i] == "x":
            return np.minimum(rest + DELETE, FAR), np.minimum(waiting + DELETE, FAR)
        m, extra = self.lengths(i), TRUNCATED * (self.faults[i] == "t")
        stay = np.where(m > 0, rest + np.where(self._fits(i, m), extra, extra + REROLE), FAR)
        best = np.minimum(stay, np.append(rest[1:], FAR) + DELETE)
        rise = INSERT * self.columns
        best = np.minimum.accumulate(best - rise) + rise
        wait = np.minimum(np.append(waiting[1:], FAR) + DELETE, np.where(self._leads(i, m), rest + extra, FAR))
        return np.where(m >= 0, np.minimum(best, FAR), FAR), np.minimum(wait, FAR)

    def _row(self, i: int) -> tuple:
        if i in self.kept:
            return self.kept[i]
        if i not in self.block:
            top = min(len(self.roles), (i // self.step + 1) * self.step)
            self.block, row = {}, self.kept[top]
            for k in range(top - 1, i - 1, -1):
                row = self.block[k] = self._before(k, row)
        return self.block[i]

    def audit(self) -> tuple[int, str]:
        """The least cost, and the first in alphabetical order of all edits of that cost.

        All lengths of least cost are followed at once. Each step takes the first letter
        that one of them allows and leaves the others behind.
        """
        rest, waiting = self._row(0)
        rest = np.where(self.lengths(0) % 2 == 0, rest, FAR)
        cost = due = int(min(rest.min(), waiting.min()))
        on, wait, i, out = rest == cost, waiting == cost, 0, []
        while i < len(self.roles) or due:
            if i < len(self.roles):
                rest, waiting = self._row(i + 1)
                moved = [x if self.faults[i] == "x" else np.append(False, x[:-1]) for x in (on, wait)]
                gone = moved[0] & (rest == due - DELETE), moved[1] & (waiting == due - DELETE)
                if gone[0].any() or gone[1].any():
                    (on, wait), i, due = gone, i + 1, due - DELETE
                    out.append("D")
                    continue
            put = np.append(on[1:], False) & (self._row(i)[0] == due - INSERT)
            if put.any():
                on, wait, due = put, np.zeros_like(wait), due - INSERT
                out.append("I")
                continue
            m, due = self.lengths(i), due - TRUNCATED * (self.faults[i] == "t")
            keep = ((on & self._fits(i, m)) | (wait & self._leads(i, m))) & (rest == due)
            out.append("K" if keep.any() else "R")
            if out[-1] == "R":
                due -= REROLE
                keep = on & (m > 0) & (rest == due)
            on, wait, i = keep, np.zeros_like(wait), i + 1
        return cost, "".join(out)


@lru_cache(maxsize=50_000)
def edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the edits; short conversations repeat the same few cases."""
    return Alignment(roles, faults).audit()


def applied(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The turns (role, text) after the edits."""
    system = (len(letters) - letters.count("D")) % 2
    out, rows = [], iter(turns)
    for letter in letters:
        role, text = (None, "") if letter == "I" else next(rows)
        if letter != "D":
            out.append((role if letter == "K" else ROLES[(len(out) - system) % 2], text))
    return out


def report(rows: list[dict]) -> tuple:
    """Counts of faults, cost, edits and mended turns of one conversation."""
    numbers = {r["turn"] for r in rows} - {None}
    turns = [(r["role"] or "", r["text"] or "") for r in rows]
    faults, seen, counts = "", set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for turn in turns:
        end = turn[1].rstrip(SPACES)[-1:]
        fault = "blank" if not end else "duplicate" if turn in seen else "truncated" if end not in ".!?" else None
        if fault:
            counts[fault] += 1
        faults += {None: " ", "truncated": "t"}.get(fault, "x")
        seen.add(turn)
    first = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(first, first[1:]))
    cost, letters = edits("".join(r if r in ("s", "u", "a") else "-" for r in first), faults)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *counts.values(), illegal, cost, letters, applied(turns, letters)


def _mended(conversations: pa.Array) -> pa.Array:
    found = [report(rows or []) for rows in conversations.to_pylist()]
    *plain, turns = zip(*found) if found else [()] * (len(COUNTS) + 2)
    pair = pa.struct([("role", pa.string()), ("text", pa.string())])
    turns = pa.array([[{"role": r, "text": t} for r, t in own] for own in turns], pa.list_(pair))
    kinds = [pa.int64()] * len(COUNTS) + [pa.string()]
    return pa.StructArray.from_arrays([*map(pa.array, plain, kinds), turns], names=[*COUNTS, "audit", "turns"])


def grouped(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation with ``turns``: its rows (turn, role, text) by turn, nulls first.

    Rows that share a turn number are ordered by role and text. A conversation is read as
    a whole in the end, so it must fit in a task.
    """
    row = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")
    return rows.groupBy(conversation).agg(F.sort_array(F.collect_list(row)).alias("turns"))


def with_repair(conversations: DataFrame, turns: str = "turns") -> DataFrame:
    """Add a report on each conversation, and ``repaired``, its mended turns (role, text).

    ``turns`` holds (turn, role, text) in order. The report's columns:

    * ``gaps``: turn numbers missing between the first and the last; null numbers are ignored;
    * ``blank``, ``duplicate`` (role and text as in an earlier turn), ``truncated`` (no end
      of a sentence): turns by their first fault;
    * ``illegal``: neighbours whose roles do not follow each other;
    * ``cost`` and ``audit``: the edits, as described for this module.

    Null texts and roles count as empty. Without turns all counts are 0 and the audit is
    empty. Columns of these names are replaced.
    """
    mended = F.arrow_udf(_mended, ", ".join(f"{c} long" for c in COUNTS) + f", audit string, turns {TURNS}")
    out = conversations.withColumn("_mended", mended(F.col(turns)))
    out = out.withColumns({c: F.col(f"_mended.{c}") for c in (*COUNTS, "audit")})
    return out.withColumn("repaired", F.col("_mended.turns")).drop("_mended")
