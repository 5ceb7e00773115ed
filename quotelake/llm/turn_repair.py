"""Finds what is wrong with the turns of conversations and repairs it with the fewest edits.

A sound conversation has an optional system turn, then user and assistant in
turns: its role initials read ``(s?(ua)+)?``. For each length that such a string
can have, the turns are aligned to it by edit distance (Wagner-Fischer). All
these strings end alike, so one table of costs, filled from the end, serves
every length. A simple repair found first bounds the cost: table cells whose
surplus or lack of turns alone would cost more are left out (Ukkonen's band).
Of the cheapest alignments the one with the least audit string is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\f\r"
_ENDS = (".", "!", "?")

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
SCHEMA = (f"conv_id bigint, {', '.join(f'{c} bigint' for c in _COUNTS)}, audit string, "
          "repaired array<struct<role:string,text:string>>")
_ARROW = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()),
                    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


class Turn(NamedTuple):
    """A turn as the alignment sees it: its role's initial, and whether it must go or is cut off."""

    initial: str
    unusable: bool
    cut_off: bool


def _wanted(left: int) -> str:
    """The role initial where ``left`` turns are left of the alternating string."""
    return "a" if left % 2 else "u"


def _kept(turn: Turn, wanted: str) -> int | None:
    """What it costs to use ``turn`` for the role ``wanted``; None if it can't be."""
    if turn.unusable or (wanted == "s" and turn.initial != "s"):
        return None
    return (turn.initial != wanted) * REROLE + turn.cut_off * TRUNCATED


def _simple_repair(turns: list[Turn]) -> int:
    """The cost of a repair without insertions: an upper bound for the best."""
    usable = [t for t in turns if not t.unusable]
    odd = len(usable) % 2
    kept = sum(_kept(t, _wanted(len(usable) - odd - i)) for i, t in enumerate(usable[:len(usable) - odd]))
    return min(DELETE * len(turns), DELETE * (len(turns) - len(usable) + odd) + kept)


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of making ``turns`` sound, and its edits: Keep, Rerole, Delete and Insert by initial.

    Of equally cheap repairs, the one whose edits come first in ASCII order is
    taken. Memory grows with the number of turns times that of the faults.
    """
    n, bound = len(turns), _simple_repair(turns)
    # costs[i][left - low(i)]: the least cost of turning turns[i:] into the last ``left`` roles.
    lows = [max(0, n - i - bound // DELETE) for i in range(n + 1)]
    far = bound + 1
    costs: list[list[int]] = [[]] * (n + 1)

    def cost(i: int, left: int) -> int:
        at = left - lows[i]
        return costs[i][at] if 0 <= at < len(costs[i]) else far

    for i in range(n, -1, -1):
        row: list[int] = []
        for left in range(lows[i], n - i + bound // INSERT + 1):
            best = 0 if i == n and not left else far
            if row and left:
                best = min(best, row[-1] + INSERT)
            if i < n:
                best = min(best, cost(i + 1, left) + DELETE)
                if left and (used := _kept(turns[i], _wanted(left))) is not None:
                    best = min(best, cost(i + 1, left - 1) + used)
            row.append(best)
        costs[i] = row

    def audit(i: int, left: int) -> str:
        """The first in ASCII order of the cheapest edits from there on."""
        edits = []
        while i < n or left:
            now = cost(i, left)
            if i < n and cost(i + 1, left) + DELETE == now:
                edits.append("D")
                i += 1
            elif left and cost(i, left - 1) + INSERT == now:
                edits.append("I")
                left -= 1
            else:
                edits.append("K" if turns[i].initial == _wanted(left) else "R")
                i, left = i + 1, left - 1
        return "".join(edits)

    # Even lengths have no system turn. Odd ones keep one, after deleting all before it.
    ways = [(cost(0, left), "", 0, left) for left in range(0, n + bound // INSERT + 1, 2)]
    for i, turn in enumerate(turns):
        if (used := _kept(turn, "s")) is not None:
            ways += [(DELETE * i + used + cost(i + 1, left), "D" * i + "K", i + 1, left)
                     for left in range(2, n - i + bound // INSERT + 1, 2)]
    least = min(way[0] for way in ways)
    return least, min(start + audit(i, left) for total, start, i, left in ways if total == least)


def _repaired(audit: str, said: list[tuple[str, str]]) -> list[dict[str, str]]:
    out, rows, left = [], iter(said), len(audit) - audit.count("D")
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        out.append({"role": role if edit == "K" else ROLES[_wanted(left)], "text": text})
        left -= 1
    return out


def _report(conv_id: int | None, turns: list[int | None], said: list[tuple[str, str]]) -> dict:
    known, seen, faults = {t for t in turns if t is not None}, set(), []
    for role, text in said:
        shown = text.strip(_SPACE)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen
                      else "" if shown.endswith(_ENDS) else "truncated")
        seen.add((role, text))
    initials = [role[:1] for role, _ in said]
    cost, audit = cheapest_repair([Turn(i, f in ("blank", "duplicate"), f == "truncated")
                                   for i, f in zip(initials, faults, strict=True)])
    return {"conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
            "cost": cost, "audit": audit, "repaired": _repaired(audit, said)}


def repaired_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (``conv_id, turn, role, text``; others ignored).

    ``gaps`` counts turn numbers missing between the first and the last. Each
    turn has one fault at most: ``blank`` (nothing but white space),
    ``duplicate`` (role and text came before) or ``truncated`` (no ``.``, ``!``
    or ``?`` at the end). ``illegal`` counts neighbours whose roles don't follow
    each other. ``expected`` may list conversations (``conv_id``) to report even
    if no turn of them is left.

    Turns stand in the order of ``turn``, nulls first; equal ones by role, then
    text. Null roles and texts count as one space. Rows without a ``conv_id``
    form one conversation. A conversation must fit into a task.
    """
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                            F.coalesce("text", F.lit(" ")).alias("text")).alias("said"))
    if expected is not None:
        rows = rows.union(expected.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType)))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = batch.column("said")
            number, role, text = (c.to_pylist() for c in said.values.flatten())
            ends = pairwise(said.offsets.to_pylist())
            yield pa.RecordBatch.from_pylist([
                _report(conv, number[a:b], list(zip(role[a:b], text[a:b], strict=True)))
                for conv, (a, b) in zip(batch.column("conv_id").to_pylist(), ends, strict=True)], _ARROW)

    return grouped.mapInArrow(run, SCHEMA)


def repair_report(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """``repaired_conversations`` with a digest in place of the turns: ``role:text`` of each, joined by line feeds."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired_conversations(turns, expected).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
