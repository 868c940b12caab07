"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A good conversation is an optional system turn, then user and assistant in turns.
The cheapest edits that lead there form a shortest path over (turns read, last
role written). It is found by auction: every place has a price, which never
exceeds the cost of what remains. A path is extended along an arc that accounts for
its price, and contracted, with a higher price, where there is none. Prices carry
over from later turns to earlier ones, so each turn takes a few steps. In the end
the arcs that account for their prices are those of all cheapest repairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.columns import SPACES

# What has been written last. A conversation may end at START and REPLY.
START, SYSTEM, USER, REPLY = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: REPLY, REPLY: USER}
ROLES = {USER: "user", REPLY: "assistant"}
LEGAL = {"su", "ua", "au"}
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

Arc = tuple[str, int, int, int]  # edit, cost, turns read, state


def arcs(initials: str, faults: list[int], read: int, state: int) -> list[Arc]:
    """Edits that are open at a place, in the order of their initials."""
    out = [("I", INSERT, read, FOLLOWS[state])]
    if read == len(faults):
        return out
    out.insert(0, ("D", DELETE, read + 1, state))
    if faults[read] in (SOUND, TRUNCATED):
        extra = CUT_OFF if faults[read] == TRUNCATED else 0
        if initials[read] == ROLES[FOLLOWS[state]][0]:
            out.append(("K", extra, read + 1, FOLLOWS[state]))
        elif initials[read] == "s" and state == START:
            out.append(("K", extra, read + 1, SYSTEM))
        out.append(("R", REROLE + extra, read + 1, FOLLOWS[state]))
    return out


def prices(initials: str, faults: list[int]) -> list[list[int]]:
    """Cost of the cheapest repair from every place on, by auction."""
    n = len(faults)
    price = [[0] * 4 for _ in range(n + 1)]
    for read in range(n, -1, -1):
        if read < n:
            price[read] = [min(price[read + 1])] * 4
        settled = {START, REPLY} if read == n else set()
        for origin in range(4):
            path = [origin]
            while path and path[-1] not in settled:
                state = path[-1]
                cost, after, to = min((cost + price[after][to], after, to)
                                      for _, cost, after, to in arcs(initials, faults, read, state))
                if price[read][state] < cost:
                    price[read][state] = cost
                    if len(path) > 1:
                        path.pop()
                elif after > read:
                    break
                else:
                    path.append(to)
            settled.update(path)
    return price


def cheapest_edits(initials: str, faults: list[int]) -> tuple[int, str, list[int]]:
    """Cost, initials and written roles of the cheapest repair; the first in the alphabet on ties."""
    price = prices(initials, faults)
    read, state, edits, written = 0, START, [], []
    while read < len(faults) or state not in (START, REPLY):
        edit, _, read, state = next(a for a in arcs(initials, faults, read, state)
                                    if price[read][state] == a[1] + price[a[2]][a[3]])
        edits.append(edit)
        written.append(state)
    return price[0][START], "".join(edits), written


def faults_of(turns: list[tuple[str, str]]) -> list[int]:
    """The first fault of each turn: blank, a copy of an earlier turn, or cut off."""
    seen: set[tuple[str, str]] = set()
    out = []
    for turn in turns:
        text = turn[1].strip(SPACES)
        out.append(BLANK if not text else DUPLICATE if turn in seen else SOUND if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return out


def repaired(turns: list[tuple[str, str]]) -> tuple[dict[str, int | str], list[dict[str, str]]]:
    """Figures of one conversation, and its turns after the cheapest repair."""
    faults, initials = faults_of(turns), "".join((role or " ")[0] for role, _ in turns)
    cost, audit, written = cheapest_edits(initials, faults)
    rest, out = iter(turns), []
    for edit, state in zip(audit, written, strict=True):
        role, text = (ROLES[state], "") if edit == "I" else next(rest)
        if edit != "D":
            out.append({"role": ROLES[state] if edit == "R" else role, "text": text})
    figures = {"blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
               "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit}
    return figures, out


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    Columns: the id; ``gaps`` (turn numbers missing between the first and the
    last); ``blank``, ``duplicate`` and ``truncated`` turns, by their first fault;
    ``illegal`` (neighbours whose roles don't follow each other); ``cost`` and
    ``audit`` of the edits (K keep, R other role, D delete, I insert); and ``turns``,
    an array of ``role`` and ``text``. Keeping a sound turn costs nothing, a
    truncated one 3; another role and an inserted turn without text cost 3; deleting
    costs 4, and blank and duplicate turns must go.

    Turns are taken by number, then role and text; those without a number come
    first. A null role or text counts as one space. Rows with a null id form one
    conversation; other columns are ignored. A conversation is one row of the
    result, so a task holds one conversation at a time.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("bigint").alias("turn"),
                        filled(role_col).alias("role"), filled(text_col).alias("text"))
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def result(kind: pa.DataType, done: list[tuple]) -> pa.RecordBatch:
        keys, found, after = zip(*done, strict=True) if done else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, kind), *(pa.array([f[c] for f in found], pa.int64()) for c in figures),
             pa.array([f["audit"] for f in found], pa.string()), pa.array(after, message)], ["id", *figures, "audit", "turns"])

    def judged(key: object, numbers: list[int | None], messages: list[tuple[str, str]]) -> tuple:
        found, after = repaired(messages)
        known = {n for n in numbers if n is not None}
        return key, found | {"gaps": max(known) - min(known) + 1 - len(known) if known else 0}, after

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, numbers, messages, id_type = None, [], [], pa.int64()
        for batch in batches:
            done, id_type = [], batch.column(0).type
            for i, number, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if messages and i != key:
                    done.append(judged(key, numbers, messages))
                    numbers, messages = [], []
                key = i
                numbers.append(number)
                messages.append((role, text))
            yield result(id_type, done)
        if messages:
            yield result(id_type, [judged(key, numbers, messages)])

    columns = ", ".join(f"{c} bigint" for c in figures)
    return (rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")
            .mapInArrow(run, f"id {kind}, {columns}, audit string, turns array<struct<role:string,text:string>>")
            .withColumnRenamed("id", id_col))
