"""Repairing conversations so that roles alternate, at the least cost of edits.

The ways to repair a conversation are paths through a lattice: a node is a turn still to be read and
the role written last, an arc is one edit with its whole-number cost. Prices of the nodes are found
by the auction algorithm for shortest paths: a path grows from its origin along the arc that is
cheapest by cost and the price behind it; where even that arc costs more than the node's own price,
the price rises to it and the path draws back by one node. Origins are taken from the last turn to
the first and a path ends at the first node whose price is final, so each turn costs a few steps,
however long the conversation is. At final prices an arc lies on a cheapest path exactly if it is
tight (its cost is the difference of the prices at its ends), so following the first tight arc in
the order of the edits' letters gives the first of all cheapest repairs.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What keeping a turn without a proper end costs on top.
UNFINISHED = 3
#: Place in the pattern ``(s?(ua)+)?``: before any turn, after the system's, the user's, the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a kept turn leads by its role's initial, and which role a chosen one has at each place.
ONWARD = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
CHOSEN = [USER, USER, ASSISTANT, USER]
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
WHITE = " \t\n\v\f\r"


@cache
def arcs(initial: str | None, unfit: bool, unfinished: bool) -> list[list[tuple[str, int, int, int]]]:
    """For each place in the pattern the edits possible at a turn: letter, cost, turns read, next place.

    ``initial`` is None behind the last turn, where turns can only be inserted.
    """
    out = []
    for place in (START, SYSTEM, USER, ASSISTANT):
        edits = [(INSERT, COSTS[INSERT], 0, CHOSEN[place])]
        if initial is not None:
            edits.append((DELETE, COSTS[DELETE], 1, place))
            extra = UNFINISHED if unfinished else 0
            if not unfit:
                edits.append((REROLE, COSTS[REROLE] + extra, 1, CHOSEN[place]))
                if (initial, place) in ONWARD:
                    edits.append((KEEP, COSTS[KEEP] + extra, 1, ONWARD[initial, place]))
        out.append(sorted(edits))
    return out


def final_prices(steps: list[list[list[tuple[str, int, int, int]]]]) -> list[list[int]]:
    """The least cost from every node to a complete conversation; ``steps`` has the arcs of each turn."""
    end = len(steps) - 1
    price = [[0] * 4 for _ in steps]
    final = [[False] * 4 for _ in steps]
    final[end] = [place in (START, ASSISTANT) for place in range(4)]
    for turn in range(end, -1, -1):
        if turn < end:
            price[turn] = [min(price[turn + 1])] * 4
        for origin in range(4):
            path = [(turn, origin)]
            while not final[path[-1][0]][path[-1][1]]:
                at, place = path[-1]
                best, ahead, onward = min((cost + price[at + read][to], at + read, to) for _, cost, read, to in steps[at][place])
                if price[at][place] < best:
                    price[at][place] = best
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append((ahead, onward))
            for at, place in path:
                final[at][place] = True
    return price


def cheapest_edits(steps: list[list[list[tuple[str, int, int, int]]]]) -> tuple[int, str, list[int]]:
    """Cost and letters of the first cheapest repair, and the place in the pattern after each edit."""
    price = final_prices(steps)
    at, place, letters, places = 0, START, [], []
    while at < len(steps) - 1 or place not in (START, ASSISTANT):
        for letter, cost, read, to in steps[at][place]:
            if price[at][place] == cost + price[at + read][to]:
                letters.append(letter)
                places.append(to)
                at, place = at + read, to
                break
    return price[0][START], "".join(letters), places


def repair(turns: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given in order."""
    seen, steps = set(), []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    said = [(turn["role"] or "", turn["text"] or "") for turn in turns]
    for role, text in said:
        words = text.rstrip(WHITE)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        steps.append(arcs(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    steps.append(arcs(None, False, False))
    cost, audit, places = cheapest_edits(steps)
    left, repaired = iter(said), []
    for letter, place in zip(audit, places):
        role, text = ("", "") if letter == INSERT else next(left)
        if letter != DELETE:
            repaired.append({"role": role if letter == KEEP else ROLE_NAMES[place], "text": text})
    numbers = {turn["turn"] for turn in turns} - {None}
    pairs = zip(said, said[1:])
    return counts | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairs),
        "cost": cost,
        "audit": audit,
        "repaired": repaired,
    }


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``; turns are read by number (nulls first),
    then role and text. Result: ``gaps`` (numbers missing between first and last), ``blank``,
    ``duplicate`` (role and text came before) and ``truncated`` (no full stop, question or exclamation
    mark at the end) turns, each turn counted for the first of these; ``illegal`` (neighbours whose roles
    cannot follow each other), ``cost``, ``audit`` (a letter per edit: Delete, Insert, Keep, Rerole) and
    ``repaired``, an array of role and text. Repaired roles are an optional system turn, then
    user and assistant in turn, or nothing at all. Blank and duplicate turns are always deleted.

    A null role or text counts as empty, rows with a null key are one conversation, repeated rows
    are duplicate turns, an empty table gives no rows, and other columns are ignored. A conversation
    is one row of the result and must fit one.
    """
    fields = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    types = [pa.int64()] * 6 + [pa.string(), pa.list_(turn)]

    def run(batches):
        for batch in batches:
            done = [repair(conversation) for conversation in batch.column(1).to_pylist()]
            columns = [pa.array([one[f] for one in done], kind) for f, kind in zip(fields, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, *fields])

    whole = turns.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    numbers = ", ".join(f"{f} long" for f in fields[:6])
    kind = turns.schema[key].dataType.simpleString()
    return whole.mapInArrow(run, f"`{key}` {kind}, {numbers}, audit string, repaired array<struct<role: string, text: string>>")
