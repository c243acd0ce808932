"""Repair conversations so that user and assistant take turns, with the cheapest edits.

Turns are read in order, and for every state that a well-formed conversation can be in, only the
cheapest way there survives. Edits are kept as a tree: each points to the one before it, and an
edit that no survivor leads back to is dropped. As soon as all survivors share their first edits,
these are final and are handed on. So a conversation of any length is repaired while little of it
is held, in one pass over turns that Spark has sorted.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = {"u": "user", "a": "assistant"}
INSERT, REROLE, DELETE, CUT_SHORT = 2, 2, 3, 1      # costs; a turn cut short costs extra unless deleted
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
COMPLETE = (START, ASSISTANT)
# What a way that has reached the row's state costs at most beyond one in the column's state,
# whatever follows. A dearer way than that can't become the cheapest.
LEEWAY = [[0, 0, 2, 0],
          [4, 0, 2, 4],
          [5, 2, 0, 2],
          [3, 0, 2, 0]]


class Edit:
    """A node of the tree of edits; ``uses`` counts the edits and survivors that lead back to it."""
    __slots__ = ("before", "uses", "kind", "role", "turn")

    def __init__(self, before, kind, role, turn):
        self.before, self.kind, self.role, self.turn, self.uses = before, kind, role, turn, 0
        if before is not None:
            before.uses += 1


class Way(NamedTuple):
    cost: int
    last: Edit


def _release(edit: Edit) -> None:
    while edit is not None and not edit.uses:
        edit.before, edit = None, edit.before
        if edit is not None:
            edit.uses -= 1


def _path(root: Edit, last: Edit) -> deque:
    """The edits after ``root`` that lead to ``last``, in order."""
    path = deque()
    while last is not root:
        path.appendleft(last)
        last = last.before
    return path


def _insertions() -> dict:
    """For every state, the (roles, state) reached by adding no, one or two turns."""
    found = {}
    for state in range(4):
        found[state] = [("", state)]
        for _ in range(2):
            roles, at = found[state][-1]
            role = "a" if at == USER else "u"
            found[state].append((roles + role, NEXT[at, role]))
    return found


_ADDED = _insertions()


def _choices(initial: str, fault: str | None):
    """(kind, role, cost) of what may be done with a turn."""
    yield "Delete", "", DELETE
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_SHORT if fault == TRUNCATED else 0
        yield "Keep", initial, extra
        for role in ROLES:
            yield "Rerole", role, REROLE + extra


def _options() -> dict:
    """For every role initial and fault, all (state, added roles, kind, role, new state, cost, audit)."""
    found = {}
    for initial in ("s", "u", "a", ""):
        for fault in (None, BLANK, DUPLICATE, TRUNCATED):
            found[initial, fault] = [
                (state, roles, kind, role, at if kind == "Delete" else NEXT[at, role],
                 cost + INSERT * len(roles), "I" * len(roles) + kind[0])
                for state in range(4) for roles, at in _ADDED[state] for kind, role, cost in _choices(initial, fault)
                if kind == "Delete" or (at, role) in NEXT]
    return found


_OPTIONS = _options()


def cheapest_edits(turns: Iterator[tuple]) -> Iterator[tuple]:
    """(kind, new role, turn) of the edits that make ``turns`` well-formed at the least cost, in order.

    ``turns`` are tuples that start with role and fault. Kinds are Keep, Rerole, Delete and Insert
    (turn is None). Among equally cheap edits, those whose initials come first in ASCII order win.
    """
    root = Edit(None, "", "", None)
    # Survivors in the ASCII order of their edits. None begins like another one and goes on: all
    # end with the same turn. So this order, and what is added, decide every tie.
    ways = {START: Way(0, root)}
    root.uses = 1

    waiting = last_left = 0
    for turn in turns:
        best, rank = {}, {state: i for i, state in enumerate(ways)}
        for state, roles, kind, role, to, cost, audit in _OPTIONS[_initial(turn[0]), turn[1]]:
            if state in ways:
                key = (ways[state].cost + cost, rank[state], audit)
                if to not in best or key < best[to][0]:
                    best[to] = key, state, roles, kind, role
        useful = [(to, b) for to, b in best.items()
                  if not any(b[0][0] > other[0][0] + LEEWAY[at][to] for at, other in best.items())]
        after = {}
        for to, (key, state, roles, kind, role) in sorted(useful, key=lambda b: b[1][0][1:]):
            last = ways[state].last
            for added in roles:
                last = Edit(last, "Insert", ROLES[added], None)
            last = Edit(last, kind, turn[0] if kind == "Keep" else ROLES.get(role), turn)
            last.uses += 1
            after[to] = Way(key[0], last)
        for way in ways.values():
            way.last.uses -= 1
            _release(way.last)
        ways = after
        waiting += 1
        # Looking for the branch takes as long as what is held, so it waits until that has doubled.
        if root.uses == 1 and waiting > last_left:
            shared = _path(root, next(iter(ways.values())).last)
            last_left, waiting = len(shared), 0
            for edit in shared:
                if root.uses != 1:
                    break
                root, edit.before = edit, None
                last_left -= 1
                yield edit.kind, edit.role, edit.turn
    ends = [((way.cost + INSERT * len(roles), i, "I" * len(roles)), way, roles)
            for i, (state, way) in enumerate(ways.items()) for roles, at in _ADDED[state] if at in COMPLETE]
    _, way, roles = min(ends, key=lambda e: e[0])
    for edit in _path(root, way.last):
        yield edit.kind, edit.role, edit.turn
    for role in roles:
        yield "Insert", ROLES[role], None


def _initial(role: str | None) -> str:
    return role[0] if role and role[0] in "sua" else ""


# -- on tables -----------------------------------------------------------------------------------

SPACES = " \t\n\x0b\f\r"
EDITS = "conv_id long, no long, edit string, new_role string, turn long, role string, text string, fault string"
DIGESTS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")
OUTPUT_ROWS, OUTPUT_CHARS = 20_000, 8 << 20


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``fault``: the first that a turn has, else NULL.

    ``blank``: no text. ``duplicate``: role and text already occurred in the conversation.
    ``truncated``: the text does not end with a full stop, question mark or exclamation mark.
    """
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(F.coalesce(ending, F.lit("")) == "", BLANK).when(earlier > 1, DUPLICATE)
             .when(~ending.isin(".", "!", "?"), TRUNCATED))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition(
        "conv_id").withColumn("fault", fault)


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    types = {"long": pa.int64(), "string": pa.string()}
    fields = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in schema.split(", "))])
    make = lambda: pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= OUTPUT_ROWS or chars >= OUTPUT_CHARS:
            yield make()
            held, chars = [], 0
    if held:
        yield make()


def _rows(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that turn every conversation of ``turns`` (conv_id, turn, role, text) into
    an optional system turn followed by pairs of a user and an assistant turn, or into nothing.

    One row per edit, numbered by ``no``: Keep, Rerole (to ``new_role``), Delete or Insert (an empty
    turn); with the turn it applies to. Blank and duplicate turns are deleted. Keeping a truncated
    turn costs 1, a new role or turn 2, a deletion 3; ties go to the edits whose initials come
    first. Turns are read by number, NULL first, then by role and text. Roles count by their first
    letter; turns of other roles, or none, get a new one or are deleted. Rows with a NULL conv_id
    are one conversation. Other columns are ignored; an empty table gives no rows.

    The rows of a conversation stay together and in order, for :func:`conversation_digests`.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]

    def repair(batches):
        rows = _rows(batches, ["conv_id", "role", "fault", "turn", "text"])
        edits = ((conv_id, no, kind, role, *((turn[2], turn[0], turn[3], turn[1]) if turn else (None,) * 4))
                    for conv_id, group in groupby(rows, key=lambda r: r[0])
                    for no, (kind, role, turn) in enumerate(cheapest_edits(r[1:] for r in group)))
        yield from _batches(edits, EDITS)

    return with_faults(turns).sortWithinPartitions(*order).mapInArrow(repair, EDITS)


def _digest(conv_id, edits: Iterator[tuple]) -> tuple:
    faults, audit, text = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), [], hashlib.sha256()
    cost = illegal = numbers = written = 0
    first = last = before = None
    for kind, new_role, turn, role, said, fault in edits:
        audit.append(kind[0])
        cost += {"Keep": 0, "Rerole": REROLE, "Delete": DELETE, "Insert": INSERT}[kind]
        if kind != "Delete":
            cost += CUT_SHORT * (fault == TRUNCATED)
            text.update(f"{chr(10) * bool(written)}{new_role}:{said or ''}".encode())
            written += 1
        if kind == "Insert":
            continue
        if fault:
            faults[fault] += 1
        initial = (role or "")[:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
    gaps = last - first + 1 - numbers if numbers else 0
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), text.hexdigest()


def conversation_digests(edits: DataFrame) -> DataFrame:
    """One row for each conversation that :func:`repair_conversations` returned edits for (in its
    order): missing turn numbers, turns by fault, neighbours whose roles may not follow each other,
    the cost and initials of the edits, and the SHA-256 of the repaired ``role:text`` lines."""
    columns = [c.split()[0] for c in EDITS.split(", ") if not c.startswith("no ")]

    def digest(batches):
        groups = groupby(_rows(batches, columns), key=lambda r: r[0])
        yield from _batches((_digest(conv_id, (r[1:] for r in group)) for conv_id, group in groups), DIGESTS)

    return edits.mapInArrow(digest, DIGESTS)
