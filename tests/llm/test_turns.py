"""Repair of conversations against every possible repair of short ones. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from eventide.llm.turns import cheapest_edits, conversation_digests, repair_conversations

COST = {"K": 0, "R": 2, "D": 3, "I": 2}


def all_searched(turns):
    """Least (cost, initials), by trying edits in that order until a conversation is well-formed."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if len(roles) > len(turns) + 2:
            continue
        steps = [("I", r, 0) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            steps += [("D", "", 1)]
            if fault not in ("blank", "duplicate"):
                steps += [("K", (role or "?")[0], 1), ("R", "u", 1), ("R", "a", 1)]
        for kind, role, used in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                extra = kind in "KR" and turns[at][1] == "truncated"
                heapq.heappush(queue, (cost + COST[kind] + extra, audit + kind, at + used, roles + role))


def audit_of(edits):
    cost = sum(COST[k[0]] + (k in ("Keep", "Rerole") and t[1] == "truncated") for k, _, t in edits)
    return cost, "".join(k[0] for k, _, _ in edits)


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_edits_equal_full_search(seed):
    rng = random.Random(seed)
    for _ in range(250):
        roles = rng.choice([["user"], ["user", "assistant"], ["system", "user", "assistant", " ", None], ["assistant", "system"]])
        turns = [(rng.choice(roles), rng.choice([None, None, None, "truncated", "blank", "duplicate"]))
                 for _ in range(rng.randrange(8))]
        assert audit_of(list(cheapest_edits(iter(turns)))) == all_searched(turns), turns


def test_edits_come_while_turns_are_read():
    read = []
    def turns():
        for i in range(10_000):
            read.append(i)
            yield ("user", "assistant")[i % 2], None if i % 7 else "duplicate"
    ahead = [len(read) - i for i, _ in enumerate(cheapest_edits(turns()))]
    assert max(ahead) < 20


def test_long_undecided_conversation():
    edits = list(cheapest_edits(("user", None) for _ in range(20_000)))
    assert sum(t is not None for _, _, t in edits) == 20_000


def test_conversations(spark):
    rows = [(1, 0, "user", "Hi.", 1), (1, 1, "assistant", "Hello!", 1), (1, 1, "assistant", "Hello!", 1),
            (1, 5, "user", "Cut off", 1), (2, None, None, "No role.", 1), (2, 3, "system", None, 1),
            (3, 0, "assistant", " \t", 1), (None, 0, "user", "x" * 100_000 + ".", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int").repartition(3)
    edits = repair_conversations(turns)
    found = {r[0]: tuple(r)[1:] for r in conversation_digests(edits).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == (3, 0, 1, 1, 1, 6, "KKDD", sha("user:Hi.\nassistant:Hello!"))
    assert found[2] == (0, 1, 0, 0, 1, 6, "DD", sha(""))
    assert found[3] == (0, 1, 0, 0, 0, 3, "D", sha(""))
    assert found[None][:7] == (0, 0, 0, 0, 0, 2, "KI")
    assert conversation_digests(repair_conversations(turns.where("conv_id = 9"))).count() == 0
