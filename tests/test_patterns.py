"""Two-step patterns on tables against sequential models, with many blocks per key."""

import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from eventide.operators import patterns as P

ORDER = ["t", "n"]
PAYLOAD = {"n": "n", "t": "t"}


def is_a():
    return F.coalesce(F.col("behave") == "order", F.lit(False))


def is_b():
    return F.coalesce(F.col("behave") == "pay", F.lit(False))


def events(spark, rows):
    return spark.createDataFrame(rows, "key string, t long, n long, behave string")


def fixture_rows():
    # One key: 0 order, 1 view, 2 order, 3 pay, 4 pay, 10 order (times in seconds).
    return [("k", t, i, b) for i, (t, b) in enumerate([(0, "order"), (1, "view"), (2, "order"),
                                                        (3, "pay"), (4, "pay"), (10, "order")])]


def pairs(df, a="t", b="next"):
    return sorted((r[a], r[b]["t"]) for r in df.collect())


def test_order_then_pay_modes(spark):
    df = events(spark, fixture_rows())
    over = P.followed_by(df, ["key"], ORDER, is_a(), is_b(), PAYLOAD).where("next is not null")
    assert pairs(over) == [(0, 3), (2, 3)]
    disjoint = P.followed_by_disjoint(df, ["key"], ORDER, is_a(), is_b(), PAYLOAD)
    assert sorted((r.start.t, r.next.t) for r in disjoint.collect()) == [(0, 3)]
    adjacent = P.adjacent(df, ["key"], ORDER, is_a(), is_b(), PAYLOAD)
    assert pairs(adjacent) == [(2, 3)]
    with_ts = df.withColumn("ts", F.timestamp_seconds("t"))
    matched = P.followed_by(with_ts, ["key"], ORDER, is_a(), is_b(), {"n": "n", "t": "t", "ts": "ts"})
    expired = P.timeouts(matched, "ts", F.col("next.ts"), 3)
    assert sorted((r.t, int(r.timeout_at.timestamp())) for r in expired.collect()) == [(0, 3), (10, 13)]


def test_unkeyed_pairs(spark):
    df = events(spark, [("k", t, t, "x") for t in (1, 2, 3, 4)])
    nxt = P.next_pairs(df, [], ORDER, PAYLOAD).where("next is not null")
    assert pairs(nxt) == [(1, 2), (2, 3), (3, 4)]
    cons = P.consecutive_pairs(df, ORDER, PAYLOAD)
    assert sorted((r.pair_no, r.start.t, r.next.t) for r in cons.collect()) == [(1, 1, 2), (2, 3, 4)]


def models(seq):
    """seq: list of (t, n, behave) in order -> (overlapping, disjoint, adjacent) as (n_a, n_b)."""
    over, disj, adj = set(), set(), set()
    for i, (_, n, b) in enumerate(seq):
        if b == "order":
            nb = next((m for _, m, c in seq[i + 1:] if c == "pay"), None)
            if nb is not None:
                over.add((n, nb))
            if i + 1 < len(seq) and seq[i + 1][2] == "pay":
                adj.add((n, seq[i + 1][1]))
    open_a = None
    for _, n, b in seq:
        if b == "order" and open_a is None:
            open_a = n
        elif b == "pay" and open_a is not None:
            disj.add((open_a, n))
            open_a = None
    return over, disj, adj


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 50),
                          st.sampled_from(["order", "pay", "view", None])), min_size=1, max_size=60))
def test_patterns_equal_sequential_models(spark, raw):
    rows = [(k, t, i, b) for i, (k, t, b) in enumerate(raw)]
    df = events(spark, rows)
    got_over = {(r.n, r.next.n) for r in P.followed_by(df, ["key"], ORDER, is_a(), is_b(), PAYLOAD, blocks=5)
                .where("next is not null").collect()}
    got_disj = {(r.start.n, r.next.n) for r in
                P.followed_by_disjoint(df, ["key"], ORDER, is_a(), is_b(), PAYLOAD, blocks=5).collect()}
    got_adj = {(r.n, r.next.n) for r in P.adjacent(df, ["key"], ORDER, is_a(), is_b(), PAYLOAD, blocks=5).collect()}
    exp_over, exp_disj, exp_adj = set(), set(), set()
    for key in {k for k, _, _, _ in rows}:
        seq = sorted((t, n, b) for k, t, n, b in rows if k == key)
        o, d, a = models(seq)
        exp_over |= o
        exp_disj |= d
        exp_adj |= a
    assert got_over == exp_over
    assert got_disj == exp_disj
    assert got_adj == exp_adj


def test_hot_key_is_split_across_blocks(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.7 else f"u{rng.randint(0, 9)}", rng.randint(0, 10_000), i,
             rng.choice(["order", "pay", "view"])) for i in range(2000)]
    df = events(spark, rows)
    got = {(r.n, r.next.n) for r in P.followed_by(df, ["key"], ORDER, is_a(), is_b(), PAYLOAD, blocks=16)
           .where("next is not null").collect()}
    exp = set()
    for key in {r[0] for r in rows}:
        exp |= models(sorted((t, n, b) for k, t, n, b in rows if k == key))[0]
    assert got == exp


def test_disjoint_pairs_whose_steps_coincide(spark):
    always = F.lit(True)
    rows = [(k, t, t, "x") for k in "uv" for t in (1, 2, 3, 4, 5)]
    found = P.followed_by_disjoint(events(spark, rows), ["key"], ORDER, always, always, PAYLOAD)
    assert sorted((r.key, r.start.t, r.next.t) for r in found.collect()) == [
        (k, a, a + 1) for k in "uv" for a in (1, 3)]


def test_disjoint_pairs_equal_a_sequential_model(spark):
    random.seed(5)
    rows = [(random.choice("uvw"), random.randrange(60), n, random.choice(["a", "b", "ab", "", None])) for n in range(240)]
    expected, waiting = set(), {}
    for key, _, n, kind in sorted(rows, key=lambda r: (r[1], r[2])):
        if key in waiting:
            if "b" in (kind or ""):
                expected.add((waiting.pop(key), n))
        elif "a" in (kind or ""):
            waiting[key] = n
    found = P.followed_by_disjoint(events(spark, rows), ["key"], ORDER, F.col("behave").contains("a"),
                                   F.col("behave").contains("b"), PAYLOAD, blocks=6)
    assert {(r.start.n, r.next.n) for r in found.collect()} == expected
