"""Tokenizers, word counts, the token view and distinct lines."""

from collections import Counter

from pyspark.sql import functions as F

from eventide.functions.tokens import verbatim_tokens, word_tokens
from eventide.operators import text as T
from eventide.plans import text as plans
from eventide.sources.text import read_lines

HAMLET_SHORT = ["Who's there?",
                "I think I hear them. Stand, ho! Who's there?",
                "I think I hear them. Stand, ho! Who's there?"]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_word_tokens_split_on_ascii_non_word(spark):
    df = lines(spark, ["Go, go--GO!", "Été_1 don't Straße", "--", "", None])
    got = [r.t for r in df.select(word_tokens(F.col("value")).alias("t")).collect()]
    assert got == [["go", "go", "go"], ["t", "_1", "don", "t", "stra", "e"], [], [], None]


def test_verbatim_tokens_follow_java_split(spark):
    df = lines(spark, [" a  b  ", "", "  ", "a\tb c", None])
    got = [r.t for r in df.select(verbatim_tokens(F.col("value")).alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb", "c"], None]


def test_verbatim_counts_of_short_lines(spark):
    counts = {r.word: r["count"] for r in T.verbatim_word_counts(lines(spark, HAMLET_SHORT)).collect()}
    assert counts["I"] == 4 and counts["Who's"] == 3 and counts["there?"] == 3
    assert all(counts[w] == 2 for w in ["think", "hear", "them.", "Stand,", "ho!"])
    assert sum(counts.values()) == 20


def test_token_view_and_total_and_distinct(spark):
    df = lines(spark, HAMLET_SHORT)
    T.register_token_view(spark, df, "tokens")
    assert spark.sql(plans.TOKEN_VIEW_SQL).count() == 20
    assert T.token_total(df).collect()[0].tokens == 20
    assert T.token_total(lines(spark, ["", "  ", None])).collect()[0].tokens == 1
    assert T.distinct_lines(df).count() == 2
    assert T.distinct_lines(lines(spark, ["a", "a ", None, None, ""])).count() == 4


def _python_word_counts(values):
    import re
    c = Counter()
    for v in values:
        if v is None:
            continue
        c.update(t for t in re.split(r"[^A-Za-z0-9_]+", v.lower()) if t)
    return c


def test_word_counts_match_a_python_model_on_stored_lines(spark, small_dir):
    table = plans.lines(spark, small_dir)
    expected = _python_word_counts([r.value for r in table.select("value").collect()])
    got = {r.word: r["count"] for r in plans.word_count(spark, small_dir).collect()}
    assert got == dict(expected)


def test_word_count_file_round_trip(spark, small_dir, scratch):
    out = f"{scratch}/words"
    written = plans.word_count_file_job(spark, small_dir, out_dir=out)
    raw = {r.value for r in read_lines(spark, out).collect()}
    counts = plans.word_count(spark, small_dir).collect()
    assert raw == {f"{r.word} {r['count']}" for r in counts}
    assert written.count() == len(counts)


def test_per_document_counts_add_up(spark, small_dir):
    per_doc = plans.word_count_by_doc(spark, small_dir).groupBy("word").agg(F.sum("count").alias("c"))
    total = plans.word_count(spark, small_dir)
    assert per_doc.join(total, "word").where(F.col("c") != F.col("count")).count() == 0
    assert per_doc.count() == total.count()


def test_line_tokens_positions(spark):
    df = spark.createDataFrame([(1, "Go, go--GO!"), (2, "--"), (3, None)], "line_id long, value string")
    rows = sorted(tuple(r) for r in T.word_token_rows(df, keep=["line_id"], with_position=True).collect())
    assert rows == [(1, 1, "go"), (1, 2, "go"), (1, 3, "go")]


def test_word_pairs_and_how_far_they_beat_chance(spark):
    lines = ["New york, new", "NEW--York", "york", "", "a b", None]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    # Pairs: new york twice, york new and a b once each. Half of all start with new, half end in york.
    assert [tuple(r) for r in T.word_pairs(df, least=2).collect()] == [("new", "york", 2, 2.0)]
    assert {(r.first_word, r.second_word): r.lift for r in T.word_pairs(df, least=1).collect()} == {
        ("new", "york"): 2.0, ("york", "new"): 4.0, ("a", "b"): 4.0}
    assert T.word_pairs(df.limit(0)).count() == 0


def test_command_line_runs_a_job(spark, small_dir, scratch):
    from eventide.__main__ import main

    main(["plans.text.distinct_lines", small_dir, f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    assert sorted(map(tuple, written.collect()), key=repr) == \
        sorted(map(tuple, plans.distinct_lines(spark, small_dir).collect()), key=repr)
