"""Operators with exact results, against brute-force versions over small made-up texts."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from eventide.llm import jaccard, quality, repeats, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, shard string, h int"


def rows(seed: int = 3) -> list[tuple]:
    """Invented texts with copies, near copies and shared passages, plus odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["été", "naïve", "The", "THE"]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, texts = make(30), []
    for _ in range(40):
        words = make(rng.choice([5, 40, 120]))
        texts.append(words)
        if rng.random() < 0.5:
            near = list(words)
            near[rng.randrange(len(near))] = "changed"
            texts.append(near)
        if rng.random() < 0.4:
            texts.append(make(15) + passage[rng.randrange(8):] + make(15))
    texts = [" ".join(t) for t in texts] + [
        None, "", " \n\t ", "one", "One", "two words", "a\x0bb\x0cc\r\nd", "x " * 60, "no break space " * 9]
    texts += [texts[0], texts[0], "long " + " ".join(make(20_000))]
    out = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, texts[1]), (8, texts[3])]
    rng.shuffle(out)
    return out


@pytest.fixture(scope="module")
def documents(spark):
    made = [(i, t, "en", "s", len(t or ""), "clash", "clash", 1) for i, t in rows()]
    return spark.createDataFrame(made, SCHEMA).repartition(3)


def test_repeated_phrases(documents):
    seen, expected = set(), []
    for doc_id, text in sorted(rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            phrase = tuple(words[i:i + 20])
            if phrase in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(phrase)
        expected.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    assert sorted(map(tuple, repeats.remove_repeats(documents).collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("k,percent", [(3, 90), (5, 80)])
def test_near_copies(documents, k, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows():
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    lowest = collections.defaultdict(list)
    for (doc_id, _), r in zip(rows(), root):
        if doc_id is not None:
            lowest[r].append(doc_id)
    expected = [(d, len(s), min(lowest[r], default=None)) for (d, _), s, r in zip(rows(), sets, root)]
    found = jaccard.similar_documents(documents, k, percent).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_one_document_of_each_group_stays(documents):
    kept = jaccard.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    found = jaccard.similar_documents(kept, 5, 80).where("n_shingles > 0")
    groups = jaccard.similar_documents(documents, 5, 80).where("n_shingles > 0").select("lead").distinct().count()
    assert found.count() == found.select("lead").distinct().count() == groups


def test_large_group_of_near_copies(spark):
    words = [f"w{i}" for i in range(200)]
    made = [(i, " ".join(words[:i % 200] + [f"new{i}"] + words[i % 200 + 1:])) for i in range(600)]
    found = jaccard.similar_documents(spark.createDataFrame(made, "doc_id long, text string"))
    assert found.select("component_id").distinct().collect() == [(0,)]


def test_text_statistics():
    assert quality.text_statistics(None) == quality.text_statistics("") == (0, 0, 0, 0, 0)
    assert quality.text_statistics("a b c a b c\n \n \nx #\nx #") == (10, 10, 2, 1, 6)
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice("abc") for _ in range(rng.randrange(30))]
        phrases = list(zip(words, words[1:], words[2:]))
        inside = {i + d for i, p in enumerate(phrases) if phrases.count(p) > 1 for d in range(3)}
        assert quality.text_statistics(" ".join(words))[4] == len(inside)


def test_shards_are_contiguous_and_balanced(documents):
    sized = documents.withColumn("size", sharding.text_size("text"))
    found = sharding.balanced_shards(sized, 5, F.col("size"), [F.col("doc_id"), F.col("text")]).toPandas()
    assert list(found.columns) == [c for c in sized.columns if c != "shard"] + ["shard", "slot"]
    assert len(found) == len(rows())
    ordered = found.sort_values(["shard", "slot"])
    assert ordered["doc_id"].fillna(-1).is_monotonic_increasing
    for _, shard in ordered.groupby("shard"):
        assert shard["slot"].tolist() == list(range(len(shard)))
    small = sized.where("size < 2000")
    totals = sharding.balanced_shards(small, 5, F.col("size"), [F.col("doc_id")]).groupBy("shard").agg(F.sum("size")).toPandas()
    assert totals.iloc[:, 1].max() - totals.iloc[:, 1].min() <= 2 * small.agg(F.max("size")).first()[0]
