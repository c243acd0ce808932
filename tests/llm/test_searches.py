"""Term search and nearest vectors against plain versions, on made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import neighbours, termsearch

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, items, top=20):
    terms = [TERM.findall((t or "").translate(LOWER)) for _, t in docs]
    n_docs, length = sum(map(bool, terms)), sum(map(len, terms))
    out = []
    for item, text in items:
        scores = []
        for (doc, _), held in zip(docs, terms):
            score = 0
            for term in TERM.findall((text or "").translate(LOWER)):
                tf, df = held.count(term), sum(term in t for t in terms)
                if tf:
                    m = 75 + 25 * len(held) * n_docs // length
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            scores.append((-score, doc is None, doc))
        out += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top]) if s]
    return out


@pytest.mark.parametrize("cells", [300, termsearch.CELLS])
def test_term_search(spark, monkeypatch, cells):
    monkeypatch.setattr(termsearch, "CELLS", cells)
    rng = random.Random(4)
    words = [f"W{i}" for i in range(60)] + ["été", "ÉTÉ", "a_b", "x-y", "naïve", "东京", "I'm"]
    docs = [(i, rng.choice([" ", "\n", "--"]).join(rng.choices(words, k=rng.choice([1, 5, 40])))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(30)] + [(300, None), (301, ""), (302, "?!"), (303, "w1 " * 30_000), (None, "w2 w3")]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(12)] + [(50, None), (51, "w5 W5 w5, unseen"), (52, docs[3][1]), (52, docs[3][1])]
    found = termsearch.search_documents(
        spark.createDataFrame([(d, t, 1, 2) for d, t in docs], "doc_id long, text string, item int, term int").repartition(3),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked(docs, items[:-1]), key=str)


def test_term_search_in_several_scans_and_without_rows(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two"), (2, "two three")], "doc_id long, text string")
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["one", "two three", "three"])], "item_id long, text string")
    whole = sorted(map(tuple, termsearch.search_documents(docs, items).collect()))
    monkeypatch.setattr(termsearch, "ITEM_BYTES", 5)
    assert sorted(map(tuple, termsearch.search_documents(docs, items).collect())) == whole
    assert termsearch.search_documents(docs.where("doc_id = 9"), items).count() == 0
    assert termsearch.search_documents(docs, items.where("item_id = 9")).count() == 0


def near(rows, query, k=5):
    own = np.array(query[1], float)
    scores = [(-(own @ np.array(v, float)) / np.linalg.norm(own) / np.linalg.norm(np.array(v, float)), i)
              for i, v in rows if i != query[0] and len(v) == len(own)]
    return sorted(scores)[:k]


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 700)
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.standard_normal(32)]) for i in range(2000)]
    rows += [(2000 + i, [x * 2 for x in rows[40][1]]) for i in range(9)]
    rows += [(3000 + i, [float(i), 1.0]) for i in range(4)]
    odd = [(5000, None), (5050, []), (5100, [0.0] * 32), (5150, [1.0, None]), (5200, [math.nan] + [1.0] * 31),
           (5250, [math.inf] * 32), (None, [1.0] * 32), rows[40], rows[41]]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in rows + odd], "vec_id long, embedding array<float>, score double").repartition(4)
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0).toPandas()
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in rows]
    right = total = 0
    queries = [r for r in rows if r[0] % 20 == 0]
    assert set(found["query_id"]) == {i for i, _ in queries}
    for query in queries:
        expected = near(rows, query)
        got = found[found["query_id"] == query[0]].sort_values("rank")
        assert got["rank"].tolist() == list(range(1, len(expected) + 1))
        scores = dict((i, -s) for s, i in near(rows, query, len(rows)))
        assert np.allclose(got["score"], [scores[i] for i in got["vec_id"]], atol=1e-12)
        right, total = right + len(set(got["vec_id"]) & {i for _, i in expected}), total + len(expected)
    assert right >= 0.9 * total
    assert found[found["query_id"] == 40].sort_values("rank")["vec_id"].tolist() == [2000, 2001, 2002, 2003, 2004]
    assert neighbours.nearest_vectors(table.where("vec_id = -1"), F.lit(True)).count() == 0
