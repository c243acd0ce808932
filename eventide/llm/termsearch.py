"""Rank all documents for every search item, by scanning their texts once for all items' terms.

The terms of the items form one automaton. A term only matches between two separators, so what
the automaton finds in a text are whole terms, and one pass over the text counts all of them,
however many items there are. Nothing is stored per document: a first scan gathers how long the
documents are and how many hold each term, a second one scores them and keeps each item's best.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import read_benchmark, read_documents

TOP = 20
ITEM_BYTES = 4 << 20      # item texts searched for in one scan; more are searched in further scans
BATCH_CHARS = 4 << 20     # text scanned at once
CELLS = 2_000_000         # documents x items scored at once
SPREAD = 64               # groups that rank an item's best documents before they are put together

# Terms are runs of ASCII letters, ASCII digits and any characters beyond ASCII. Every other byte
# becomes a space, and A-Z become lower-case.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def folded(text: str | None) -> bytes:
    return (text or "").encode().translate(_FOLD)


class Items(NamedTuple):
    """Items to search for. ``of_term[first[t]:first[t + 1]]`` are the items that hold term ``t``,
    each ``times`` times."""
    terms: list[bytes]
    first: np.ndarray
    of_term: np.ndarray
    times: np.ndarray
    count: int


def index_items(texts: list[str | None]) -> Items:
    number, held = {}, []
    for item, text in enumerate(texts):
        terms = [number.setdefault(t, len(number)) for t in folded(text).split()]
        term, times = np.unique(np.array(terms, np.int64), return_counts=True)
        held.append(np.stack([term, np.full(len(term), item), times]))
    term, item, times = np.concatenate(held, axis=1) if held else np.empty((3, 0), np.int64)
    order = np.argsort(term, kind="stable")
    return Items(list(number), np.searchsorted(term[order], np.arange(len(number) + 1)), item[order], times[order], len(texts))


def _automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(f" {term.decode('latin-1')} ", number)
    found.make_automaton()
    return found


class Counts(NamedTuple):
    length: np.ndarray   # terms of each document
    doc: np.ndarray      # document, item term and its occurrences there
    term: np.ndarray
    tf: np.ndarray


def count_terms(automaton: ahocorasick.Automaton, texts: list[str | None], terms: int) -> Counts:
    """Length of every text in terms, and how often it holds each term of the automaton."""
    parts = [folded(t) for t in texts]
    data = b" " + b" ".join(parts) + b" "
    bounds = np.cumsum([0] + [len(p) + 1 for p in parts])
    inside = np.frombuffer(data, np.uint8) != 32
    length = np.diff(np.searchsorted(np.flatnonzero(inside[1:] & ~inside[:-1]), bounds))
    matches = np.fromiter(automaton.iter(data.decode("latin-1")) if terms else (), np.dtype("i8,i8"))
    # A match ends at the separator after its term; the one of a text's last term is its bound.
    doc = np.searchsorted(bounds, matches["f0"], side="left") - 1
    pairs, tf = np.unique(doc * max(terms, 1) + matches["f1"], return_counts=True)
    return Counts(length, pairs // max(terms, 1), pairs % max(terms, 1), tf)


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        part = pdf["text"].str.len().fillna(0).cumsum() // BATCH_CHARS
        for _, rows in pdf.groupby(part, sort=False):
            yield rows


def _best(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    rows = rows.sort_values(["item", "score", "doc_id"], ascending=[True, False, True], na_position="last")
    return rows[rows.groupby("item").cumcount() < top]


def _scores(counts: Counts, items: Items, weight: np.ndarray, documents: int, length: int, texts: int) -> Iterator[tuple]:
    """(first document, scores by document and item) of successive slices of the documents."""
    norm = np.array([75 + 25 * int(n) * documents // max(length, 1) for n in counts.length], np.int64)
    value = weight[counts.term] * (1_000_000_000 * counts.tf // (1000 * counts.tf + 12 * norm[counts.doc]))
    held = np.diff(items.first)[counts.term] * (value > 0)
    ends = np.searchsorted(counts.doc, np.arange(texts), side="right")
    work = np.concatenate([[0], np.cumsum(held)])[ends] + items.count * np.arange(1, texts + 1)
    begin = 0
    while begin < texts:
        done = work[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(work, done + CELLS, side="right")))
        pairs = slice(ends[begin - 1] if begin else 0, ends[stop - 1])
        n = held[pairs]
        at = np.repeat(items.first[counts.term[pairs]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        cells = np.repeat((counts.doc[pairs] - begin) * items.count, n) + items.of_term[at]
        scores = np.zeros((stop - begin) * items.count, np.int64)
        np.add.at(scores, cells, np.repeat(value[pairs], n) * items.times[at])
        yield begin, scores.reshape(stop - begin, items.count)
        begin = stop


def _search(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """item (its number), doc_id, score and rank of the best documents for ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def gather(frames):
        items = shared.value
        automaton, df, documents, length = _automaton(items.terms), np.zeros(len(items.terms), np.int64), 0, 0
        for rows in _batches(frames):
            counts = count_terms(automaton, list(rows["text"]), len(items.terms))
            df += np.bincount(counts.term, minlength=len(df))
            documents, length = documents + int((counts.length > 0).sum()), length + int(counts.length.sum())
        some = np.flatnonzero(df)
        yield pd.DataFrame({"term": np.append([-2, -1], some), "n": np.append([documents, length], df[some])})

    # At most one row for each term of the items.
    totals = docs.select("text").mapInPandas(gather, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    totals = totals.set_index("term")["n"].reindex(range(-2, len(items.terms)), fill_value=0).to_numpy(np.int64)
    documents, length, df = int(totals[0]), int(totals[1]), totals[2:]
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)

    def rank(frames):
        items = shared.value
        automaton = _automaton(items.terms)
        best = pd.DataFrame({"item": np.array([], np.int64), "doc_id": pd.array([], "Int64"), "score": np.array([], np.int64)})
        least = np.ones(items.count, np.int64)   # a lower score is not among the item's best
        for rows in _batches(frames):
            ids = rows["doc_id"].astype("Int64").array
            counts = count_terms(automaton, list(rows["text"]), len(items.terms))
            for begin, scores in _scores(counts, items, weight, documents, length, len(rows)):
                if scores.size and len(scores) > top:
                    least = np.maximum(least, np.partition(scores, -top, axis=0)[-top])
                doc, item = np.nonzero(scores >= least)
                found = pd.DataFrame({"item": item, "doc_id": ids[begin + doc], "score": scores[doc, item]})
                best = _best(pd.concat([best, found]), top)
                full = best.groupby("item")["score"].agg(["size", "min"]).query("size == @top")["min"]
                least[full.index] = np.maximum(least[full.index], full)
        yield best

    found = docs.select("doc_id", "text").mapInPandas(rank, "item long, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    group = F.pmod(F.spark_partition_id(), F.lit(SPREAD))
    some = found.withColumn("part", group).withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order)))
    return (some.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
            .where(F.col("rank") <= top).drop("part"))


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` best documents for each row of ``items``.

    A term counts by how rare it is (BM25 in whole numbers), and as often as the item repeats it.
    Equal scores rank by doc_id, NULL last. Documents without any term of an item are not ranked
    for it, so NULL and empty texts and items give no rows. Repeated documents are ranked each;
    equal rows of ``items`` are searched once. Other columns are ignored.
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    scans = -(-size // ITEM_BYTES) or 1
    results = []
    for scan in range(scans):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan).toPandas()
        found = _search(docs, index_items(list(some["text"])), top)
        ids = docs.sparkSession.createDataFrame(
            [(n, None if pd.isna(i) else int(i)) for n, i in enumerate(some["item_id"])], "item long, item_id long")
        results.append(found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    return search_documents(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
