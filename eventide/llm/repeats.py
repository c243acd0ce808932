"""Remove passages that already occurred earlier in the corpus, with phrase automata.

A phrase is a fixed number of consecutive words; it recurs when the same words start anywhere
earlier. Documents are dealt into blocks of about equal size, and the work has three parts:

1. Find the recurring phrases. Every block publishes the hashes of its phrases to hash
   buckets, where phrases seen in several blocks are recognised and the block that holds the
   first occurrence is settled. Only phrases around a shared *anchor* are published in full:
   the smallest hash of the shorter word runs inside a phrase, equal for equal phrases.
2. Each block compiles its recurring phrases into an Aho-Corasick automaton.
   A block's automaton holds only phrases that occur in it, so its size is bounded by the
   block's, however many phrases recur in the corpus.
3. Every document streams through its block's automaton, which reports all occurrences.
   Each occurrence but the corpus-wide first one is removed.

A block publishes a phrase once, however often it holds it, so a passage that a third of all
documents share does not pile up in one task.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_documents
from eventide.llm.wordscan import find_words, hash_runs, hash_words

PHRASE_WORDS = 20
BLOCK_BYTES = 1 << 20    # text per block; bounds the automaton's memory
BUCKET_BYTES = 8 << 20   # text whose phrase hashes meet in one bucket

_REPLY = "block long, hashes binary"
_FIRST_ID = np.iinfo(np.int64).min  # NULL identifiers sort before all others


def _read_block(pdf: pd.DataFrame):
    """The block's documents in corpus order, their words, and where phrases may start."""
    pdf = pdf.assign(doc_id=pdf["doc_id"].astype("Int64").fillna(_FIRST_ID).astype("int64"),
                     missing=pdf["text"].isna(), text=pdf["text"].fillna(""))
    pdf = pdf.sort_values(["doc_id", "text"], kind="stable", ignore_index=True)
    words = find_words([t.encode() for t in pdf["text"]])
    return pdf, words, hash_words(words)


def _phrases(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase hash at every word, and the words where a whole phrase fits into its document."""
    whole = hash_runs(hashes, n)
    ends = np.repeat(first[1:], np.diff(first))[:len(whole)]
    return whole, np.flatnonzero(np.arange(len(whole)) + n <= ends)


def _anchors(hashes: np.ndarray, n: int) -> np.ndarray:
    """Anchor of the phrase at every word: the smallest hash of its runs of half the length."""
    low = hash_runs(hashes, n - n // 2)
    left, width = n // 2 + 1, 1
    while width * 2 <= left:
        low = np.minimum(low[:len(low) - width], low[width:]) if len(low) > width else low[:0]
        width *= 2
    rest = left - width
    return np.minimum(low[:len(low) - rest], low[rest:]) if len(low) > rest else low[:0]


def _publish(block: int, buckets: int, hashes: np.ndarray, docs: np.ndarray) -> pd.DataFrame:
    """Deal hashes (and the documents they first occur in) into buckets, in document order."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((docs, bucket))
    hashes, docs, bucket = hashes[order], docs[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(cuts[1:], len(bucket))
    return pd.DataFrame({"bucket": bucket[cuts], "block": np.full(len(cuts), block),
                         "hashes": [hashes[a:b].tobytes() for a, b in zip(cuts, ends)],
                         "docs": [docs[a:b].tobytes() for a, b in zip(cuts, ends)]})


def _gather(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = [np.frombuffer(b, np.uint64) for b in pdf["hashes"]]
    owner = np.repeat(pdf["block"].to_numpy(), [len(h) for h in hashes])
    docs = [np.frombuffer(b, np.int64) for b in pdf["docs"]]
    return np.concatenate(hashes), np.concatenate(docs) if docs[0].size else np.zeros(len(owner), np.int64), owner


def _reply(hashes: np.ndarray, owner: np.ndarray) -> pd.DataFrame:
    order = np.argsort(owner, kind="stable")
    hashes, owner = hashes[order], owner[order]
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    return pd.DataFrame({"block": owner[cuts], "hashes": [
        hashes[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(owner)))]})


def _shared(pdf: pd.DataFrame) -> pd.DataFrame:
    """Hashes that several blocks published, sent back to each of them."""
    hashes, _, owner = _gather(pdf)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    same = hashes[1:] == hashes[:-1]
    several = np.append(same, False) | np.append(False, same)
    return _reply(hashes[several], owner[several])


def _first_elsewhere(pdf: pd.DataFrame) -> pd.DataFrame:
    """Hashes whose first occurrence lies in another block, sent to all blocks but that one."""
    hashes, docs, owner = _gather(pdf)
    order = np.lexsort((owner, docs, hashes))
    hashes, owner = hashes[order], owner[order]
    later = np.append(False, hashes[1:] == hashes[:-1])
    return _reply(hashes[later], owner[later])


def _received(pdf: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(pdf["hashes"]), np.uint64)


def _cover(words: np.ndarray, starts: np.ndarray, hashes: np.ndarray, elsewhere: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in an occurrence of a phrase that also starts earlier.

    ``words`` has the word hashes of all documents of a block, with a mark after each document;
    ``starts`` and ``hashes`` give its phrases in corpus order. A phrase is spelled in as few
    pieces as its length allows (two halves, if even), and each piece's number in base 64, so the
    automaton has few states with few branches each. Pieces that follow each other lie ``piece``
    words apart, so the text is streamed once per offset.
    """
    covered = np.zeros(len(words) + 1, np.int64)
    _, first, count = np.unique(hashes, return_index=True, return_counts=True)
    foreign = np.isin(hashes[first], elsewhere)
    recurring = np.flatnonzero(foreign | (count > 1))
    if not len(recurring):
        return covered[:-1] > 0
    piece = max(d for d in range(1, n) if n % d == 0) if n > 1 else 1
    numbers = np.unique(hash_runs(words, piece), return_inverse=True)[1]
    digits = max(1, -(-int(numbers.max()).bit_length() // 6))
    # Every digit place has letters of its own, so matches can only start at a piece.
    letters = np.stack([(numbers >> 6 * d & 63) + 64 * d + 1 for d in range(digits)], axis=1).astype("<u4")

    def spell(pieces: np.ndarray) -> str:
        return letters[pieces].tobytes().decode("utf-32-le")

    at = starts[first[recurring]]
    keys, length = spell(at[:, None] + np.arange(0, n, piece)), n // piece * digits
    # The value is the first occurrence, which stays: none in this block if it is elsewhere.
    keep = np.where(foreign[recurring], -1, at)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i in range(len(at)):
        automaton.add_word(keys[i * length:(i + 1) * length], i + 1)
    automaton.make_automaton()
    for offset in range(piece):
        positions = np.arange(offset, len(numbers), piece)
        hits = np.array(list(automaton.iter(spell(positions))), np.int64).reshape(-1, 2)
        found = positions[hits[:, 0] // digits] + piece - n
        found = found[found != keep[hits[:, 1] - 1]]
        covered[found] += 1      # phrases of one length start at different words
        covered[found + n] -= 1
    return np.cumsum(covered)[:-1] > 0


def remove_repeats(docs: DataFrame, n: int = PHRASE_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and the remaining words (``text``, joined by single spaces).

    A word is removed when a phrase of ``n`` words around it also starts earlier: in a document
    with a smaller doc_id, or earlier in the same one. All phrases are judged on the input.
    NULL and empty texts have no words and remain empty. NULL doc_ids come first; rows that
    share a doc_id are ordered by text. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, buckets = math.ceil(size / BLOCK_BYTES) + 1, math.ceil(size / BUCKET_BYTES) + 1
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    # One shuffle of the texts serves all three passes over them.
    blocks = docs.select("doc_id", "text", F.pmod(key, F.lit(n_blocks)).alias("block")).repartition("block")
    published = "bucket long, block long, hashes binary, docs binary"

    def publish_anchors(key, pdf):
        _, words, hashes = _read_block(pdf)
        _, starts = _phrases(hashes, words.first, n)
        anchors = np.unique(_anchors(hashes, n)[starts])
        out = _publish(int(key[0]), buckets, anchors, np.zeros(len(anchors), np.int64))
        return out.assign(docs=b"")

    def publish_phrases(key, pdf, replies):
        pdf, words, hashes = _read_block(pdf)
        phrases, starts = _phrases(hashes, words.first, n)
        starts = starts[np.isin(_anchors(hashes, n)[starts], _received(replies))]
        distinct, first = np.unique(phrases[starts], return_index=True)
        row = np.searchsorted(words.first, starts[first], side="right") - 1
        return _publish(int(key[0]), buckets, distinct, pdf["doc_id"].to_numpy()[row])

    def strip(key, pdf, replies):
        pdf, words, hashes = _read_block(pdf)
        phrases, starts = _phrases(hashes, words.first, n)
        # A mark after each document keeps phrases from matching across them.
        gap = np.repeat(np.arange(len(pdf)), np.diff(words.first))
        marked = np.zeros(len(hashes) + len(pdf), np.uint64)
        marked[np.arange(len(hashes)) + gap] = hashes
        covered = _cover(marked, starts + gap[starts], phrases[starts], _received(replies), n)
        covered = covered[np.arange(len(hashes)) + gap]
        texts, removed = [], []
        for text, a, b in zip(pdf["text"], words.first[:-1], words.first[1:]):
            parts, gone = text.encode().split(), covered[a:b]
            removed.append(int(gone.sum()))
            if removed[-1]:
                parts = [parts[i] for i in np.flatnonzero(~gone)]
            texts.append(b" ".join(parts).decode())
        ids_out = pdf["doc_id"].astype("Int64").mask(pdf["doc_id"] == _FIRST_ID)
        return pd.DataFrame({"doc_id": ids_out, "n_words": np.diff(words.first), "n_removed": removed, "text": texts})

    shared = (blocks.groupBy("block").applyInPandas(publish_anchors, published)
              .groupBy("bucket").applyInPandas(_shared, _REPLY))
    earlier = (blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(publish_phrases, published)
               .groupBy("bucket").applyInPandas(_first_elsewhere, _REPLY))
    return blocks.groupBy("block").cogroup(earlier.groupBy("block")).applyInPandas(
        strip, "doc_id long, n_words long, n_removed long, text string")


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words lie in 20-word phrases seen earlier in the corpus,
    and a SHA-256 digest of the text without them."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
