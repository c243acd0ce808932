"""Language of every document from word labels of a linear-chain conditional random field.

Each word is scored for each language by its affixes, its character n-grams and a learned
lexicon; learned transition weights say how readily text switches language. The
forward-backward recursion gives each word's language probabilities, so a passage in another
language is labelled as such, and the document takes the language of most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import broadcast_if_small, read_documents
from eventide.llm.wordscan import Words, find_words, hash_words, mix
from eventide.session import materialize

SAMPLE_DOCS = 400      # labelled documents per language that the model is fitted on, at most
SEGMENTS = 8           # passages taken from each of them, spread over the whole text
SEGMENT_WORDS = 16
BUCKETS = 1 << 17      # hashed feature weights per language
BATCH_BYTES = 4 << 20  # text labelled at a time in a task
UNDETERMINED = "und"


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text)


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of all words, the first feature of each word, and whether each word may
    hold a letter. Features are all 2- and 3-byte n-grams of the word between boundary marks
    (those touching a mark are its affixes), longer prefixes and suffixes, and the word itself."""
    data = words.data.astype(np.uint64)
    n = len(words.start)
    length = words.end - words.start
    # n-grams start at every byte from the space before the word to its last byte; the spaces
    # around a word stand for the boundary marks (any kind of space counts the same).
    spaces = np.isin(words.data, (9, 10, 11, 12, 13))
    data[spaces] = 32
    padded = np.concatenate([[np.uint64(32)], data, np.full(4, 32, np.uint64)])  # index i + 1 is byte i
    width = length + 1
    offset = np.cumsum(width) - width
    at = np.repeat(words.start - offset, width) + np.arange(int(width.sum()))    # in padded terms
    pair = padded[at] * np.uint64(257) + padded[at + 1]
    triple = pair * np.uint64(257) + padded[np.minimum(at + 2, len(padded) - 1)]
    first, last = words.start + 1, words.end                                      # in padded terms
    prefix = (padded[first] << np.uint64(24) | padded[np.minimum(first + 1, last)] << np.uint64(16)
              | padded[np.minimum(first + 2, last)] << np.uint64(8) | padded[np.minimum(first + 3, last)])
    suffix = (padded[last] << np.uint64(24) | padded[np.maximum(last - 1, first)] << np.uint64(16)
              | padded[np.maximum(last - 2, first)] << np.uint64(8) | padded[np.maximum(last - 3, first)])
    count = 2 * width + 3
    begin = np.cumsum(count) - count
    out = np.empty(int(count.sum()), np.uint64)
    spot = np.repeat(begin - offset, width) + np.arange(len(at))
    out[spot] = pair
    out[spot + np.repeat(width, width)] = triple + np.uint64(1 << 40)
    out[begin + 2 * width] = prefix + np.uint64(2 << 40)
    out[begin + 2 * width + 1] = suffix + np.uint64(3 << 40)
    out[begin + 2 * width + 2] = hash_words(words)
    letters = ((words.data >= 97) & (words.data <= 122)) | (words.data >= 128)
    lettered = np.add.reduceat(letters, words.start) > 0 if n else np.empty(0, bool)
    return (mix(out) & np.uint64(BUCKETS - 1)).astype(np.int64), begin, lettered


def _scores(weights: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Score of every language for every word (0 for words without letters)."""
    buckets, begin, lettered = _features(words)
    scores = np.stack([np.add.reduceat(w[buckets], begin) for w in weights], axis=1)
    scores[~lettered] = 0
    return scores, lettered


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def forward_backward(scores: np.ndarray, transition: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of every word: given the words up to it, and given the whole text.
    Text ``i`` owns rows ``first[i]`` to ``first[i+1]``; all texts advance together, and those
    that have ended drop out."""
    emission = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    change = np.exp(transition)
    forward, probability = np.empty_like(emission), np.empty_like(emission)
    state = np.ones((len(lengths), emission.shape[1]))
    for t in range(steps):
        rows = begin[:active[t]] + t
        state = state[:active[t]]
        state = _normal((state @ change if t else state) * emission[rows])
        forward[rows] = state
    state = np.ones((0, emission.shape[1]))
    for t in range(steps - 1, -1, -1):
        rows = begin[:active[t]] + t
        state = np.concatenate([state, np.ones((active[t] - len(state), emission.shape[1]))])
        probability[rows] = _normal(forward[rows] * state)
        state = _normal((emission[rows] * state) @ change.T)
    return forward, probability


def expected_changes(forward: np.ndarray, probability: np.ndarray, transition: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Expected number of steps from each language to each, over the words ``after`` that follow
    another one of their text."""
    change = np.exp(transition)
    # What a word and all later ones say is its final probability without what was foreseen.
    foreseen = forward[after - 1] @ change
    return change * (forward[after - 1].T @ (probability[after] / np.maximum(foreseen, 1e-300)))


def fit_field(segments: pd.DataFrame, languages: list[str], seed: int = 7, epochs: int = 4,
              rate: float = 0.2) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights (language, bucket) and transitions by likelihood (AdaGrad steps).

    Training sequences join three passages. Two times in three the next passage keeps the
    language, so the transitions see text both stay in a language and switch.
    """
    k = len(languages)
    rng = np.random.default_rng(seed)
    label = segments["lang"].map({l: i for i, l in enumerate(languages)}).to_numpy()
    by_language = [np.flatnonzero(label == i) for i in range(k)]
    first = rng.permutation(len(segments))
    chains = [first]
    for _ in range(2):
        language = np.where(rng.random(len(first)) < 2 / 3, label[chains[-1]], rng.integers(0, k, len(first)))
        chains.append(np.array([by_language[i][rng.integers(len(by_language[i]))] for i in language]))
    chains = np.stack(chains, axis=1)
    texts = [t.encode() for t in segments["text"]]
    weights, transition = np.zeros((k, BUCKETS)), np.zeros((k, k))
    seen_w, seen_t = np.full((k, BUCKETS), 1e-2), np.full((k, k), 1.0)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(chains)), max(1, len(chains) // 200)):
            picked = chains[part]
            words = find_words([b" ".join(texts[i] for i in row) for row in picked])
            sizes = np.array([len(texts[i].split()) for i in picked.ravel()])
            truth = np.repeat(label[picked.ravel()], sizes)
            if len(truth) != len(words.start):  # a passage with unusual spaces
                continue
            scores, lettered = _scores(weights, words)
            forward, probability = forward_backward(scores, transition, words.first)
            gap = (np.eye(k)[truth] - probability) * lettered[:, None]
            buckets, begin, _ = _features(words)
            counts = np.diff(np.append(begin, len(buckets)))
            for i in range(k):
                step = np.bincount(buckets, np.repeat(gap[:, i], counts), BUCKETS) / len(part)
                seen_w[i] += step * step
                weights[i] += rate * step / np.sqrt(seen_w[i])
            inside = np.ones(len(truth), bool)
            inside[words.first[:-1]] = False
            after = np.flatnonzero(inside)
            observed = np.zeros((k, k))
            np.add.at(observed, (truth[after - 1], truth[after]), 1)
            step = (observed - expected_changes(forward, probability, transition, after)) / len(after)
            seen_t += step * step
            transition += rate * step / np.sqrt(seen_t)
    return weights.astype(np.float32), transition


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for text, lang in zip(pdf["text"], pdf["lang"]):
            words = text.lower().split()
            starts = np.linspace(0, max(0, len(words) - SEGMENT_WORDS), SEGMENTS).astype(int)
            rows += [(" ".join(words[i:i + SEGMENT_WORDS]), lang) for i in sorted(set(starts))]
        yield pd.DataFrame(rows, columns=["text", "lang"])


def training_segments(labelled: DataFrame) -> pd.DataFrame:
    """Passages of at most ``SAMPLE_DOCS`` different texts per language, chosen by a hash of the text
    from all of ``labelled`` (text, lang); bounded, so they are fitted in one place."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "text", "lang", F.xxhash64("text").alias("h"))
    # A threshold on the hash leaves little more than the sample of any language, wherever its
    # texts lie, so only those are shuffled.
    counts = materialize(usable.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")))
    share = F.pmod("h", F.lit(1_000_003)) / 1_000_003
    likely = usable.join(broadcast_if_small(counts), "lang").where(share * F.col("n") <= 1.5 * SAMPLE_DOCS + 50)
    rank = Window.partitionBy("lang").orderBy(F.pmod("h", F.lit(1_000_003)), "h")
    sample = (likely.dropDuplicates(["lang", "h"]).withColumn("rank", F.row_number().over(rank))
              .where(F.col("rank") <= SAMPLE_DOCS))
    found = sample.select("text", "lang").mapInPandas(_segments, "text string, lang string").toPandas()
    return found.sort_values(["lang", "text"], ignore_index=True)


def label_languages(docs: DataFrame, labelled: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (mean probability of that language over the words
    with letters) of every row of ``docs``, from a model fitted on ``labelled`` (text, lang).

    NULL texts, texts without a letter, and all texts when nothing is labelled get ``und``
    and 0. Equal texts get equal results. Other columns of ``docs`` are neither read nor kept.
    """
    segments = training_segments(labelled)
    languages = sorted(segments["lang"].unique())
    model = fit_field(segments, languages) if languages else None

    def label(texts: list[str | None]) -> list[tuple[str, float]]:
        known = [i for i, t in enumerate(texts) if model and _has_letter(t)]
        out = [(UNDETERMINED, 0.0)] * len(texts)
        if known:
            words = find_words([texts[i].lower().encode() for i in known])
            scores, lettered = _scores(model[0], words)
            probability = forward_backward(scores, model[1], words.first)[1] * lettered[:, None]
            total = np.add.reduceat(probability, words.first[:-1], axis=0)
            share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
            for i, row in zip(known, share):
                best = int(row.argmax())
                out[i] = (languages[best], min(1.0, max(0.0, float(row[best]))))
        return out

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [None if t is None else str(t) for t in pdf["text"]]
            sizes = np.cumsum([0 if t is None else len(t) for t in texts])
            parts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=0)).tolist()
            results = []
            for a, b in zip([0] + parts, parts + [len(texts)]):
                results += label(texts[a:b])
            yield pd.DataFrame({key: pdf[key].astype("Int64"), "lang_pred": [r[0] for r in results],
                                "score": [r[1] for r in results]})

    return docs.select(key, "text").mapInPandas(predict, f"`{key}` long, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, by a checksum of the identifier, that is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def word_label_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of training,
    for measuring accuracy on it."""
    docs = read_documents(spark, data_dir)
    labelled = docs.where(~is_held_out(F.col("doc_id"))).select("text", "lang")
    return label_languages(docs, labelled).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
