"""Reject documents whose text statistics are outliers for their language and source.

Fixed rules come first (too short, or mostly repeated phrases). The remaining documents of
each language and source are described by a centre and covariance estimated from the most
concentrated half of them: the minimum covariance determinant. So bad documents that resemble
each other shape the estimate only if they are nearly half of their group. Its concentration
steps (keep the nearest documents, re-estimate, repeat) are two aggregations each, so no
group is ever gathered in one place, however large. The final estimate is taken from all
documents that the core finds regular. One far from the centre, by Mahalanobis distance, is
rejected.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.llm.tables import hand_over_few, read_documents
from eventide.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_GROUP = 100        # smaller groups are pooled with others of their language, then overall
CORE_SHARE = 0.52      # share of a group that the core is taken from: just over half, also of small groups
STEPS = 6              # concentration steps
REGULAR_SHARE = 0.975  # share of regular documents that the final estimate is taken from, if normally spread
KEEP_PROBABILITY = 0.99999  # share of regular documents within the cut-off, if normally spread

# Smallest standard deviation assumed for each statistic, so that one which hardly varies in
# a group (clean text has no symbols at all) does not turn a single occurrence into an outlier.
FLOORS = (1.0, 0.1, 0.5, 0.25)
D = len(FLOORS)
X = [f"x{i}" for i in range(D)]

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOL = re.compile(r"[#*$%&|<>]")
STATISTICS = StructType([StructField(name, LongType()) for name in
                         ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines equal to an earlier line, and words inside
    a three-word phrase that occurs at least twice. NULL text has none of any."""
    if not text:
        return 0, 0, 0, 0, 0
    words = _WORD.findall(text)
    phrases = list(zip(words, words[1:], words[2:]))
    counts = Counter(phrases)
    repeated = 0
    if len(counts) < len(phrases):
        covered_to = 0
        for i, phrase in enumerate(phrases):
            if counts[phrase] > 1:
                repeated += i + 3 - max(i, covered_to)
                covered_to = i + 3
    seen, duplicate_lines = set(), 0
    for line in text.split("\n"):
        if line in seen:
            duplicate_lines += 1
        elif _WORD.search(line):
            seen.add(line)
    return len(words), sum(map(len, words)), len(_SYMBOL.findall(text)), duplicate_lines, repeated


@F.pandas_udf(STATISTICS)
def _statistics(texts: pd.Series) -> pd.DataFrame:
    rows = [text_statistics(t) for t in texts]
    return pd.DataFrame(rows, columns=STATISTICS.names, dtype="int64")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``_s``: the text statistics and whether the fixed rules reject the document."""
    hand_over_few(docs.sparkSession)
    failed = ((F.col("_t.n_words") < MIN_WORDS)
              | (100 * F.col("_t.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_t.n_words")))
    return (docs.withColumn("_t", _statistics("text"))
            .withColumn("_s", F.struct("_t.*", failed.alias("base_failed"))).drop("_t"))


def _vector(centre):
    """The transformed statistics: mean word length, whose spread is levelled for text length,
    and square roots (which level the spread of counts) of symbol, repetition and line rates."""
    n = F.greatest(F.col("_s.n_words"), F.lit(1))
    return [((F.col("_s.word_chars") / n) - centre) * F.sqrt(n) / 2.5,
            2 * F.sqrt(F.col("_s.n_symbols") / n),
            2 * F.sqrt(F.col("_s.n_repeat_words") / n),
            2 * F.sqrt(F.col("_s.n_dup_lines") / n)]


def chi2_cdf(x: float, k: int) -> float:
    """Chi-squared distribution function, by the series of the incomplete gamma function."""
    if x <= 0:
        return 0.0
    a, z = k / 2, x / 2
    term = total = 1.0
    n = 0
    while term > total * 1e-15:
        n += 1
        term *= z / (a + n)
        total += term
    return min(1.0, total * math.exp(a * math.log(z) - z - math.lgamma(a + 1)))


def chi2_quantile(p: float, k: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if chi2_cdf(mid, k) < p else (low, mid)
    return (low + high) / 2


MODEL = "grp string, start int, mid double, centre array<double>, inverse array<double>, logdet double, cutoff double"


def _models(moments: DataFrame, share: float, within: float) -> DataFrame:
    """Turn the moments of the nearest ``share`` of each group into its centre, inverse covariance
    and the cut-off that ``within`` of all regular documents keep to."""
    floors = np.diag(np.square(FLOORS))

    def estimate(batches):
        for pdf in batches:
            yield pd.DataFrame([model(row) for row in pdf.itertuples(index=False)],
                               columns=["grp", "start", "mid", "centre", "inverse", "logdet", "cutoff"])

    def model(row):
        centre = np.array(row.sums, float) / row.n
        cov = np.array(row.products, float).reshape(D, D) / row.n - np.outer(centre, centre)
        # Statistics that vary in this group decide how much the trimming narrowed the
        # spread, and how far regular documents reach.
        k = max(1, int(np.sum(np.diag(cov) > np.square(FLOORS) * 0.01)))
        cov = cov * share / chi2_cdf(chi2_quantile(share, k), k + 2) + floors
        return (row.grp, row.start, row.mid, centre.tolist(), np.linalg.inv(cov).ravel().tolist(),
                float(np.linalg.slogdet(cov)[1]), chi2_quantile(within, k))

    return materialize(moments.mapInPandas(estimate, MODEL))


def _moments(rows: DataFrame) -> DataFrame:
    sums = F.array(*[F.sum(x) for x in X])
    products = F.array(*[F.sum(F.col(a) * F.col(b)) for a in X for b in X])
    return rows.groupBy("grp", "start").agg(
        F.count("*").alias("n"), F.first("mid").alias("mid"), sums.alias("sums"), products.alias("products"))


def _distance(xs):
    """Squared Mahalanobis distance of a row from the joined model's centre."""
    diff = [x - F.col("centre")[i] for i, x in enumerate(xs)]
    return sum(diff[i] * diff[j] * F.col("inverse")[i * D + j] for i in range(D) for j in range(D))


def fit_groups(stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate every group's model from ``stats`` (lang, source, ``_s``).

    Returns (membership: lang, source -> grp; models: one row per grp). A language and source
    with fewer than ``MIN_GROUP`` regular documents is pooled with the other small ones of its
    language, and those again overall if still too few.
    """
    regular = stats.where(~F.col("_s.base_failed")).select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "_s")
    counts = regular.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.when(F.col("n") < MIN_GROUP, F.col("n")).otherwise(0)
    membership = materialize(counts.withColumn("pool", F.sum(small).over(Window.partitionBy("lang"))).select(
        "lang", "source",
        F.when(F.col("n") >= MIN_GROUP, F.to_json(F.array("lang", "source")))
         .when(F.col("pool") >= MIN_GROUP, F.to_json(F.array("lang"))).otherwise("[]").alias("grp")))

    grouped = regular.join(membership, ["lang", "source"])
    length = F.col("_s.word_chars") / F.greatest(F.col("_s.n_words"), F.lit(1))
    mids = grouped.groupBy("grp").agg(F.percentile_approx(length, 0.5, 1000).alias("mid"))
    points = materialize(grouped.join(mids, "grp").select(
        "grp", "mid", *[v.alias(x) for v, x in zip(_vector(F.col("mid")), X)]))

    # Two starts: all documents, and those nearest the coordinate-wise medians.
    medians = points.groupBy("grp").agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m_{x}") for x in X])
    spread = sum(F.pow((F.col(x) - F.col(f"m_{x}")) / f, 2) for x, f in zip(X, FLOORS))
    near = points.join(medians, "grp").withColumn("d2", spread)
    half = near.groupBy("grp").agg(F.percentile_approx("d2", 0.5, 1000).alias("edge"))
    core = near.join(half, "grp").where("d2 <= edge").select(*points.columns, F.lit(1).alias("start"))
    models = _models(_moments(points.withColumn("start", F.lit(0)).unionByName(core)), CORE_SHARE, REGULAR_SHARE)
    for _ in range(STEPS):
        ranked = points.join(models.drop("mid"), "grp").withColumn("d2", _distance([F.col(x) for x in X]))
        edges = ranked.groupBy("grp", "start").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("edge"))
        nearest = ranked.join(edges, ["grp", "start"]).where("d2 <= edge")
        models = _models(_moments(nearest), CORE_SHARE, REGULAR_SHARE)
    best = models.groupBy("grp").agg(F.min_by(F.struct("start", "centre", "inverse", "cutoff"),
                                              F.struct("logdet", "start")).alias("m")).select("grp", "m.*")
    regular = points.join(best, "grp").where(_distance([F.col(x) for x in X]) <= F.col("cutoff"))
    final = _models(_moments(regular), REGULAR_SHARE, KEEP_PROBABILITY)
    return membership, final.select("grp", "mid", "centre", "inverse", "cutoff")


def judge(rows: DataFrame, membership: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``_d2`` (squared distance, NULL when the fixed rules failed) and ``_kept`` to rows
    with lang, source and ``_s``."""
    by_group = membership.join(models, "grp").select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.struct("mid", "centre", "inverse", "cutoff").alias("_m"))
    joined = rows.join(by_group, (F.coalesce(rows["lang"], F.lit("")) == F.col("_lang"))
                       & (F.coalesce(rows["source"], F.lit("")) == F.col("_source")), "left")
    diff = [x - F.col("_m.centre")[i] for i, x in enumerate(_vector(F.col("_m.mid")))]
    d2 = sum(diff[i] * diff[j] * F.col("_m.inverse")[i * D + j] for i in range(D) for j in range(D))
    judged = joined.withColumn("_d2", F.when(~F.col("_s.base_failed"), d2))
    kept = ~F.col("_s.base_failed") & F.coalesce(F.col("_d2") <= F.col("_m.cutoff"), F.lit(True))
    return judged.withColumn("_kept", kept).drop("_lang", "_source", "_m")


def keep_regular(docs: DataFrame) -> DataFrame:
    """The documents that pass the fixed rules and are no outliers of their group.

    All columns are kept, whatever their names. NULL and very short texts fail the fixed rules;
    repeated rows are judged alike; an empty table gives an empty table. NULL languages and
    sources form groups of their own. Texts are read twice (to fit, then to judge) and never
    shuffled, because only the small models are joined to them.
    """
    packed = docs.select("text", "lang", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
    stats = materialize(with_statistics(docs.select("text", "lang", "source")).drop("text"))
    membership, models = fit_groups(stats)
    kept = judge(with_statistics(packed), membership, models).where("_kept")
    return kept.select(*[F.col("_doc")[c].alias(c) for c in docs.columns])


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: its text statistics, whether the fixed rules reject it, whether it
    is kept, and its robust distance from its language and source."""
    docs = read_documents(spark, data_dir)
    stats = materialize(with_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text"))
    return judge(stats, *fit_groups(stats)).select(
        "doc_id", "_s.n_words", "_s.word_chars", "_s.n_symbols", "_s.n_dup_lines", "_s.n_repeat_words",
        "_s.base_failed", F.col("_kept").alias("kept"), F.sqrt("_d2").alias("distance"))
