"""Find each query vector's nearest vectors by counting collisions on single projections.

A vector is projected on many directions, and each direction keeps all vectors in sorted order.
Around a query's own place in every order lies a window; a vector close to the query lies inside
most windows, others inside fewer. Vectors met in enough windows are compared with the query. The
windows grow from a small radius, each time adding only what lies beyond the last ones, until the
nearest vectors found lie within the radius that the windows cover.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources.tables import table_path

NEAREST = 5
PROJECTIONS = 64
WINDOW = 1.4           # half a window's width, in radii
COLLISIONS = 0.79      # share of the windows that a vector must lie in
GROWTH = 1.3           # of the radius, from one round to the next
ROUNDS = 8
BLOCK = 16_384         # vectors in one task
QUERIES = 4_096        # queries in one task, at most
SAMPLE = 4_096         # vectors that tell how far a query's nearest ones are at most


def directions(size: int, count: int = PROJECTIONS) -> np.ndarray:
    """``count`` fixed directions of ``size`` dimensions, at right angles in groups of ``size``;
    scaled so that the projections of vectors at distance r differ by about r."""
    random = np.random.default_rng(size)
    turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-count // size))]
    return np.concatenate(turns, axis=1)[:, :count] * np.sqrt(size)


def _reach(queries: np.ndarray, ids: np.ndarray, sample: np.ndarray, sample_ids: np.ndarray, k: int) -> np.ndarray:
    """A distance within which every query surely has ``k`` vectors (2, the largest, if unknown)."""
    if len(sample) <= k:
        return np.full(len(queries), 2.0)
    likeness = queries @ sample.T
    likeness[ids[:, None] == sample_ids] = -1
    return np.sqrt(np.maximum(2 - 2 * np.partition(likeness, -k, axis=1)[:, -k], 0)) + 1e-6


def nearest_in_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                     reach: np.ndarray, k: int) -> list[tuple]:
    """(query id, vector id, cosine) of up to ``k`` of ``vectors`` for every query: those within
    ``reach`` that collide often enough, nearest first."""
    norms, query_norms = np.sqrt((vectors ** 2).sum(axis=1)), np.sqrt((queries ** 2).sum(axis=1))
    turn = directions(vectors.shape[1])
    places = (vectors / norms[:, None]) @ turn
    order = np.argsort(places, axis=0).astype(np.int32)
    radii = reach[:, None] / GROWTH ** np.arange(ROUNDS)[::-1]
    own = (queries / query_norms[:, None]) @ turn
    low, high = (np.stack([np.searchsorted(places[order[:, i], i], own[:, i, None] + side * WINDOW * radii, way)
                           for i in range(turn.shape[1])], axis=2) for side, way in ((-1, "left"), (1, "right")))
    order, needed, found = np.ascontiguousarray(order.T), COLLISIONS * turn.shape[1], []
    for q, query in enumerate(queries):
        met, scores = np.zeros(len(vectors), np.int64), np.full(len(vectors), -np.inf)
        left = right = low[q, 0]
        for step, radius in enumerate(radii[q]):
            new = [line[a:b] for line, a, b in zip(order, low[q, step], left)]
            new += [line[a:b] for line, a, b in zip(order, right, high[q, step])]
            left, right = low[q, step], high[q, step]
            met += np.bincount(np.concatenate(new), minlength=len(met))
            # Within the largest distance there is, every vector is compared.
            check = np.flatnonzero(((met >= needed) | (radius >= 2)) & (scores == -np.inf) & (ids != query_ids[q]))
            scores[check] = (vectors[check] * query).sum(axis=1) / (norms[check] * query_norms[q])
            some = np.flatnonzero(scores > -np.inf)
            if len(some) >= k and 2 - 2 * np.partition(scores[some], -k)[-k] <= radius ** 2:
                break
        best = some[np.lexsort((ids[some], -scores[some]))[:k]]
        found += [(query_ids[q], ids[i], scores[i]) for i in best]
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the ``k`` nearest vectors found for every row of
    ``vectors`` (vec_id, embedding) that ``is_query`` holds for; equal scores rank by vec_id.

    Rows without an id, and vectors that are NULL, empty, all zero, or hold NULL or non-finite
    numbers take no part. Vectors are compared with those of equal length only, and never with
    their own id. Of several rows with one id a fixed one counts. Other columns are ignored.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                            F.coalesce(is_query, F.lit(False)).alias("is_query")).where("vec_id IS NOT NULL").where(sound)
    total, asked = usable.agg(F.count("*"), F.count_if("is_query")).first()
    blocks = max(1, -(-total // BLOCK))
    slices = max(-(-asked // QUERIES), -(-2 * spark.sparkContext.defaultParallelism // blocks))
    sample = usable.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    shared = spark.sparkContext.broadcast((sample["vec_id"].to_numpy(np.int64), list(map(np.array, sample["embedding"]))))

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        sample_ids, sampled = shared.value
        rows, queries = (f.sort_values(["vec_id", "mark"]).drop_duplicates("vec_id") for f in (rows, queries))
        found = []
        for size, asked in queries.groupby(queries["embedding"].str.len()):
            alike = rows[rows["embedding"].str.len() == size]
            if alike.empty:
                continue
            asked_ids, asked = asked["vec_id"].to_numpy(np.int64), np.stack(asked["embedding"].to_list())
            known = [i for i, v in enumerate(sampled) if len(v) == size]
            near = np.stack([sampled[i] / np.sqrt((sampled[i] ** 2).sum()) for i in known]) if known else np.empty((0, int(size)))
            unit = asked / np.sqrt((asked ** 2).sum(axis=1))[:, None]
            reach = _reach(unit, asked_ids, near, sample_ids[known], k)
            found += nearest_in_block(np.stack(alike["embedding"].to_list()), alike["vec_id"].to_numpy(np.int64),
                                      asked, asked_ids, reach, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    # Every group of queries meets every block of vectors once.
    rows = usable.withColumn("mark", F.xxhash64("embedding"))
    block, part = (F.pmod(F.xxhash64(F.lit(name), "vec_id"), F.lit(n)).cast("int") for name, n in (("block", blocks), ("part", slices)))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select("vec_id", "embedding", "mark", block.alias("block"), each(slices).alias("part"))
    asking = rows.where("is_query").select("vec_id", "embedding", "mark", part.alias("part"), each(blocks).alias("block"))
    found = stored.groupBy("block", "part").cogroup(asking.groupBy("block", "part")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth stored embedding."""
    stored = spark.read.schema("vec_id long, embedding array<float>").parquet(table_path(data_dir, "embeddings"))
    return nearest_vectors(stored, F.col("vec_id") % 50 == 0)
