"""Approximate nearest neighbours by inner product with a forest of hash prefixes.

Vectors are dealt to shards of bounded size. In a shard, every tree is a sorted array of long hash
strings, each bit the side of a random plane. A query goes down to its longest matching prefix in all
trees, then up in all of them at once, a bit at a time, until the matches are enough; these are scored
exactly. Equal vectors share all their bits, so none of a group is missed. An extra coordinate levels
the vectors' lengths, which turns the largest inner product into the smallest angle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SHARD_ROWS, QUERY_ROWS = 16_384, 1_024
TREES, PREFIX, SEED = 12, 24, 7
ENOUGH_SHARE = 0.25
FOUND = "query_id long, vec_id long, score double"


def codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One row of ``PREFIX``-bit hash strings per tree, as integers."""
    sides = (vectors @ planes.T > 0).reshape(len(vectors), TREES, PREFIX)
    return (sides @ (1 << np.arange(PREFIX - 1, -1, -1))).T


def candidates(index: np.ndarray, queries: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each query's matches per tree (tree, query), over ``index`` sorted by tree."""
    low, high = np.zeros_like(queries), np.zeros_like(queries)
    todo = np.arange(queries.shape[1])
    for free in range(PREFIX + 1):
        prefix = queries[:, todo] >> free << free
        low[:, todo] = [np.searchsorted(tree, p) for tree, p in zip(index, prefix)]
        high[:, todo] = [np.searchsorted(tree, p + (1 << free)) for tree, p in zip(index, prefix)]
        todo = todo[(high - low)[:, todo].sum(axis=0) < enough]
        if not len(todo):
            break
    return low, high


def search(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best found in one shard for each query, but not the query itself."""
    if not len(vectors) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, rows = vectors.vec_id.to_numpy(), np.stack(vectors.embedding.to_numpy()).astype(np.float64)
    asked, wanted = queries.vec_id.to_numpy(), np.stack(queries.embedding.to_numpy()).astype(np.float64)
    square = (rows**2).sum(axis=1)
    level = np.sqrt(np.maximum(square.max() - square, 0))[:, None]
    planes = np.random.default_rng(SEED).standard_normal((TREES * PREFIX, rows.shape[1] + 1))
    strings = codes(np.hstack([rows, level]), planes)
    order = np.argsort(strings, axis=1, kind="stable")
    low, high = candidates(np.take_along_axis(strings, order, axis=1),
                           codes(np.hstack([wanted, np.zeros((len(wanted), 1))]), planes),
                           TREES * max(4 * k, int(ENOUGH_SHARE * len(ids))))
    out, hit = [], np.zeros(len(ids), dtype=bool)
    for q in range(len(asked)):
        hit[:] = False
        for tree in range(TREES):
            hit[order[tree, low[tree, q]:high[tree, q]]] = True
        near = np.flatnonzero(hit & (ids != asked[q]))
        score = np.einsum("ij,j->i", rows[near], wanted[q])
        if len(near) > k:
            good = score >= np.partition(score, -k)[-k]
            near, score = near[good], score[good]
        best = np.lexsort((ids[near], -score))[:k]
        out.append(pd.DataFrame({"query_id": asked[q], "vec_id": ids[near[best]], "score": score[best]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products found for each query.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null, zero, or hold a null or
    non-finite number take no part; only vectors of equal length are compared; of rows that repeat an id
    the smallest vector counts. Ties go to the smaller id.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
                .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
                .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("length", F.size("embedding")))

    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    places = ["length", "shard", "block"]
    index = usable(vectors).withColumn("shard", deal(shards)).withColumn("block", every(blocks))
    asked = usable(queries).withColumn("block", deal(blocks)).withColumn("shard", every(shards))
    found = index.groupBy(places).cogroup(asked.groupBy(places)).applyInPandas(lambda v, q: search(v, q, k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)
