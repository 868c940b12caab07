"""Exact nearest vectors by inner product, with bounds from segment statistics.

Cut a vector into segments and keep each segment's mean and deviation. The inner
product of two vectors is at most the sum over segments of
``length * (mean * mean + deviation * deviation)``. Finer segments tighten that
bound, so candidates are ruled out from coarse to fine, and only survivors
are multiplied in full.

Queries and candidates are dealt into blocks of bounded size; every pair of a
query block and a candidate block is one small task, and the best results of a
query's blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.llm.storage import materialized

# Rows of a block. A task holds one block of queries and one of candidates.
BLOCK = 8192
# Segments per vector, coarse to fine.
RESOLUTIONS = (2, 8)


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that products of rows are bounds."""
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    parts = [x[:, a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return np.column_stack([s * np.sqrt(p.shape[1]) for p in parts for s in (p.mean(1), p.std(1))])


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates of each query in one block; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    levels = [(_statistics(queries, n), _statistics(vectors, n)) for n in RESOLUTIONS]
    rounding = 1e-9 * np.abs(queries).sum(1) * np.abs(vectors).max()
    found = []
    for row, query in enumerate(queries):
        bound = levels[0][1] @ levels[0][0][row]
        bound[ids == query_ids[row]] = -np.inf
        # The most promising candidates give a score that the k best must reach.
        first = np.argpartition(-bound, min(8 * k, len(ids) - 1))[:8 * k]
        reached = np.sort(vectors[first[bound[first] > -np.inf]] @ query)
        least = reached[-k] - rounding[row] if len(reached) >= k else np.finfo(float).min
        left = np.flatnonzero(bound >= least)
        for own, others in levels[1:]:
            left = left[others[left] @ own[row] >= least]
        scores = vectors[left] @ query
        top = np.argsort(-scores, kind="stable")[:k]
        found.append((np.full(len(top), query_ids[row]), ids[left[top]], scores[top]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``is_query`` holds.

    ``is_query`` is a condition on the id column. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores rank by smaller id, and a row
    never finds its own id. Rows with a null id, a null vector, or a null or
    non-finite component take no part, and vectors are compared with vectors of
    the same length only. Of rows that repeat an id, the one with the smallest
    vector counts. Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.col(id_col).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialized(
        vectors.where(F.coalesce(usable, F.lit(False))).groupBy(F.col(id_col).cast("bigint").alias(id_col))
        .agg(F.min(vector).alias("vector")).select(F.col(id_col).alias("id"), "vector", is_query.alias("asks")))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-asking // BLOCK) or 1

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    size = F.size("vector").alias("size")
    asks = rows.where("asks").select("id", "vector", size, own(query_blocks).alias("q"), every(blocks).alias("c"))
    others = rows.select("id", "vector", size, every(query_blocks).alias("q"), own(blocks).alias("c"))

    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or found.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(queries["id"].to_numpy(), np.stack(queries["vector"].to_list()),
                     found["id"].to_numpy(), np.stack(found["vector"].to_list()), k)

    key = ["size", "q", "c"]
    best = asks.groupBy(*key).cogroup(others.groupBy(*key)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every 50th id, on components rounded down to 1/256."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return nearest_vectors(
        vectors.where(finite).select("vec_id", steps.alias("embedding")), F.col("vec_id") % 50 == 0, 5,
    ).withColumn("score", F.col("score").cast("bigint"))
