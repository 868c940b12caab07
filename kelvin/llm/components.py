"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.storage import materialized


# Edges that a task joins up on its own.
TASK_EDGES = 500_000


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join up the edges of one task: an edge from each node to the smallest one that it reaches."""
    above: dict = {}

    def top(node: object) -> object:
        while (higher := above.setdefault(node, node)) != node:
            above[node] = above[higher]
            node = higher
        return node

    kind = pa.int64()
    for batch in batches:
        kind = batch.column(0).type
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = sorted((top(a), top(b)))
            above[b] = a
    lower = [(node, top(node)) for node in above]
    columns = zip(*(edge for edge in lower if edge[0] != edge[1]), strict=True) if any(a != b for a, b in lower) else ([], [])
    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c in columns], ["a", "b"])


def _named(edges: DataFrame) -> DataFrame:
    """Nodes and components of a graph of stars."""
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """The smallest node reachable from each node that has an edge.

    ``edges`` has the columns ``a`` and ``b``. Returns ``node`` and
    ``component``. Each task first joins up its own edges, half a million or so,
    which leaves one edge per node; a graph of one task is done then. In larger
    ones, edges are moved step by step onto each neighbourhood's smallest node: to
    larger neighbours first, then to smaller ones, until every component is a
    star. Minima are aggregated before the shuffle and joined back, so a node with
    very many edges is no bottleneck.
    """
    edges = materialized(edges.where("a <> b").select("a", "b"))
    tasks = 1 + edges.count() // task_edges
    edges = materialized(edges.coalesce(tasks).mapInArrow(_stars, edges.schema))
    if tasks == 1:
        return _named(edges)
    edges = materialized(edges.distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = materialized(
            smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct())
        if state == (state := _state(edges)):
            return _named(edges)
