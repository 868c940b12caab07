"""Repartitioning of readings and per-task processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.operators.tasks import dealt


def one_per_message(df: DataFrame, ident: str) -> DataFrame:
    """Drop copies of a message (identical rows) in tasks of bounded size."""
    return dealt(df, ident).dropDuplicates()


def by_key(df: DataFrame, n: int, key: str = "id", ident: str = "seq", out: str = "partition") -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys (nulls included) share one.

    A hot key makes its partition large, so copies are dropped before: the
    partitions only pass their rows on and keep none in memory.
    """
    return one_per_message(df, ident).repartition(n, key).withColumn(out, F.spark_partition_id())


def spread(df: DataFrame, n: int, ident: str = "seq", out: str = "partition") -> DataFrame:
    """Spread rows over ``n`` partitions regardless of key.

    Rows are hashed on the message id, which spreads a hot key evenly, keeps
    the assignment deterministic when a task is retried. Copies are dropped before,
    as ``n`` partitions may be too few to hold their rows in memory.
    """
    return one_per_message(df, ident).repartition(n, ident).withColumn(out, F.spark_partition_id())


def gather(df: DataFrame, ident: str = "seq", out: str = "partition") -> DataFrame:
    """Move every row into a single partition (meant for already reduced results)."""
    return one_per_message(df, ident).repartition(1).withColumn(out, F.spark_partition_id())


def per_task(df: DataFrame, schema: str, process: Callable[[pd.DataFrame, int, object], pd.DataFrame],
             setup: Callable[[int], object] | None = None,
             teardown: Callable[[int, object], None] | None = None) -> DataFrame:
    """Run ``process(batch, task_index, resource)`` over each partition's Arrow batches.

    ``setup`` runs once per task before its first row and returns the task's
    resource; ``teardown`` gets it once after the last row, also when the task
    fails.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else 0
        resource = setup(index) if setup else None
        try:
            for batch in batches:
                yield process(batch, index, resource)
        finally:
            if teardown:
                teardown(index, resource)
    return df.mapInPandas(run, schema)
