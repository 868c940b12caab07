"""Shuffles whose tasks stay small however many rows there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per task that a shuffle aims at; the session setting ``kelvin.taskRows`` overrides it.
DEFAULT_TASK_ROWS = 1 << 19
TASK_ROWS_CONF = "kelvin.taskRows"


def task_rows(spark: SparkSession) -> int:
    """Rows per task that shuffles aim at."""
    return max(1, int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS))))


def dealt(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` partitioned by ``keys`` into tasks of about ``DEFAULT_TASK_ROWS`` rows.

    A task that sorts or groups its rows keeps them in memory, so the number of
    tasks follows the number of rows. ``rows`` is that number, or a bound of it;
    without it ``df`` is counted, which runs what ``df`` is made from. Few rows keep
    the session's number of partitions, which adaptive execution may join up.
    """
    spark = df.sparkSession
    tasks = -(-(df.count() if rows is None else rows) // task_rows(spark))
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
