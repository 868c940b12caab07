"""Readers for the sensor tables stored as Parquet under one folder.

Every table is read with column pruning: callers name the columns they need,
so the scan's ``ReadSchema`` only holds those.

Delivery is at-least-once: a message may appear twice as an identical row.
``distinct_messages`` keeps one row per message; callers must keep the
message's identifying columns (``seq``, or ``topic_part`` and ``offset``) in
the selection so distinct messages with equal payloads stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS = "sensor_readings"
LINES = "sensor_lines"
TEXT_LINES = "text_lines"
STORED_TEMPS = "sensor_temp"
COMMANDS = "sensor_commands"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Typed readings ``seq, id, ts, temp`` (or the named subset)."""
    return table(spark, root, READINGS).select(*(columns or ("seq", "id", "ts", "temp")))


def lines(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Raw topic messages ``topic_part, offset, value`` (or the named subset)."""
    return table(spark, root, LINES).select(*(columns or ("topic_part", "offset", "value")))


def text_lines(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Lines of text files ``line_id, file, line_no, value`` (or the named subset)."""
    return table(spark, root, TEXT_LINES).select(*(columns or ("line_id", "file", "line_no", "value")))


def stored_temps(spark: SparkSession, root: str) -> DataFrame:
    """Current contents of the key-value table ``sensor_temp(id, temp)``."""
    return table(spark, root, STORED_TEMPS).select("id", "temp")


def commands(spark: SparkSession, root: str) -> DataFrame:
    """Keyed control messages ``cmd_id, id, issued_at, op, name, value``."""
    return table(spark, root, COMMANDS).select("cmd_id", "id", "issued_at", "op", "name", "value")


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per delivered message.

    Redelivered copies are identical in every column, so a distinct over the
    selected columns (which include the message id) removes exactly the copies.
    Because the grouping covers every column, filters on any of them still
    reach the Parquet scan.
    """
    return df.dropDuplicates()


def usable(temp: Column | str = "temp") -> Column:
    """A temperature that is present and a number (not NaN)."""
    t = F.col(temp) if isinstance(temp, str) else temp
    return t.isNotNull() & ~F.isnan(t)


def clean_readings(df: DataFrame) -> DataFrame:
    """Readings with an id, an event time and a usable temperature."""
    return df.where(F.col("id").isNotNull() & F.col("ts").isNotNull() & usable("temp"))


def accepted_readings(df: DataFrame) -> DataFrame:
    """Readings with id, time and temperature present (NaN kept)."""
    return df.where(F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temp").isNotNull())
