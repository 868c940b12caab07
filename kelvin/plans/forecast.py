"""Temperature forecasts from each sensor's daily cycle.

A sensor's temperature is taken as a mean and one wave a day, whose height and
peak hour are its own. Both are fitted by least squares on readings near the
sensor's median, so glitches have no say. The fit is pulled towards the mean (as if
``PULL`` readings without a wave had been seen), so a sensor with a few readings
from one hour gets no wild wave.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.operators.windows import as_time
from kelvin.sources.tables import clean_readings, distinct_messages, readings

START = datetime(2026, 2, 22, tzinfo=timezone.utc)
HOURS = 168
HOUR = 3600
GLITCH = 20.0
PULL = 5.0


def _wave(hour: Column) -> tuple[Column, Column]:
    """The two parts of a daily wave in the middle of an hour of the day."""
    angle = (hour + 0.5) * (2 * math.pi / 24)
    return F.cos(angle), F.sin(angle)


def daily_cycles(df: DataFrame, glitch: float = GLITCH, pull: float = PULL) -> DataFrame:
    """Each sensor's ``history`` (number of readings), ``level`` and daily wave ``across``, ``up``.

    ``df`` holds ``id``, ``ts`` and ``temp``, one row per reading. Readings are first counted by
    sensor, hour of day and temperature, so a busy sensor leaves no more rows than it has
    different values. Readings more than ``glitch`` degrees from the median only count in ``history``.
    """
    cells = (df.groupBy("id", F.floor(F.pmod("ts", F.lit(24 * HOUR)) / HOUR).alias("hour"), "temp")
             .agg(F.count(F.lit(1)).alias("n")))
    median = F.percentile("temp", F.lit(0.5), F.col("n")).over(Window.partitionBy("id"))
    x, y = _wave(F.col("hour"))
    near = F.when(F.abs(F.col("temp") - F.col("median")) <= glitch, F.col("n")).otherwise(0)
    cells = cells.withColumn("median", median).select("id", "n", "median", near.alias("w"), x.alias("x"), y.alias("y"),
                                                      (F.col("temp") - F.col("median")).alias("t"))
    total = lambda *factors: F.sum(math.prod((F.col(f) for f in factors), start=F.col("w")))
    sums = cells.groupBy("id").agg(
        F.sum("n").alias("history"), F.first("median").alias("median"), F.sum("w").alias("w"),
        *(total(*name).alias(name) for name in ("x", "y", "t", "xx", "xy", "yy", "xt", "yt")))
    spread = lambda a, b: F.col(a + b) - F.coalesce(F.try_divide(F.col(a) * F.col(b), F.col("w")), F.lit(0.0))
    xx, yy, xy, xt, yt = spread("x", "x") + pull, spread("y", "y") + pull, spread("x", "y"), spread("x", "t"), spread("y", "t")
    scale = xx * yy - xy * xy
    waves = sums.withColumns({"across": (xt * yy - yt * xy) / scale, "up": (yt * xx - xt * xy) / scale})
    offset = F.try_divide(F.col("t") - F.col("across") * F.col("x") - F.col("up") * F.col("y"), F.col("w"))
    return waves.select("id", "history", (F.col("median") + F.coalesce(offset, F.lit(0.0))).alias("level"), "across", "up")


def temp_forecast(spark: SparkSession, root: str, start: datetime = START, hours: int = HOURS) -> DataFrame:
    """Expected temperature of every sensor in each of the ``hours`` from ``start`` on.

    Only readings before ``start`` count. Sensors without any get no forecast.
    """
    first = int(start.timestamp())
    past = distinct_messages(clean_readings(readings(spark, root)).where(F.col("ts") < first))
    ahead = F.explode(F.sequence(F.lit(first), F.lit(first + (hours - 1) * HOUR), F.lit(HOUR)))
    rows = daily_cycles(past).withColumn("_ws", ahead)
    x, y = _wave(F.floor(F.pmod("_ws", F.lit(24 * HOUR)) / HOUR))
    return rows.select("id", as_time("_ws").alias("window_start"), "history",
                       (F.col("level") + F.col("across") * x + F.col("up") * y).alias("forecast"))
