"""Keyed state folded over ordered command and reading streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.operators.rolling import scan_by
from kelvin.operators.scan import before


def settings_after(commands: DataFrame) -> DataFrame:
    """Current settings per sensor after ``put``, ``remove`` and ``reset`` in ``cmd_id`` order.

    Only the last command touching each (sensor, setting) and the last reset
    of each sensor matter, so both are plain max-by aggregates (partially
    aggregated before the shuffle); a setting survives when its last command
    is a put issued after the sensor's last reset. Returns
    ``id, name, value, cmd_id``.
    """
    last_reset = (commands.where(F.col("op") == "reset")
                  .groupBy("id").agg(F.max("cmd_id").alias("_reset")))
    last_touch = (commands.where(F.col("op").isin("put", "remove"))
                  .groupBy("id", "name")
                  .agg(F.max(F.struct("cmd_id", "op", "value")).alias("_last")))
    joined = last_touch.join(last_reset, "id", "left")
    return (joined.where((F.col("_last.op") == "put")
                         & (F.col("_reset").isNull() | (F.col("_last.cmd_id") > F.col("_reset"))))
            .select("id", "name", F.col("_last.value").alias("value"),
                    F.col("_last.cmd_id").alias("cmd_id")))


def counts_since_reset(readings: DataFrame, resets: DataFrame, key: str = "id", time: str = "ts",
                       order: str = "seq", bucket_rows: int | None = None) -> DataFrame:
    """Per reading, the key's readings counted since its latest reset at or before it.

    ``readings`` has ``key, time, order``; ``resets`` has ``key, time`` (epoch
    seconds). Readings are ordered by (time, order); a reset at the same
    second as a reading applies to it. Readings and resets are merged into
    one ordered stream per key; with N the running reading count, a
    reading's count is N minus N at the latest reset before it. Both are
    prefix scans, so a hot key is spread over time ranges. Returns
    ``order, key, cnt``.
    """
    events = (readings.select(key, time, F.lit(1).alias("_kind"), order)
              .unionByName(resets.select(key, time, F.lit(0).alias("_kind"),
                                         F.lit(None).cast("bigint").alias(order))))
    scan = scan_by(events, [key], [time, "_kind", order], time, bucket_rows)
    is_reading = (F.col("_kind") == 1).cast("bigint")
    rows = scan.rows.withColumn("_ln", F.sum(is_reading).over(scan.frame()))
    rows = rows.withColumn("_lbase", F.max(F.when(F.col("_kind") == 0, F.col("_ln"))).over(scan.frame()))
    tot = scan.carry([F.sum(is_reading).alias("_bn")],
                     lambda w: [F.coalesce(F.sum("_bn").over(before(w)), F.lit(0)).alias("_n0")],
                     source=rows)
    rows = scan.attach(rows, tot)
    marks = scan.carry([F.max(F.col("_n0") + F.col("_lbase")).alias("_bmark")],
                       lambda w: [F.max("_bmark").over(before(w)).alias("_pmark")],
                       source=rows)
    rows = scan.attach(rows, marks)
    n = F.col("_n0") + F.col("_ln")
    base = F.when(F.col("_lbase").isNotNull(), F.col("_n0") + F.col("_lbase")).otherwise(
        F.coalesce(F.col("_pmark"), F.lit(0)))
    return (rows.where(F.col("_kind") == 1)
            .select(order, key, (n - base).cast("bigint").alias("cnt")))

