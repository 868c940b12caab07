"""Readings judged by the settings that held for their sensor at that time.

Readings and changes of a setting are merged into one ordered stream of events per
sensor, and the last change is carried forward. It is a prefix scan, so a hot
sensor is spread over time ranges. Events have the columns ``id``, ``ts``, ``kind``
(0 for changes, 1 for readings, so a change applies from its own second on),
``rank`` (the order within a second) and what the two sides bring along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.operators.rolling import scan_by, with_previous
from kelvin.operators.scan import BUCKET, KeyedScan, before

CHANGE, READING = 0, 1
EVENT_ORDER = ["ts", "kind", "rank"]


def merged_events(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """One table of ``readings`` (id, ts, seq, ...) and ``changes`` (id, ts, cmd_id, ...)."""
    return (changes.withColumnRenamed("cmd_id", "rank").withColumn("kind", F.lit(CHANGE))
            .unionByName(readings.withColumnRenamed("seq", "rank").withColumn("kind", F.lit(READING)), allowMissingColumns=True))


def readings_with(events: DataFrame, setting: str, bucket_rows: int | None = None) -> tuple[KeyedScan, DataFrame]:
    """The readings among ``events``, with the value of ``setting`` that held for each; and their scan."""
    scan = scan_by(events, ["id"], EVENT_ORDER, "ts", bucket_rows)
    change = F.when(F.col("kind") == CHANGE, F.struct("ts", "rank", F.col(setting).alias("value")))
    rows = scan.rows.withColumn("_own", F.max(change).over(scan.frame())).where(F.col("kind") == READING)
    carried = scan.carry([F.max(change).alias("_last")], lambda w: [F.max("_last").over(before(w)).alias("_carried")])
    return scan, scan.attach(rows, carried).withColumn(setting, F.coalesce("_own", "_carried")["value"]).drop("_own", "_carried")


def threshold_changes(commands: DataFrame, default: float, name: str = "threshold") -> DataFrame:
    """Changes of a sensor's threshold: plain decimal numbers set it, ``remove`` and ``reset`` restore the default."""
    number = F.when(F.col("value").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), F.col("value").try_cast("double"))
    value = F.when((F.col("op") == "put") & (F.col("name") == name), number).when(
        (F.col("op") == "reset") | ((F.col("op") == "remove") & (F.col("name") == name)), F.lit(default))
    return commands.select("id", F.unix_seconds("issued_at").alias("ts"), "cmd_id", value.alias("threshold")).where("threshold is not null")


def hot_readings(events: DataFrame, default: float, gap: int) -> DataFrame:
    """Readings above their threshold; ``starts`` marks those that don't follow a hot one within ``gap`` seconds."""
    scan, rows = readings_with(events, "threshold")
    hot = F.col("temp") > F.coalesce("threshold", F.lit(default))
    rows = with_previous(scan, "_was", "_before", df=rows.withColumn("_was", F.struct(hot.alias("hot"), F.col("ts").alias("at"))))
    follows = F.coalesce(F.col("_before.hot") & (F.col("ts") - F.col("_before.at") <= gap), F.lit(False))
    return rows.where("_was.hot").select("id", "ts", "kind", "rank", "temp", (~follows).alias("starts"))


def episodes(hot: DataFrame, bucket_rows: int | None = None, count: int | None = None) -> DataFrame:
    """One row per run of hot readings: its first reading, times, length and peak. ``count`` bounds their number."""
    scan = scan_by(hot, ["id"], ["ts", "rank"], "ts", bucket_rows, count=count)
    start = F.when(F.col("starts"), F.struct("ts", "rank"))
    rows = scan.rows.withColumn("_own", F.max(start).over(scan.frame()))
    carried = scan.carry([F.max(start).alias("_last")], lambda w: [F.max("_last").over(before(w)).alias("_carried")])
    return (scan.attach(rows, carried).drop(BUCKET).groupBy("id", F.coalesce("_own", "_carried").alias("first"))
            .agg(F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("readings"), F.max("temp").alias("peak_temp"))
            .select(F.col("first.rank").alias("first_seq"), "id", F.col("first.ts").alias("start_ts"), "end_ts", "readings", "peak_temp"))
