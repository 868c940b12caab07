"""Jobs that read sensors together with the commands sent to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.operators.settings import episodes, hot_readings, merged_events, readings_with, threshold_changes
from kelvin.operators.windows import as_time, window_start
from kelvin.plans.sql_fragments import CLEAN_READINGS
from kelvin.sources.tables import clean_readings, commands, readings

DEFAULT_THRESHOLD = 30.0
EPISODE_GAP = 60
HOUR = 3600


def overheat_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes in which a sensor stayed above the threshold set for it at that time."""
    changes = threshold_changes(commands(spark, root), DEFAULT_THRESHOLD)
    events = merged_events(clean_readings(readings(spark, root)), changes)
    return episodes(hot_readings(events, DEFAULT_THRESHOLD, EPISODE_GAP), count=events.count())


OVERHEAT_EPISODES_SQL = f"""
WITH c AS (
  SELECT id, epoch(issued_at)::BIGINT AS ts, cmd_id AS rank,
         CASE WHEN op = 'put' THEN TRY_CAST(value AS DOUBLE) ELSE 30.0 END AS v
  FROM sensor_commands
  WHERE op = 'reset' OR (name = 'threshold' AND (op = 'remove' OR regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')))),
e AS (SELECT id, ts, 0 AS kind, rank, v, NULL AS temp FROM c
      UNION ALL SELECT id, ts, 1, seq, NULL, temp FROM {CLEAN_READINGS}),
t AS (SELECT *, coalesce(last_value(v IGNORE NULLS) OVER (PARTITION BY id ORDER BY ts, kind, rank), 30.0) AS threshold FROM e),
r AS (SELECT id, ts, rank AS seq, temp, temp > threshold AS hot FROM t WHERE kind = 1),
p AS (SELECT *, lag(hot) OVER w AS was, lag(ts) OVER w AS before FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
g AS (SELECT *, count(*) FILTER (WHERE NOT coalesce(was AND ts - before <= 60, false)) OVER (PARTITION BY id ORDER BY ts, seq) AS run
      FROM p WHERE hot)
SELECT arg_min(seq, (ts, seq)) AS first_seq, id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(temp) AS peak_temp
FROM g GROUP BY id, run
"""


def site_hourly_temps(spark: SparkSession, root: str) -> DataFrame:
    """Hourly temperatures of each site, from the sensors that stood there at that time."""
    placed = (F.col("op") == "reset") | (F.col("op").isin("put", "remove") & (F.col("name") == "site"))
    moves = commands(spark, root).where(placed).select(
        "id", F.unix_seconds("issued_at").alias("ts"), "cmd_id", F.when(F.col("op") == "put", F.col("value")).alias("site"))
    _, rows = readings_with(merged_events(clean_readings(readings(spark, root)), moves), "site")
    return (rows.where("site is not null").groupBy("site", window_start("ts", HOUR).alias("_ws"), "id")
            .agg(F.count(F.lit(1)).alias("n"), F.min("temp").alias("low"), F.max("temp").alias("high"), F.sum("temp").alias("total"))
            .groupBy("site", "_ws").agg(
                F.count(F.lit(1)).alias("sensors"), F.sum("n").alias("readings"), F.min("low").alias("min_temp"),
                F.max("high").alias("max_temp"), (F.sum("total") / F.sum("n")).alias("avg_temp"))
            .select("site", as_time("_ws").alias("window_start"), "sensors", "readings", "min_temp", "max_temp", "avg_temp"))


SITE_HOURLY_TEMPS_SQL = f"""
WITH m AS (SELECT id, epoch(issued_at)::BIGINT AS ts, cmd_id AS rank, CASE WHEN op = 'put' THEN value END AS site
           FROM sensor_commands WHERE op = 'reset' OR name = 'site'),
e AS (SELECT id, ts, 0 AS kind, rank, [site] AS site, NULL AS temp FROM m
      UNION ALL SELECT id, ts, 1, seq, NULL, temp FROM {CLEAN_READINGS}),
t AS (SELECT *, (last_value(site IGNORE NULLS) OVER (PARTITION BY id ORDER BY ts, kind, rank))[1] AS stood FROM e)
SELECT stood AS site, make_timestamp((ts - ts % 3600) * 1000000) AS window_start, count(DISTINCT id) AS sensors, count(*) AS readings,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp
FROM t WHERE kind = 1 AND stood IS NOT NULL GROUP BY ALL
"""
