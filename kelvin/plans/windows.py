"""Windowed jobs over readings: tumbling, sliding, session and count windows,
row frames, approximate statistics and event-time timers.

Time windows are epoch-aligned on the event time ``ts`` (epoch seconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions.udfs import average
from kelvin.operators import windows as W
from kelvin.plans.sql_fragments import CLEAN_READINGS, DISTINCT_READINGS
from kelvin.sources.tables import clean_readings, distinct_messages, readings

WINDOW = 15
TABLE_WINDOW = 10
SESSION_GAP = 60


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_readings(readings(spark, root))


def _window_cols(size: int):
    return [W.as_time("_ws").alias("window_start"), W.as_time(F.col("_ws") + size).alias("window_end")]


def _sql_start(size: int) -> str:
    return f"ts - (ts % {size} + {size}) % {size}"


def tumble_count(spark: SparkSession, root: str, size: int = WINDOW) -> DataFrame:
    """Readings per sensor in each ``size``-second tumbling window of event time."""
    df = readings(spark, root, "seq", "id", "ts").where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    out = W.tumbling(df, size, [F.count(F.lit(1)).alias("cnt")])
    return out.select("id", *_window_cols(size), "cnt")


WINDOW_COUNTS_SQL = f"""
SELECT id, make_timestamp(({_sql_start(15)}) * 1000000) AS window_start, make_timestamp(({_sql_start(15)} + 15) * 1000000) AS window_end,
       count(*) AS cnt
FROM {DISTINCT_READINGS} WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""


def tumble_apply(spark: SparkSession, root: str, size: int = WINDOW) -> DataFrame:
    """Whole-window counts keyed by (sensor, temperature); the temperature is not output."""
    df = clean_readings(readings(spark, root)).withColumn("_ws", W.window_start("ts", size))
    grouped = W.grouped_once(df, ["id", "_ws"]).groupBy("id", "_ws", "temp").agg(
        F.count(F.lit(1)).alias("cnt"))
    return grouped.select("id", ((F.col("_ws") + size) * 1000).alias("window_end_ms"), "cnt")


WINDOW_TEMP_COUNTS_SQL = f"""
SELECT id, ({_sql_start(15)} + 15) * 1000 AS window_end_ms, count(*) AS cnt
FROM {CLEAN_READINGS} GROUP BY id, {_sql_start(15)}, temp
"""


def tumble_sum(spark: SparkSession, root: str, size: int = WINDOW) -> DataFrame:
    """Summed temperature per sensor and window, on the window's first-arrived reading's time."""
    out = W.tumbling(_clean(spark, root), size,
                     [F.min(F.struct("seq", "ts")).getField("ts").alias("timestamp"),
                      F.sum("temp").alias("temperature")])
    return out.select("id", *_window_cols(size), "timestamp", "temperature")


WINDOW_SUMS_SQL = f"""
SELECT id, make_timestamp(({_sql_start(15)}) * 1000000) AS window_start, make_timestamp(({_sql_start(15)} + 15) * 1000000) AS window_end,
       arg_min(ts, seq) AS timestamp, sum(temp) AS temperature
FROM {CLEAN_READINGS} GROUP BY 1, 2, 3
"""


def coldest(df: DataFrame, size: int) -> DataFrame:
    """Coldest whole reading per sensor and window; the smallest ``seq`` wins ties.

    A minimum is unaffected by redelivered copies, so no dedupe is needed and
    the minimum is partially aggregated before the shuffle.
    """
    best = F.min(F.struct(F.col("temp").alias("t"), F.col("seq").alias("s"), F.col("ts").alias("ts")))
    out = (df.withColumn("_ws", W.window_start("ts", size))
           .groupBy("id", "_ws").agg(best.alias("_b")))
    return out.select("id", *_window_cols(size), F.col("_b.ts").alias("timestamp"),
                      F.col("_b.t").alias("temperature"), F.col("_b.s").alias("seq"))


def tumble_min_by(spark: SparkSession, root: str, size: int = WINDOW) -> DataFrame:
    """Coldest reading per sensor and ``size``-second window (also used with one day)."""
    return coldest(_clean(spark, root), size)


def coldest_sql(size: int, source: str = CLEAN_READINGS) -> str:
    return f"""
SELECT id, make_timestamp(({_sql_start(size)}) * 1000000) AS window_start,
       make_timestamp(({_sql_start(size)} + {size}) * 1000000) AS window_end,
       arg_min(ts, (temp, seq)) AS timestamp, min(temp) AS temperature, arg_min(seq, (temp, seq)) AS seq
FROM {source} GROUP BY 1, 2, 3
"""


COLDEST_PER_WINDOW_SQL = coldest_sql(WINDOW)


def table_tumble(spark: SparkSession, root: str, size: int = TABLE_WINDOW) -> DataFrame:
    """Per sensor and window: count, mean temperature and window end."""
    out = W.tumbling(_clean(spark, root), size,
                     [F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp")])
    return out.select("id", "cnt", "avg_temp", W.as_time(F.col("_ws") + size).alias("window_end"))


WINDOW_COUNT_AVG_SQL = f"""
SELECT id, count(*) AS cnt, avg(temp) AS avg_temp, make_timestamp(({_sql_start(10)} + 10) * 1000000) AS window_end
FROM {CLEAN_READINGS} GROUP BY id, 4
"""


def sql_tumble(spark: SparkSession, root: str, size: int = TABLE_WINDOW) -> DataFrame:
    """The tumbling count and mean in SQL over table ``sensor(id, temp, rt)``."""
    (distinct_messages(clean_readings(readings(spark, root)))
     .select("id", "temp", F.timestamp_seconds("ts").alias("rt"))
     .createOrReplaceTempView("sensor"))
    return spark.sql(f"""
        SELECT id, count(id) AS cnt, avg(temp) AS avgTemp, window.end AS window_end
        FROM sensor GROUP BY id, window(rt, '{size} seconds')""")


WINDOW_COUNT_AVG_TEMP_SQL = f"""
SELECT id, count(*) AS cnt, avg(temp) AS avgTemp, make_timestamp(({_sql_start(10)} + 10) * 1000000) AS window_end
FROM {CLEAN_READINGS} GROUP BY id, 4
"""


def window_udaf(spark: SparkSession, root: str, size: int = WINDOW) -> DataFrame:
    """Per sensor and window, the mean through the mergeable (sum, count) user aggregate."""
    out = W.tumbling(_clean(spark, root), size,
                     [F.count(F.lit(1)).alias("cnt"), average("temp").alias("avg_temp")])
    return out.select("id", *_window_cols(size), "cnt", "avg_temp")


WINDOW_AVERAGES_SQL = f"""
SELECT id, make_timestamp(({_sql_start(15)}) * 1000000) AS window_start, make_timestamp(({_sql_start(15)} + 15) * 1000000) AS window_end,
       count(*) AS cnt, avg(temp) AS avg_temp
FROM {CLEAN_READINGS} GROUP BY 1, 2, 3
"""


def sliding_window_avg(spark: SparkSession, root: str, size: int = 3600, slide: int = 900) -> DataFrame:
    """Per sensor, count and mean over ``size``-second windows advancing every ``slide`` seconds."""
    df = distinct_messages(_clean(spark, root))
    out = W.sliding_by_panes(df, size, slide)
    return out.select("id", *_window_cols(size), "cnt", (F.col("_sum") / F.col("cnt")).alias("avg_temp"))


SLIDING_AVERAGES_SQL = f"""
SELECT id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       count(*) AS cnt, avg(temp) AS avg_temp
FROM (SELECT id, temp, {_sql_start(900)} - 900 * k AS ws FROM {CLEAN_READINGS}, range(4) t(k))
GROUP BY id, ws
"""


def session_count(spark: SparkSession, root: str, gap: int = SESSION_GAP) -> DataFrame:
    """Readings per sensor in event-time sessions; gaps longer than ``gap`` seconds split them."""
    df = readings(spark, root, "seq", "id", "ts").where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    out = W.sessions(df, gap)
    return out.select("id", W.as_time("_start").alias("session_start"),
                      W.as_time(F.col("_last") + gap).alias("session_end"), "cnt")


SESSIONS_SQL = f"""
WITH r AS (SELECT id, ts, seq FROM {DISTINCT_READINGS} WHERE id IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) IS NULL
                      OR ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) > 60 THEN 1 ELSE 0 END AS s
      FROM r),
g AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT id, make_timestamp((min(ts)) * 1000000) AS session_start, make_timestamp((max(ts) + 60) * 1000000) AS session_end, count(*) AS cnt
FROM g GROUP BY id, sid
"""


def count_window_sliding(spark: SparkSession, root: str, size: int = 10, slide: int = 2) -> DataFrame:
    """At every ``slide``-th reading of a sensor, the mean of its last ``size`` readings."""
    return W.count_window_sliding(_clean(spark, root), size, slide).select("id", "seq", "n", "avg_temp")


SLIDING_COUNT_AVERAGES_SQL = f"""
SELECT id, seq, n, avg_temp FROM (
  SELECT id, seq, row_number() OVER w AS n,
         avg(temp) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
  FROM {CLEAN_READINGS} WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE n % 2 = 0
"""


def count_window_tumbling(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Mean temperature over each complete block of ``size`` consecutive readings of a sensor."""
    return W.count_window_tumbling(_clean(spark, root), size)


BLOCK_AVERAGES_SQL = f"""
SELECT id, block, min(seq) AS first_seq, max(seq) AS last_seq, avg(temp) AS avg_temp
FROM (SELECT id, seq, temp, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 10 + 1 AS block
      FROM {CLEAN_READINGS})
GROUP BY id, block HAVING count(*) = 10
"""


def over_rows(spark: SparkSession, root: str, rows: int = 3) -> DataFrame:
    """Per sensor, count and mean over each reading and the two before it in event-time order."""
    return W.recent_means(_clean(spark, root), ["ts", "seq"], rows).select(
        "seq", "id", F.timestamp_seconds("ts").alias("rt"), "cnt", "avg_temp")


ROW_FRAME_SQL = f"""
SELECT seq, id, make_timestamp((ts) * 1000000) AS rt, count(*) OVER w AS cnt, avg(temp) OVER w AS avg_temp
FROM {CLEAN_READINGS}
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def sql_over_rows(spark: SparkSession, root: str) -> DataFrame:
    """The three-row moving count and mean in SQL with a named window clause."""
    (distinct_messages(_clean(spark, root))
     .select("id", F.timestamp_seconds("ts").alias("rt"), "temp", "seq")
     .createOrReplaceTempView("sensor"))
    return spark.sql("""
        SELECT seq, id, rt, count(id) OVER ow AS cnt, avg(temp) OVER ow AS avg_temp
        FROM sensor
        WINDOW ow AS (PARTITION BY id ORDER BY rt, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)""")


def approx_daily_temp_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per sensor and UTC day: exact count, approximate median and 95th percentile.

    Quantile sketches merge across tasks, so each group is summarised
    partially before the shuffle.
    """
    df = distinct_messages(_clean(spark, root))
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    return (df.groupBy("id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.percentile_approx("temp", [0.5, 0.95], accuracy).alias("_q"))
            .select("id", "day", "cnt", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def approx_distinct_sensors_hourly(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct sensors per hour of event time (HLL sketch; exact at small counts).

    Sketches are built per task and merged, so the work does not depend on
    how many readings a sensor sends; copies do not change a distinct count.
    """
    df = readings(spark, root, "id", "ts").where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    out = (df.withColumn("_h", W.window_start("ts", 3600))
           .groupBy("_h").agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("sensors")))
    return out.select(W.as_time("_h").alias("window_start"), W.as_time(F.col("_h") + 3600).alias("window_end"),
                      "sensors")


def event_timer(spark: SparkSession, root: str, delay: int = 10) -> DataFrame:
    """One row per distinct event-time timer (sensor, ts + delay) with its registrations."""
    df = (readings(spark, root, "seq", "id", "ts").where(F.col("id").isNotNull() & F.col("ts").isNotNull())
          .withColumn("timer_ts", F.col("ts") + delay))
    return (W.grouped_once(df, ["id", "timer_ts"]).groupBy("id", "timer_ts")
            .agg(F.count(F.lit(1)).alias("readings")))


EVENT_TIMERS_SQL = f"""
SELECT id, ts + 10 AS timer_ts, count(*) AS readings FROM {DISTINCT_READINGS}
WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""


DAY = 86400


def daily_coldest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Coldest reading per sensor and UTC day (the tumbling coldest-reading job with one-day windows)."""
    return coldest(_clean(spark, root), DAY)


DAILY_COLDEST_SQL = coldest_sql(DAY)


SILENCE = 3600


def sensor_silence_alert(spark: SparkSession, root: str, gap: int = SILENCE) -> DataFrame:
    """Gaps of more than ``gap`` seconds of event time between a sensor's consecutive readings.

    Readings are ordered per sensor by (ts, seq) with the parallel scan, so
    a sensor sending most readings is spread over tasks. One row per gap:
    the reading before it, the reading ending it and the gap length.
    """
    from kelvin.operators.rolling import scan_by, with_previous
    df = readings(spark, root, "seq", "id", "ts").where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    scan = scan_by(df, ["id"], ["ts", "seq"], "ts")
    rows = with_previous(scan, "ts", "_prev")
    return (rows.where(F.col("ts") - F.col("_prev") > gap)
            .select("id", W.as_time("_prev").alias("silent_from"), W.as_time("ts").alias("silent_until"),
                    (F.col("ts") - F.col("_prev")).alias("gap_seconds"), F.col("seq").alias("next_seq")))


SILENCES_SQL = f"""
SELECT id, make_timestamp(p * 1000000) AS silent_from, make_timestamp(ts * 1000000) AS silent_until,
       ts - p AS gap_seconds, seq AS next_seq
FROM (SELECT id, ts, seq, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS p
      FROM {DISTINCT_READINGS} WHERE id IS NOT NULL AND ts IS NOT NULL)
WHERE ts - p > 3600
"""
