"""Stateful per-sensor jobs over readings in arrival order (``seq``):
running counts and aggregates, recent values, settings, resets, alerts and
changelogs.

Every ordered per-sensor result comes from the parallel prefix scan in
:mod:`kelvin.operators.scan`, so a sensor sending most readings does not
end up in one task. The stream forms are in :mod:`kelvin.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.operators import rolling as R
from kelvin.operators.alerts import jump_alerts, rising_alerts
from kelvin.operators.changelog import retractions, running_sum_count
from kelvin.operators.state import counts_since_reset, settings_after
from kelvin.plans.sql_fragments import CLEAN_READINGS
from kelvin.sources.tables import clean_readings, commands, readings

JUMP_THRESHOLD = 10.0
RISE_INTERVAL = 10
RECENT = 5


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_readings(readings(spark, root))


def keyed_running_count(spark: SparkSession, root: str) -> DataFrame:
    """Readings numbered 1, 2, 3 per sensor in arrival order."""
    return R.running_count(_clean(spark, root), ["id"], ["seq"], "seq").select("seq", "id", "n")


RUNNING_COUNT_SQL = f"SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM {CLEAN_READINGS}"


def resumable_running_count(spark: SparkSession, root: str) -> DataFrame:
    """The running count that the resumable stream job writes; see
    :func:`kelvin.streaming.jobs.start_running_count`."""
    return keyed_running_count(spark, root)


def keyed_list_state(spark: SparkSession, root: str, n: int = RECENT) -> DataFrame:
    """After each reading, the sensor's last ``n`` temperatures, oldest first."""
    scan = R.scan_by(_clean(spark, root), ["id"], ["seq"], "seq")
    return R.with_recent(scan, "temp", n, "recent").select("seq", "id", "recent")


RECENT_TEMPS_SQL = f"""
SELECT seq, id, list(temp) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS recent
FROM {CLEAN_READINGS}
"""


def keyed_map_state(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's settings after applying its commands in order."""
    return settings_after(commands(spark, root))


SETTINGS_SQL = """
WITH r AS (SELECT id, max(cmd_id) AS reset_id FROM sensor_commands WHERE op = 'reset' GROUP BY id),
t AS (SELECT id, name, arg_max({'op': op, 'value': value}, cmd_id) AS last, max(cmd_id) AS cmd_id
      FROM sensor_commands WHERE op IN ('put', 'remove') GROUP BY id, name)
SELECT t.id, t.name, t.last.value AS value, t.cmd_id FROM t LEFT JOIN r ON t.id = r.id
WHERE t.last.op = 'put' AND (r.reset_id IS NULL OR t.cmd_id > r.reset_id)
"""


def keyed_reducing_state(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, the sensor's readings counted since its latest reset command."""
    resets = (commands(spark, root).where(F.col("op") == "reset")
              .select("id", F.unix_seconds("issued_at").alias("ts")))
    return counts_since_reset(_clean(spark, root).select("seq", "id", "ts"), resets)


COUNT_SINCE_RESET_SQL = f"""
WITH r AS (SELECT seq, id, ts FROM {CLEAN_READINGS}),
x AS (SELECT r.seq, r.id, r.ts, max(epoch(c.issued_at)::BIGINT) AS rs FROM r
      LEFT JOIN sensor_commands c ON c.op = 'reset' AND c.id = r.id AND epoch(c.issued_at)::BIGINT <= r.ts
      GROUP BY r.seq, r.id, r.ts)
SELECT seq, id, row_number() OVER (PARTITION BY id, rs ORDER BY ts, seq) AS cnt FROM x
"""


def rolling_max(spark: SparkSession, root: str) -> DataFrame:
    """Running maximum temperature per sensor with the time of its first reading."""
    return R.rolling_max(_clean(spark, root))


ROLLING_MAX_SQL = f"""
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS timestamp,
       max(temp) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS temperature
FROM {CLEAN_READINGS}
"""


def rolling_max_by(spark: SparkSession, root: str) -> DataFrame:
    """After each reading, the sensor's reading holding the running maximum (earliest on ties)."""
    return R.rolling_max_by(_clean(spark, root))


ROLLING_MAX_ROW_SQL = f"""
SELECT seq, id, arg_max(ts, (temp, -seq)) OVER w AS timestamp, max(temp) OVER w AS temperature
FROM {CLEAN_READINGS} WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def rolling_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Running maximum per sensor paired with the latest reading's time."""
    return R.rolling_reduce(_clean(spark, root))


ROLLING_REDUCE_SQL = f"""
SELECT seq, id, ts AS timestamp,
       max(temp) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS temperature
FROM {CLEAN_READINGS}
"""


def jump_alert(spark: SparkSession, root: str, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Readings differing from the sensor's previous reading by at least ``threshold`` degrees."""
    return (jump_alerts(_clean(spark, root), threshold)
            .select("seq", "id", F.col("ts").alias("timestamp"), "last_temp", "temp"))


JUMPS_SQL = f"""
SELECT seq, id, ts AS timestamp, last_temp, temp FROM (
  SELECT *, lag(temp) OVER (PARTITION BY id ORDER BY seq) AS last_temp FROM {CLEAN_READINGS})
WHERE last_temp IS NOT NULL AND abs(temp - last_temp) >= 10.0
"""


def rising_alert(spark: SparkSession, root: str, interval: int = RISE_INTERVAL) -> DataFrame:
    """Alerts when a sensor's temperature rises and does not fall for ``interval`` seconds."""
    return rising_alerts(_clean(spark, root), interval)


def retract_stream(spark: SparkSession, root: str) -> DataFrame:
    """Changelog of each sensor's running mean: add, or retract-then-add when it changes."""
    rows = running_sum_count(_clean(spark, root), ["id"], ["seq"])
    avg = F.col("_sum") / F.col("_cnt")
    prev = F.try_divide("_psum", "_pcnt")
    out = retractions(rows, F.struct(prev.alias("avgTemp")), F.struct(avg.alias("avgTemp")),
                      F.col("_cnt") == 1, ~avg.eqNullSafe(prev))
    return out.select("seq", "is_add", "id", "_msg.avgTemp")


# Per sensor in arrival order, the state (last temperature, due time) is
# folded row by row; fired due times and those pending at the end are alerts.
RISING_ALERTS_SQL = f"""
WITH RECURSIVE r AS (
  SELECT id, ts, temp, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM {CLEAN_READINGS}),
s(id, rn, last, due, fired) AS (
  SELECT id, CAST(0 AS BIGINT), CAST(4.9e-324 AS DOUBLE), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
  FROM (SELECT DISTINCT id FROM r)
  UNION ALL
  SELECT s.id, r.rn, r.temp,
         CASE WHEN r.temp > s.last AND (s.due IS NULL OR s.due <= r.ts) THEN r.ts + 10
              WHEN r.temp < s.last THEN NULL
              WHEN s.due IS NOT NULL AND s.due <= r.ts THEN NULL
              ELSE s.due END,
         CASE WHEN s.due IS NOT NULL AND s.due <= r.ts THEN s.due END
  FROM s JOIN r ON r.id = s.id AND r.rn = s.rn + 1),
a AS (
  SELECT id, fired AS alert_ts FROM s WHERE fired IS NOT NULL
  UNION ALL
  SELECT s.id, s.due FROM s JOIN (SELECT id, max(rn) AS rn FROM r GROUP BY id) e ON s.id = e.id AND s.rn = e.rn
  WHERE s.due IS NOT NULL)
SELECT id, alert_ts, '传感器' || id || '温度值连续10秒上升' AS message FROM a
"""


# Per sensor in arrival order, a sequential (sum, count) accumulator; a
# reading that changes the mean retracts the old mean and adds the new one.
AVERAGE_CHANGELOG_SQL = f"""
WITH RECURSIVE r AS (
  SELECT seq, id, temp, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM {CLEAN_READINGS}),
s(id, rn, seq, total, cnt, avg, prev) AS (
  SELECT id, rn, seq, temp, CAST(1 AS BIGINT), temp, CAST(NULL AS DOUBLE) FROM r WHERE rn = 1
  UNION ALL
  SELECT s.id, r.rn, r.seq, s.total + r.temp, s.cnt + 1, (s.total + r.temp) / (s.cnt + 1), s.avg
  FROM s JOIN r ON r.id = s.id AND r.rn = s.rn + 1)
SELECT seq, true AS is_add, id, avg AS avgTemp FROM s WHERE prev IS NULL OR avg <> prev
UNION ALL
SELECT seq, false AS is_add, id, prev AS avgTemp FROM s WHERE prev IS NOT NULL AND avg <> prev
"""
