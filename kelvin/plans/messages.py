"""Jobs over raw sensor messages (``sensor_lines``): lengths, fields, parsing,
relays to other topics, CSV tables and per-partition counts.

A message is identified by (topic_part, offset); redelivered copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions.parse import split_messages, with_parsed
from kelvin.functions.strings import number_text, reading_text, split_keep_leading
from kelvin.operators.changelog import retractions, running_sum_count
from kelvin.operators.rolling import running_count
from kelvin.operators.windows import as_time, window_start
from kelvin.plans.sql_fragments import number_text as sql_number_text
from kelvin.plans.sql_fragments import parsed_lines, split_tokens
from kelvin.sources.tables import distinct_messages, lines

SENSOR_PREFIX = "sensor_1"
RELAY_SENSOR = "sensor_6"


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return distinct_messages(lines(spark, root))


def map_line_length(spark: SparkSession, root: str) -> DataFrame:
    """Length in code points of every message (null for a null message)."""
    return distinct_messages(lines(spark, root).select("topic_part", "offset", F.length("value").alias("length")))


LINE_LENGTH_SQL = """
SELECT topic_part, "offset", CAST(length(value) AS INTEGER) AS length
FROM (SELECT DISTINCT topic_part, "offset", value FROM sensor_lines)
"""


def flatmap_fields(spark: SparkSession, root: str) -> DataFrame:
    """One row per comma-separated field of every message, with its position."""
    return (_messages(spark, root)
            .select("topic_part", "offset",
                    F.posexplode(split_keep_leading("value", ",")).alias("pos", "field")))


MESSAGE_FIELDS_SQL = f"""
SELECT topic_part, "offset", CAST(i - 1 AS INTEGER) AS pos, f[i] AS field
FROM (SELECT topic_part, "offset", f, unnest(generate_series(1, len(f))) AS i
      FROM (SELECT topic_part, "offset", {split_tokens('value', ',')} AS f
            FROM (SELECT DISTINCT topic_part, "offset", value FROM sensor_lines)))
"""


def filter_prefix(spark: SparkSession, root: str, prefix: str = SENSOR_PREFIX) -> DataFrame:
    """Messages whose text starts with ``prefix`` exactly (case- and character-exact)."""
    return (lines(spark, root).where(F.col("value").startswith(prefix))
            .dropDuplicates())


PREFIXED_MESSAGES_SQL = """
SELECT DISTINCT topic_part, "offset", value FROM sensor_lines
WHERE starts_with(value, 'sensor_1')
"""


def parsed_readings(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(readings, rejects) of the topic under the record rule (at least three fields)."""
    return split_messages(_messages(spark, root))


def topic_parse_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of every message that parses; see :func:`parsed_readings` for rejects."""
    good, _ = parsed_readings(spark, root)
    return good.select("topic_part", "offset", "id", "timestamp", "temperature")


PARSED_READINGS_SQL = f"""
SELECT topic_part, "offset", id, timestamp, temperature
FROM {parsed_lines(exact_fields=False, finite_only=False)} WHERE valid
"""


def topic_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and hour of event time: count, min, max and mean of finite temperatures."""
    good, _ = split_messages(_messages(spark, root), finite_only=True)
    return (good.withColumn("_h", window_start("timestamp", 3600))
            .groupBy("id", "_h")
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("temperature").alias("min_temp"),
                 F.max("temperature").alias("max_temp"), F.avg("temperature").alias("avg_temp"))
            .select("id", as_time("_h").alias("window_start"), "cnt", "min_temp", "max_temp",
                    "avg_temp"))


HOURLY_TOPIC_STATS_SQL = f"""
SELECT id, make_timestamp((timestamp - (timestamp % 3600 + 3600) % 3600) * 1000000) AS window_start,
       count(*) AS cnt, min(temperature) AS min_temp, max(temperature) AS max_temp,
       avg(temperature) AS avg_temp
FROM {parsed_lines(exact_fields=False, finite_only=True)} WHERE valid
GROUP BY 1, 2
"""


def topic_text_relay(spark: SparkSession, root: str) -> DataFrame:
    """Record text of every parsed message, ready to publish without a message key."""
    good, _ = parsed_readings(spark, root)
    return good.select("topic_part", "offset",
                       reading_text("id", "timestamp", "temperature").alias("value"))


RECORD_TEXT_SQL = f"""
SELECT topic_part, "offset",
       'SensorReading{{id=''' || id || ''', timestamp=' || CAST(timestamp AS VARCHAR)
       || ', temperature=' || {sql_number_text('temperature')} || '}}' AS value
FROM {parsed_lines(exact_fields=False, finite_only=False)} WHERE valid
"""


def csv_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The topic read as a typed CSV table ``(id, timestamp, temp)``: (rows, rejects)."""
    return split_messages(_messages(spark, root), exact_fields=True)


def topic_table_relay(spark: SparkSession, root: str, sensor: str = RELAY_SENSOR) -> DataFrame:
    """CSV messages ``id,temp`` of one sensor's rows of the CSV table."""
    good, _ = csv_table(spark, root)
    return (good.where(F.col("id") == sensor)
            .select("topic_part", "offset",
                    F.concat(F.col("id"), F.lit(","), number_text("temperature")).alias("value")))


SENSOR_CSV_MESSAGES_SQL = f"""
SELECT topic_part, "offset", id || ',' || {sql_number_text('temperature')} AS value
FROM {parsed_lines(exact_fields=True, finite_only=False)} WHERE valid AND id = 'sensor_6'
"""


def csv_file_output(spark: SparkSession, root: str, sensor: str = RELAY_SENSOR) -> DataFrame:
    """One sensor's rows of the CSV table, shaped for the ``(id, temperature)`` CSV sink.

    :func:`kelvin.sinks.files.write_csv_table` writes them as a headerless folder.
    """
    good, _ = csv_table(spark, root)
    return (good.where(F.col("id") == sensor)
            .select("topic_part", "offset", "id", "temperature"))


SENSOR_CSV_ROWS_SQL = f"""
SELECT topic_part, "offset", id, temperature
FROM {parsed_lines(exact_fields=True, finite_only=False)} WHERE valid AND id = 'sensor_6'
"""


def csv_sensor_count_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor count and mean temperature of the CSV table as a retract changelog.

    Arrival order is (topic_part, offset). The table is registered as the
    view ``sensor_csv``; rejected lines are left out (see :func:`csv_table`).
    """
    good, _ = csv_table(spark, root)
    good.createOrReplaceTempView("sensor_csv")
    rows = running_sum_count(good, ["id"], ["topic_part", "offset"], value="temperature")
    new = F.struct(F.col("_cnt").alias("cnt"), (F.col("_sum") / F.col("_cnt")).alias("avg_temp"))
    old = F.struct(F.col("_pcnt").alias("cnt"), F.try_divide("_psum", "_pcnt").alias("avg_temp"))
    out = retractions(rows, old, new, F.col("_cnt") == 1, F.lit(True))
    return out.select("topic_part", "offset", "is_add", "id", "_msg.cnt", "_msg.avg_temp")


def partition_running_count(spark: SparkSession, root: str) -> DataFrame:
    """Running message count per topic partition in offset order (every message counts)."""
    return running_count(lines(spark, root, "topic_part", "offset"), ["topic_part"], ["offset"],
                         "offset").select("topic_part", "offset", "n")


PARTITION_RUNNING_COUNT_SQL = """
SELECT topic_part, "offset", row_number() OVER (PARTITION BY topic_part ORDER BY "offset") AS n
FROM (SELECT DISTINCT topic_part, "offset" FROM sensor_lines)
"""


CSV_COUNT_AVG_CHANGELOG_SQL = f"""
WITH v AS (SELECT topic_part, "offset", id, temperature
           FROM {parsed_lines(exact_fields=True, finite_only=False)} WHERE valid),
r AS (SELECT *, count(*) OVER w AS cnt, sum(temperature) OVER w AS s FROM v
      WINDOW w AS (PARTITION BY id ORDER BY topic_part, "offset"
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *, lag(cnt) OVER w2 AS pcnt, lag(s) OVER w2 AS ps FROM r
      WINDOW w2 AS (PARTITION BY id ORDER BY topic_part, "offset"))
SELECT topic_part, "offset", true AS is_add, id, cnt, s / cnt AS avg_temp FROM p
UNION ALL
SELECT topic_part, "offset", false AS is_add, id, pcnt AS cnt, ps / pcnt AS avg_temp FROM p
WHERE pcnt IS NOT NULL
"""


def topic_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine output: messages that do not parse as readings, with partition, offset and raw value."""
    _, bad = parsed_readings(spark, root)
    return bad.select("topic_part", "offset", "value")


REJECTED_MESSAGES_SQL = f"""
SELECT topic_part, "offset", value
FROM {parsed_lines(exact_fields=False, finite_only=False)} WHERE NOT coalesce(valid, false)
"""


READINGS_ROUTE = "readings"
QUARANTINE_ROUTE = "quarantine"


def routed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its parse result and ``output`` = readings or quarantine.

    Typed fields are set for readings; quarantined rows keep partition,
    offset and the raw value. :func:`kelvin.sinks.files.write_routed` writes
    both outputs from this one scan.
    """
    parsed = with_parsed(_messages(spark, root))
    return parsed.select(
        "topic_part", "offset", "value",
        F.col("_id").alias("id"), F.col("_timestamp").alias("timestamp"),
        F.col("_temperature").alias("temperature"),
        F.when(F.col("_valid"), F.lit(READINGS_ROUTE)).otherwise(F.lit(QUARANTINE_ROUTE)).alias("output"))
