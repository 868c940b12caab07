"""Results shaped for keyed external stores: a key-value hash, a search index
and a database table, each keeping the latest value per sensor.

The jobs return the exact rows to write; the writers in
:mod:`kelvin.sinks.keyed` push them from the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions.parse import with_parsed
from kelvin.functions.strings import number_text
from kelvin.plans.sql_fragments import DISTINCT_READINGS, number_text as sql_number_text, parsed_lines
from kelvin.sources.tables import distinct_messages, lines, readings, stored_temps


def latest_temps(df: DataFrame) -> DataFrame:
    """Per sensor, the temperature of its reading with the greatest ``seq``.

    A max-by is partially aggregated before the shuffle and is unaffected by
    redelivered copies, so a hot sensor costs no more than any other.
    """
    return (df.where(F.col("id").isNotNull() & F.col("temp").isNotNull())
            .groupBy("id").agg(F.max_by("temp", "seq").alias("latest")))


def hash_sink_latest_temp(spark: SparkSession, root: str) -> DataFrame:
    """Fields of hash ``sensor_temp``: sensor id to the text of its last-arrived temperature."""
    latest = latest_temps(readings(spark, root, "seq", "id", "temp"))
    return latest.select(F.col("id").alias("field"), number_text("latest").alias("value"))


LATEST_TEMP_TEXT_SQL = f"""
SELECT id AS field, {sql_number_text('arg_max(temp, seq)')} AS value FROM sensor_readings
WHERE id IS NOT NULL AND temp IS NOT NULL GROUP BY id
"""


def search_index_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per reading with string fields id, temp and ts, keyed by ``seq``."""
    df = distinct_messages(readings(spark, root)).where(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temp").isNotNull())
    return df.select("seq", "id", number_text("temp").alias("temp"), F.col("ts").cast("string").alias("ts"))


DOCUMENTS_SQL = f"""
SELECT seq, id, {sql_number_text('temp')} AS temp, CAST(ts AS VARCHAR) AS ts FROM {DISTINCT_READINGS}
WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL
"""


def db_upsert_latest_temp(spark: SparkSession, root: str) -> DataFrame:
    """Table ``sensor_temp(id, temp)`` after upserting each sensor's latest temperature.

    Existing rows of a sensor with readings take its latest value (every such
    row, duplicates kept); other rows stay; sensors without a row get one.
    Both sides hold one row per sensor at most per stored row, so the full
    outer join is sized by the number of sensors, not readings.
    """
    latest = latest_temps(readings(spark, root, "seq", "id", "temp"))
    stored = stored_temps(spark, root)
    joined = stored.alias("s").join(latest.alias("l"), F.col("s.id") == F.col("l.id"), "full_outer")
    return joined.select(F.coalesce(F.col("s.id"), F.col("l.id")).alias("id"),
                         F.when(F.col("l.id").isNotNull(), F.col("l.latest"))
                         .otherwise(F.col("s.temp")).alias("temp"))


def upsert_changes(spark: SparkSession, root: str) -> DataFrame:
    """The ``(id, temp)`` rows an upsert writer applies: one per sensor with readings."""
    return latest_temps(readings(spark, root, "seq", "id", "temp")).select(
        "id", F.col("latest").alias("temp"))


TABLE_AFTER_UPSERT_SQL = """
WITH l AS (SELECT id, arg_max(temp, seq) AS latest FROM sensor_readings
           WHERE id IS NOT NULL AND temp IS NOT NULL GROUP BY id)
SELECT s.id, CASE WHEN l.id IS NOT NULL THEN l.latest ELSE s.temp END AS temp
FROM sensor_temp s LEFT JOIN l ON s.id = l.id
UNION ALL
SELECT l.id, l.latest FROM l WHERE l.id NOT IN (SELECT id FROM sensor_temp)
"""


def stored_temp_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each stored ``sensor_temp`` entry next to its sensor's latest reading, and the drift.

    Finds stale entries of the key-value table: ``drift`` = latest - stored,
    null when the sensor has no reading (or the entry has no value). Every
    stored row is kept, duplicates included.
    """
    latest = latest_temps(readings(spark, root, "seq", "id", "temp"))
    stored = stored_temps(spark, root)
    return (stored.join(latest, "id", "left")
            .select("id", F.col("temp").alias("stored_temp"), F.col("latest").alias("latest_temp"),
                    (F.col("latest") - F.col("temp")).alias("drift")))


STORED_TEMP_DRIFT_SQL = """
WITH l AS (SELECT id, arg_max(temp, seq) AS latest FROM sensor_readings
           WHERE id IS NOT NULL AND temp IS NOT NULL GROUP BY id)
SELECT s.id, s.temp AS stored_temp, l.latest AS latest_temp, l.latest - s.temp AS drift
FROM sensor_temp s LEFT JOIN l ON s.id = l.id
"""


def sensor_summaries(parsed: DataFrame) -> DataFrame:
    """Per sensor: message count, newest reading and record high, with what orders equal times.

    ``parsed`` has ``topic_part, offset, arrived_at`` and the parsed fields.
    """
    newest = F.max(F.struct(F.col("_timestamp").alias("last_timestamp"), F.unix_micros("arrived_at").alias("last_arrived"),
                            F.col("topic_part").alias("last_part"), F.col("offset").alias("last_offset"),
                            F.col("_temperature").alias("last_temp")))
    record = F.max(F.struct(F.col("_temperature").alias("temp"), F.bitwise_not("_timestamp").alias("age")))
    return (parsed.groupBy(F.col("_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("readings"), newest.alias("_new"), record.alias("_top"))
            .select("id", "readings", "_new.*", F.col("_top.temp").alias("max_temp"), F.bitwise_not("_top.age").alias("max_timestamp")))


def topic_sensor_store(spark: SparkSession, root: str) -> DataFrame:
    """The table that :func:`kelvin.streaming.stores.start_sensor_store` keeps: one row per sensor."""
    sent = distinct_messages(lines(spark, root, "topic_part", "offset", "arrived_at", "value"))
    return sensor_summaries(with_parsed(sent, finite_only=True).where("_valid")).select(
        "id", "readings", "last_timestamp", "last_temp", "max_temp", "max_timestamp")


SENSOR_STORE_SQL = f"""
SELECT id, count(*) AS readings, max(timestamp) AS last_timestamp,
       arg_max(temperature, (timestamp, arrived_at, topic_part, "offset")) AS last_temp,
       max(temperature) AS max_temp, arg_max(timestamp, (temperature, -timestamp::HUGEINT)) AS max_timestamp
FROM {parsed_lines(exact_fields=False, finite_only=True)}
JOIN (SELECT DISTINCT topic_part, "offset", arrived_at FROM sensor_lines) USING (topic_part, "offset")
WHERE valid GROUP BY id
"""
