"""Jobs over typed readings (``sensor_readings``): tables and SQL, projections,
routing, registered functions, grouped aggregates and repartitioning.

A reading is identified by ``seq``; redelivered copies count once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.functions.strings import register_string_hash, split_keep_leading
from kelvin.functions.udfs import average, register_average, register_split_words
from kelvin.operators import partitioning
from kelvin.operators.routing import HIGH, LOW, above, co_map, select_tags, tag_by_threshold, with_membership
from kelvin.plans.sql_fragments import ACCEPTED_READINGS, CLEAN_READINGS, DISTINCT_READINGS, is_nan, split_tokens
from kelvin.sources.tables import accepted_readings, clean_readings, distinct_messages, readings

SENSOR = "sensor_1"
THRESHOLD = 30.0
HASH_FACTOR = 23
SENSOR_TABLE = "sensor"


def _distinct(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return distinct_messages(readings(spark, root, *columns))


def table_from_stream(spark: SparkSession, root: str, name: str = SENSOR_TABLE) -> DataFrame:
    """Readings as table ``name(seq, id, ts, temp)``, registered for later queries."""
    df = _distinct(spark, root)
    df.createOrReplaceTempView(name)
    return df


SENSOR_TABLE_SQL = f"SELECT seq, id, ts, temp FROM {DISTINCT_READINGS}"


def table_select_where(spark: SparkSession, root: str, sensor: str = SENSOR) -> DataFrame:
    """Id and temperature of one sensor's readings (exact id match)."""
    return (_distinct(spark, root, "seq", "id", "temp").where(F.col("id") == sensor)
            .select("seq", "id", F.col("temp").alias("temperature")))


ONE_SENSOR_SQL = f"SELECT seq, id, temp AS temperature FROM {DISTINCT_READINGS} WHERE id = 'sensor_1'"


def sql_select_where(spark: SparkSession, root: str, sensor: str = SENSOR) -> DataFrame:
    """The one-sensor selection through SQL over the registered table ``sensor``."""
    (_distinct(spark, root).withColumnRenamed("temp", "temperature")
     .createOrReplaceTempView(SENSOR_TABLE))
    return spark.sql(f"SELECT seq, id, temperature FROM {SENSOR_TABLE} WHERE id = :sensor",
                     args={"sensor": sensor})


def append_stream(spark: SparkSession, root: str, sensor: str = SENSOR) -> DataFrame:
    """Insert-only result (one sensor's id and temperature); see
    :func:`kelvin.streaming.jobs.start_append_only` for the stream form."""
    return table_select_where(spark, root, sensor)


def map_id_length(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's id with its length in code points."""
    return (_distinct(spark, root, "seq", "id").where(F.col("id").isNotNull())
            .select("seq", "id", F.length("id").alias("length")))


ID_LENGTH_SQL = (f"SELECT seq, id, CAST(length(id) AS INTEGER) AS length FROM {DISTINCT_READINGS} "
                 "WHERE id IS NOT NULL")


def lateral_join(spark: SparkSession, root: str) -> DataFrame:
    """Each reading joined with the ``_``-separated parts of its id and their lengths."""
    return (_distinct(spark, root, "seq", "id", "ts").where(F.col("id").isNotNull())
            .select("seq", "id", "ts", F.posexplode(split_keep_leading("id", "_")).alias("pos", "word"))
            .withColumn("length", F.length("word")))


ID_PARTS_SQL = f"""
SELECT seq, id, ts, CAST(i - 1 AS INTEGER) AS pos, f[i] AS word, CAST(length(f[i]) AS INTEGER) AS length
FROM (SELECT seq, id, ts, f, unnest(generate_series(1, len(f))) AS i
      FROM (SELECT seq, id, ts, {split_tokens('id', '_')} AS f FROM {DISTINCT_READINGS}
            WHERE id IS NOT NULL))
"""


def udtf_split(spark: SparkSession, root: str) -> DataFrame:
    """The id parts through the registered table function ``split_words`` in SQL."""
    fn = register_split_words(spark)
    _distinct(spark, root, "seq", "id", "ts").createOrReplaceTempView(SENSOR_TABLE)
    return spark.sql(f"SELECT s.seq, s.id, s.ts, w.pos, w.word, w.length "
                     f"FROM {SENSOR_TABLE} s, LATERAL {fn}(s.id) w")


def split_select(spark: SparkSession, root: str, threshold: float = THRESHOLD,
                 tags: tuple[str, ...] = (HIGH, LOW)) -> DataFrame:
    """Readings tagged high (strictly above the threshold) or low, keeping selected tags."""
    df = accepted_readings(_distinct(spark, root))
    tagged = df.select("seq", "id", F.col("ts").alias("timestamp"), F.col("temp").alias("temperature"),
                       tag_by_threshold("temp", threshold).alias("tag"))
    return select_tags(tagged, "tag", tags)


TAGGED_READINGS_SQL = f"""
SELECT seq, id, ts AS timestamp, temp AS temperature,
       CASE WHEN temp > 30.0 AND NOT {is_nan('temp')} THEN 'high' ELSE 'low' END AS tag
FROM {ACCEPTED_READINGS}
"""

MAIN_OUTPUT = "main"
LOW_OUTPUT = "lowTemp"


def routed_readings(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Accepted readings with ``output`` = main (above threshold) or lowTemp."""
    df = accepted_readings(_distinct(spark, root))
    return df.select("seq", "id", F.col("ts").alias("timestamp"), F.col("temp").alias("temperature"),
                     F.when(above("temp", threshold), F.lit(MAIN_OUTPUT))
                     .otherwise(F.lit(LOW_OUTPUT)).alias("output"))


def side_output(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Main output (readings above the threshold).

    :func:`kelvin.sinks.files.write_routed` writes main and ``lowTemp`` from
    one scan of :func:`routed_readings`.
    """
    return (routed_readings(spark, root, threshold).where(F.col("output") == MAIN_OUTPUT)
            .drop("output"))


MAIN_OUTPUT_SQL = f"""
SELECT seq, id, ts AS timestamp, temp AS temperature FROM {ACCEPTED_READINGS}
WHERE temp > 30.0 AND NOT {is_nan('temp')}
"""


def connect_comap(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """High readings as warnings with their temperature, low ones as normal status."""
    df = accepted_readings(_distinct(spark, root))
    return co_map(df, above("temp", threshold),
                  {"seq": F.col("seq"), "id": F.col("id"), "temperature": F.col("temp"),
                   "status": F.lit("high temp warning")},
                  {"seq": F.col("seq"), "id": F.col("id"),
                   "temperature": F.lit(None).cast("double"), "status": F.lit("normal")})


WARNINGS_SQL = f"""
SELECT seq, id, CASE WHEN temp > 30.0 AND NOT {is_nan('temp')} THEN temp END AS temperature,
       CASE WHEN temp > 30.0 AND NOT {is_nan('temp')} THEN 'high temp warning' ELSE 'normal' END AS status
FROM {ACCEPTED_READINGS}
"""


def union_all(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """The high, low and all-readings streams in one, duplicates kept."""
    df = accepted_readings(_distinct(spark, root))
    streams = F.array(tag_by_threshold("temp", threshold), F.lit("all"))
    return with_membership(df, streams, "source").select(
        "seq", "id", F.col("ts").alias("timestamp"), F.col("temp").alias("temperature"), "source")


UNION_STREAMS_SQL = f"""
SELECT seq, id, ts AS timestamp, temp AS temperature,
       CASE WHEN temp > 30.0 AND NOT {is_nan('temp')} THEN 'high' ELSE 'low' END AS source
FROM {ACCEPTED_READINGS}
UNION ALL
SELECT seq, id, ts, temp, 'all' FROM {ACCEPTED_READINGS}
"""


def group_count_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: number of readings and mean of the present temperatures."""
    df = _distinct(spark, root, "seq", "id", "temp").where(F.col("id").isNotNull())
    return df.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp"))


COUNT_AVG_SQL = (f"SELECT id, count(*) AS cnt, avg(temp) AS avg_temp FROM {DISTINCT_READINGS} "
                 "WHERE id IS NOT NULL GROUP BY id")


def sql_group_count_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor count and average through SQL over the registered table ``sensor``."""
    _distinct(spark, root, "seq", "id", "ts", "temp").createOrReplaceTempView(SENSOR_TABLE)
    return spark.sql(f"SELECT id, count(id) AS cnt, avg(temp) AS avgTemp FROM {SENSOR_TABLE} "
                     "WHERE id IS NOT NULL GROUP BY id")


COUNT_AVG_TEMP_SQL = (f"SELECT id, count(id) AS cnt, avg(temp) AS avgTemp FROM {DISTINCT_READINGS} "
                      "WHERE id IS NOT NULL GROUP BY id")


def udaf_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor mean through the (sum, count) user aggregate.

    The aggregate is also registered for SQL as ``avgTemp``; the job itself
    uses the mergeable DataFrame form so a hot sensor is partially aggregated.
    """
    register_average(spark)
    df = clean_readings(_distinct(spark, root))
    return df.groupBy("id").agg(average("temp").alias("avgTemp"))


AVG_TEMP_SQL = f"SELECT id, avg(temp) AS avgTemp FROM {CLEAN_READINGS} GROUP BY id"


def udf_scalar_hash(spark: SparkSession, root: str, factor: int = HASH_FACTOR) -> DataFrame:
    """Each reading with the 32-bit hash of its id times ``factor``, via a registered function."""
    fn = register_string_hash(spark)
    return (_distinct(spark, root, "seq", "id", "ts")
            .select("seq", "id", "ts", F.call_function(fn, F.col("id"), F.lit(factor)).alias("hash_code")))


def rowtime_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Readings with event time ``rt`` (rows without a time are dropped)."""
    return (_distinct(spark, root).where(F.col("ts").isNotNull())
            .withColumn("rt", F.timestamp_seconds("ts")))


ROWTIME_SQL = f"SELECT seq, id, ts, temp, make_timestamp((ts) * 1000000) AS rt FROM {DISTINCT_READINGS} WHERE ts IS NOT NULL"


def proctime_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Readings with processing time ``pt``: the wall clock when the query runs."""
    return _distinct(spark, root).withColumn("pt", F.current_timestamp())


def processing_timer(spark: SparkSession, root: str, delay_seconds: int = 5) -> DataFrame:
    """Per reading its id length and a wall-clock timer ``delay_seconds`` ahead.

    In a batch run every timer fires once the input is done; ``timer_at`` is
    the time each timer was set for. The stream form with real timers is
    :func:`kelvin.streaming.jobs.processing_timers`.
    """
    return (_distinct(spark, root, "seq", "id").where(F.col("id").isNotNull())
            .select("seq", "id", F.length("id").alias("length"),
                    (F.current_timestamp() + F.make_interval(secs=F.lit(delay_seconds)))
                    .alias("timer_at")))


def processing_timer_rows(spark: SparkSession, root: str, delay_ms: int = 5000) -> DataFrame:
    """Readings with their id length, and the firings of the timers they set ``delay_ms`` after arrival.

    Timers set for the same sensor and time are one; later readings neither move
    nor cancel a timer.
    """
    rows = (_distinct(spark, root, "seq", "id", "arrived_at").where(F.col("id").isNotNull())
            .select("seq", "id", F.unix_millis("arrived_at").alias("at_ms")))
    elements = rows.select("seq", F.lit("element").alias("kind"), "id", F.length("id").alias("length"),
                           F.lit(None).cast("bigint").alias("timer_ms"))
    timers = (rows.groupBy("id", (F.col("at_ms") + delay_ms).alias("timer_ms")).agg(F.min("seq").alias("seq"))
              .select("seq", F.lit("timer").alias("kind"), "id", F.lit(None).cast("int").alias("length"), "timer_ms"))
    return elements.union(timers)


PROCESSING_TIMER_ROWS_SQL = """
WITH r AS (SELECT DISTINCT seq, id, epoch_us(arrived_at) // 1000 AS at_ms FROM sensor_readings WHERE id IS NOT NULL)
SELECT seq, 'element' AS kind, id, CAST(length(id) AS INTEGER) AS length, CAST(NULL AS BIGINT) AS timer_ms FROM r
UNION ALL
SELECT min(seq), 'timer', id, NULL, at_ms + 5000 FROM r GROUP BY id, at_ms
"""


def temp_outliers(spark: SparkSession, root: str, reach: float = 1.5) -> DataFrame:
    """Readings beyond ``reach`` quartile distances from the middle half of their sensor's readings.

    Quartiles come from counts per sensor and distinct temperature, so a sensor
    with most of the readings adds a few thousand rows, not all of its own.
    """
    rows = clean_readings(_distinct(spark, root))
    upto = Window.partitionBy("id").orderBy("temp")
    counts = (rows.groupBy("id", "temp").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("upto", F.sum("n").over(upto))
              .withColumn("total", F.sum("n").over(Window.partitionBy("id"))))

    def quartile(i: int) -> Column:
        return F.min(F.when(4 * F.col("upto") >= i * F.col("total"), F.col("temp")))

    limits = counts.groupBy("id").agg(quartile(1).alias("q1"), quartile(3).alias("q3")).select(
        "id", (F.col("q1") - reach * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + reach * (F.col("q3") - F.col("q1"))).alias("upper"))
    return rows.join(limits, "id").where((F.col("temp") < F.col("lower")) | (F.col("temp") > F.col("upper"))).select(
        "seq", "id", F.col("ts").alias("timestamp"), F.col("temp").alias("temperature"), "lower", "upper")


TEMP_OUTLIERS_SQL = f"""
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY temp) AS nth, count(*) OVER (PARTITION BY id) AS n
  FROM {CLEAN_READINGS}),
q AS (
  SELECT id, min(temp) FILTER (nth >= n / 4.0) AS q1, min(temp) FILTER (nth >= 3 * n / 4.0) AS q3 FROM s GROUP BY id)
SELECT seq, id, ts AS timestamp, temp AS temperature, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM s JOIN q USING (id) WHERE temp < q1 - 1.5 * (q3 - q1) OR temp > q3 + 1.5 * (q3 - q1)
"""


def partition_by_key(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Readings hash-partitioned by sensor id, each with its partition index."""
    n = n or spark.sparkContext.defaultParallelism
    return partitioning.by_key(readings(spark, root), n)


def partition_shuffle(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Readings spread over partitions regardless of id, each with its partition index."""
    n = n or spark.sparkContext.defaultParallelism
    return partitioning.spread(readings(spark, root), n)


def partition_global(spark: SparkSession, root: str) -> DataFrame:
    """All readings gathered into partition 0."""
    return partitioning.gather(readings(spark, root))


def open_task(index: int) -> dict[str, int]:
    """What a task keeps while it tags readings: the number handled so far."""
    return {"rows": 0}


def close_task(index: int, handled: dict[str, int]) -> None:
    """Log what a finished or failed task has handled."""
    logging.getLogger(__name__).info("task %d tagged %d readings", index, handled["rows"])


def rich_map(spark: SparkSession, root: str, setup: Callable[[int], dict[str, int]] = open_task,
             teardown: Callable[[int, dict[str, int]], None] = close_task) -> DataFrame:
    """Each reading tagged with the index of the task that handled it.

    ``setup`` runs once per task before its readings, ``teardown`` once after them.
    """
    df = _distinct(spark, root, "seq", "id").where(F.col("id").isNotNull())

    def tag(batch: pd.DataFrame, index: int, handled: dict[str, int]) -> pd.DataFrame:
        handled["rows"] += len(batch)
        return batch.assign(subtask=index)[["seq", "id", "subtask"]]

    return partitioning.per_task(df, "seq bigint, id string, subtask int", tag, setup, teardown)


# The id's UTF-16 code units (surrogate pairs above U+FFFF), folded as
# h = 31 * h + unit modulo 2^32, times 23, shifted to the signed 32-bit range.
_UTF16_UNITS = """list_concat([0], flatten(list_transform(string_split(id, ''), lambda c:
    CASE WHEN unicode(c) > 65535
         THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
         ELSE [unicode(c)] END)))"""
STRING_HASHES_SQL = f"""
SELECT seq, id, ts,
       CASE WHEN id IS NULL THEN NULL WHEN id = '' THEN 0 ELSE
         CAST(((list_reduce({_UTF16_UNITS}, lambda h, u: (h * 31 + u) % 4294967296) * 23) % 4294967296
               + 2147483648) % 4294967296 - 2147483648 AS INTEGER) END AS hash_code
FROM {DISTINCT_READINGS}
"""

ONE_PARTITION_SQL = f"SELECT seq, id, ts, temp, 0 AS partition FROM {DISTINCT_READINGS}"
