"""Stream jobs equal their batch forms, across micro-batches and restarts."""

import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import data_dir
from kelvin.plans import readings, state, windows
from kelvin.streaming import jobs
from kelvin.streaming.sources import READINGS_SCHEMA, parquet_stream


def write_chunks(spark, src, folder, order, chunks):
    """Append ``src`` to ``folder`` as one file per ``order`` range, oldest first."""
    bounds = src.agg(F.min(order), F.max(order)).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = -(-(hi - lo) // chunks)
    for i in range(chunks):
        part = src.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)


def rows(df, *cols):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.select(*cols).collect()), key=str)


def test_append_output_refuses_updating_result(spark, scratch):
    root = data_dir("sf0.001")
    inbox = os.path.join(scratch, "in")
    write_chunks(spark, spark.read.parquet(f"{root}/sensor_readings.parquet"), inbox, "seq", 2)
    stream = parquet_stream(spark, inbox, READINGS_SCHEMA, 1)
    selected = (jobs.distinct_stream(stream.where(F.col("id") == "sensor_1"))
                .select("seq", "id", F.col("temp").alias("temperature")))
    out = os.path.join(scratch, "out")
    q = jobs.start_append_only(selected, out, os.path.join(scratch, "ckpt"))
    q.awaitTermination(300)
    assert rows(spark.read.parquet(out), "seq", "id", "temperature") == \
        rows(readings.append_stream(spark, root), "seq", "id", "temperature")
    with pytest.raises(AnalysisException):
        jobs.start_append_only(stream.groupBy("id").count(), os.path.join(scratch, "agg"),
                               os.path.join(scratch, "ckpt2"))


def test_side_output_stream_reads_once(spark, scratch):
    root = data_dir("sf0.001")
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    write_chunks(spark, spark.read.parquet(f"{root}/sensor_readings.parquet"), inbox, "seq", 2)
    stream = (parquet_stream(spark, inbox, READINGS_SCHEMA, 1)
              .where(F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temp").isNotNull()))
    stream = jobs.distinct_stream(stream)
    from kelvin.operators.routing import above
    tagged = stream.select("seq", "id", F.col("ts").alias("timestamp"), F.col("temp").alias("temperature"),
                           F.when(above("temp", 30.0), "main").otherwise("lowTemp").alias("output"))
    q = jobs.start_routed(tagged, out, os.path.join(scratch, "ckpt"))
    q.awaitTermination(300)
    result = spark.read.parquet(out)
    cols = ("seq", "id", "timestamp", "temperature")
    assert rows(result.where("output = 'main'"), *cols) == rows(readings.side_output(spark, root), *cols)
    low = result.where("output = 'lowTemp'")
    assert low.where(F.col("temperature") > 30).where(~F.isnan("temperature")).count() == 0
    assert result.count() == readings.split_select(spark, root).count()


def test_windowed_stream_emits_closed_windows(spark, scratch):
    inbox = os.path.join(scratch, "in")
    schema = READINGS_SCHEMA
    # Made-up in-order readings; the last one moves the watermark past every earlier window.
    first = [(1, "a", 1, 1.0, None), (2, "a", 5, 3.0, None), (3, "b", 12, 2.0, None)]
    second = [(4, "a", 14, 5.0, None), (5, "a", 100, 0.0, None)]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(inbox)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(inbox)
    stream = jobs.windowed_count_avg(parquet_stream(spark, inbox, schema, 1))
    q = (stream.writeStream.format("memory").queryName("tumble_stream").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = sorted((r.id, r.cnt, r.avg_temp, r.window_end_s)
                 for r in spark.table("tumble_stream").select(
                     "id", "cnt", "avg_temp", F.unix_seconds("window_end").alias("window_end_s")).collect())
    assert got == sorted([("a", 2, 2.0, 10), ("a", 1, 5.0, 20), ("b", 1, 2.0, 20)])


def test_rising_alert_stream_matches_batch_on_ordered_input(spark, scratch):
    from kelvin.operators.alerts import rising_alerts as batch_alerts
    inbox = os.path.join(scratch, "in")
    # Made-up readings arriving in event-time order over two files, then a far
    # later reading of another sensor that moves the watermark past every timer.
    t0 = 1_700_000_000
    first = [(1, "a", 0, 5.0), (2, "b", 1, 1.0), (3, "a", 5, 5.0), (4, "b", 3, 0.5), (5, "a", 12, 6.0)]
    second = [(6, "b", 20, 2.0), (7, "a", 30, 7.0), (8, "a", 33, 6.5), (9, "c", 1000, -1.0)]
    for chunk in (first, second):
        spark.createDataFrame([(s, i, t0 + t, v, None) for s, i, t, v in chunk], READINGS_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(inbox)
    stream = jobs.rising_alerts(parquet_stream(spark, inbox, READINGS_SCHEMA, 1))
    q = (stream.writeStream.format("memory").queryName("rising_stream").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = sorted((r.id, r.alert_ts) for r in spark.table("rising_stream").collect())
    batch = spark.read.parquet(inbox).select("seq", "id", "ts", "temp")
    expected = sorted((r.id, r.alert_ts) for r in batch_alerts(batch, 10).collect() if r.id != "c")
    assert got == expected
    assert [(i, t - t0) for i, t in got] == [("a", 10), ("a", 22), ("b", 30)]


def test_event_timer_stream(spark, scratch):
    root = data_dir("sf0.001")
    inbox = os.path.join(scratch, "in")
    src = spark.read.parquet(f"{root}/sensor_readings.parquet")
    in_order = src.where(F.col("ts").isNotNull()).orderBy("ts")
    write_chunks(spark, in_order.withColumn("seq", F.col("ts") * 100000 + F.col("seq") % 100000),
                 inbox, "seq", 3)
    stream = jobs.event_timers(parquet_stream(spark, inbox, READINGS_SCHEMA, 1), lateness="0 seconds")
    q = (stream.writeStream.format("memory").queryName("timers_stream").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = {(r.id, r.timer_ts): r.readings for r in spark.table("timers_stream").collect()}
    from kelvin.plans.windows import event_timer
    expected = {(r.id, r.timer_ts): r.readings for r in event_timer(spark, root).collect()}
    last = max(t for _, t in expected)
    assert all(expected.get(k) == v for k, v in got.items())
    assert {k: v for k, v in expected.items() if k[1] < last} == {k: v for k, v in got.items() if k[1] < last}


def test_average_changelog_stream_matches_batch(spark, scratch):
    root = data_dir("odd")
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    write_chunks(spark, spark.read.parquet(f"{root}/sensor_readings.parquet"), inbox, "seq", 3)
    q = jobs.write_batches(jobs.average_changelog(parquet_stream(spark, inbox, READINGS_SCHEMA, 1)),
                           out, os.path.join(scratch, "ckpt"))
    q.awaitTermination(300)
    cols = ("seq", "is_add", "id", "avgTemp")
    assert rows(spark.read.parquet(out), *cols) == rows(state.retract_stream(spark, root), *cols)


def test_sessions_merge_in_a_stream(spark, scratch):
    root = data_dir("sf0.001")
    src = spark.read.parquet(f"{root}/sensor_readings.parquet")
    inbox = os.path.join(scratch, "in")
    write_chunks(spark, src, inbox, "seq", 2)
    # A made-up later reading moves the watermark past every session.
    spark.createDataFrame([(10 ** 12, "end", 10 ** 10, 1.0, None)], READINGS_SCHEMA).write.mode("append").parquet(inbox)
    stream = jobs.session_counts(parquet_stream(spark, inbox, READINGS_SCHEMA, 1), delay="10 days")
    q = (stream.writeStream.format("memory").queryName("sessions").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination(300)
    columns = ("id", "session_start", "session_end", "cnt")
    assert rows(spark.table("sessions"), *columns) == rows(windows.session_count(spark, root), *columns)
