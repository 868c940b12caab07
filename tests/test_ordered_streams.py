"""Ordered stream jobs equal their batch forms, over several micro-batches, restarts and replays."""

import os
import shutil
import sqlite3
import time

import pytest
from pyspark.sql import functions as F
from test_streaming import rows, write_chunks

from compare import data_dir
from kelvin.functions.parse import split_messages
from kelvin.operators import rolling as R
from kelvin.operators.settings import episodes
from kelvin.plans import messages, settings, sinks, state, windows, words
from kelvin.streaming import ordered_jobs as jobs
from kelvin.streaming.ordered import read_results
from kelvin.streaming.sources import LINES_SCHEMA, READINGS_SCHEMA, TEXT_SCHEMA, parquet_stream
from kelvin.streaming.stores import STORE_COLUMNS, start_sensor_store
from kelvin.streaming.timers import processing_timer_rows

COMMANDS_SCHEMA = "cmd_id bigint, id string, issued_at timestamp, op string, name string, value string"


def run(spark, scratch, start, table, schema, order, chunks=2, data="sf0.001", **more):
    """Run a job over a table that arrives in some files, starting it anew for the last one."""
    src = spark.read.parquet(f"{data_dir(data)}/{table}.parquet")
    stage, inbox, out, ckpt = (os.path.join(scratch, p) for p in ("stage", "in", "out", "ckpt"))
    write_chunks(spark, src, stage, order, chunks)
    files = sorted((f for f in os.listdir(stage) if f.endswith(".parquet")), key=lambda f: os.path.getmtime(os.path.join(stage, f)))
    os.makedirs(inbox)
    for part in (files[:-1], files[-1:]):
        for f in part:
            os.link(os.path.join(stage, f), os.path.join(inbox, f))
        start(parquet_stream(spark, inbox, schema, 1), out, ckpt, **more).awaitTermination(600)
    return read_results(spark, out)


@pytest.mark.parametrize("start,table,schema,order,batch,columns", [
    (jobs.start_running_count, "sensor_readings", READINGS_SCHEMA, "seq", state.keyed_running_count, ("seq", "id", "n")),
    (jobs.start_partition_count, "sensor_lines", LINES_SCHEMA, "offset", messages.partition_running_count, ("topic_part", "offset", "n")),
    (jobs.start_word_count, "text_lines", TEXT_SCHEMA, "line_id", words.stream_word_count, ("line_id", "pos", "word", "n")),
    (jobs.start_jump_alerts, "sensor_readings", READINGS_SCHEMA, "seq", state.jump_alert, ("seq", "id", "timestamp", "last_temp", "temp")),
    (jobs.start_count_window, "sensor_readings", READINGS_SCHEMA, "seq", windows.count_window_sliding, ("seq", "id", "avg_temp")),
])
def test_stream_equals_batch_after_a_restart(spark, scratch, start, table, schema, order, batch, columns):
    got = run(spark, scratch, start, table, schema, order, chunks=3)
    assert rows(got, *columns) == rows(batch(spark, data_dir("sf0.001")), *columns)


@pytest.mark.parametrize("job", [R.rolling_max, R.rolling_max_by, R.rolling_reduce])
def test_rolling_streams(spark, scratch, job):
    got = run(spark, scratch, jobs.start_rolling, "sensor_readings", READINGS_SCHEMA, "seq", data="odd", job=job)
    columns = ("seq", "id", "timestamp", "temperature")
    assert rows(got, *columns) == rows(getattr(state, job.__name__)(spark, data_dir("odd")), *columns)


def test_late_rows_are_reported_and_copies_are_not(spark, scratch):
    inbox, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    # Made-up readings: 3 is late, 1 and 5 are delivered again.
    for part in ([(1, "a"), (5, "a"), (4, "b")], [(3, "a"), (1, "a"), (6, "a"), (5, "a")], [(3, "a"), (7, "b")]):
        spark.createDataFrame([(s, i, s, 1.0, None) for s, i in part], READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        jobs.start_running_count(parquet_stream(spark, inbox, READINGS_SCHEMA), out, ckpt).awaitTermination(300)
    assert rows(read_results(spark, out), "seq", "id", "n") == [(1, "a", 1), (4, "b", 1), (5, "a", 2), (6, "a", 3), (7, "b", 2)]
    assert rows(read_results(spark, out, "late"), "seq", "id") == [(3, "a")]
    # A query that has lost its last commit repeats the batch, which is done already.
    copy = os.path.join(scratch, "older")
    shutil.copytree(ckpt, copy, ignore=lambda folder, names: [n for n in names if folder.endswith("commits") and n.strip(".").startswith("2")])
    jobs.start_running_count(parquet_stream(spark, inbox, READINGS_SCHEMA), out, copy).awaitTermination(300)
    assert read_results(spark, out).count() == 5


def test_row_frames_wait_for_late_readings(spark, scratch):
    root = data_dir("sf0.001")
    inbox, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    write_chunks(spark, spark.read.parquet(f"{root}/sensor_readings.parquet"), inbox, "seq", 2)
    # A made-up later reading releases all that wait.
    spark.createDataFrame([(10 ** 12, "end", 10 ** 10, 1.0, None)], READINGS_SCHEMA).write.mode("append").parquet(inbox)
    jobs.start_row_frames(parquet_stream(spark, inbox, READINGS_SCHEMA, 1), out, ckpt, delay=10 * 86400).awaitTermination(600)
    assert rows(read_results(spark, out), "seq", "id", "cnt", "avg_temp") == rows(windows.over_rows(spark, root), "seq", "id", "cnt", "avg_temp")


def test_overheat_episodes_stream(spark, scratch):
    root = data_dir("sf0.001")
    inbox, orders, out, ckpt = (os.path.join(scratch, p) for p in ("in", "commands", "out", "ckpt"))
    write_chunks(spark, spark.read.parquet(f"{root}/sensor_readings.parquet"), inbox, "seq", 2)
    write_chunks(spark, spark.read.parquet(f"{root}/sensor_commands.parquet"), orders, "cmd_id", 2)
    spark.createDataFrame([(10 ** 12, "end", 10 ** 10, 1.0, None)], READINGS_SCHEMA).write.mode("append").parquet(inbox)
    jobs.start_hot_readings(parquet_stream(spark, inbox, READINGS_SCHEMA, 1), parquet_stream(spark, orders, COMMANDS_SCHEMA, 1), out, ckpt,
                            delay=30 * 86400).awaitTermination(600)
    hot = read_results(spark, out)
    columns = ("first_seq", "id", "start_ts", "end_ts", "readings", "peak_temp")
    assert rows(episodes(hot), *columns) == rows(settings.overheat_episodes(spark, root), *columns)


def test_sensor_store_survives_replays(spark, scratch):
    root = data_dir("odd")
    inbox, rejects, ckpt, db = (os.path.join(scratch, p) for p in ("in", "rejects", "ckpt", "store.db"))
    connect = lambda: sqlite3.connect(db, timeout=60)
    with connect() as conn:
        conn.execute(f"CREATE TABLE sensor_store ({STORE_COLUMNS})")
    src = spark.read.parquet(f"{root}/sensor_lines.parquet")
    write_chunks(spark, src, inbox, "offset", 2)
    src.where("offset % 5 = 0").write.mode("append").parquet(inbox)  # delivered once more
    start = lambda checkpoint: start_sensor_store(
        parquet_stream(spark, inbox, LINES_SCHEMA, 1), connect, "sensor_store", rejects, checkpoint).awaitTermination(600)
    stored = lambda: sorted(connect().execute(
        "SELECT id, readings, last_timestamp, last_temp, max_temp, max_timestamp FROM sensor_store").fetchall(), key=str)
    start(ckpt)
    expected = sorted(map(tuple, sinks.topic_sensor_store(spark, root).collect()), key=str)
    assert stored() == expected
    assert rows(spark.read.parquet(rejects), "topic_part", "offset", "value") == rows(
        split_messages(src, finite_only=True)[1].distinct(), "topic_part", "offset", "value")
    start(os.path.join(scratch, "anew"))  # the same batches once more
    assert stored() == expected


def test_every_reading_sets_a_timer(spark, scratch):
    inbox = os.path.join(scratch, "in")
    # Made-up readings; the second file follows while the first timers are pending.
    write = lambda part: spark.createDataFrame([(s, i, 1, 1.0, None) for s, i in part], READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
    write([(1, "a"), (2, "bb"), (1, "a")])
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        q = (processing_timer_rows(parquet_stream(spark, inbox, READINGS_SCHEMA), delay_seconds=20).writeStream.format("memory")
             .queryName("timer_rows").option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(processingTime="1 second").start())
        deadline = time.time() + 150
        seen = lambda kind: spark.table("timer_rows").where(F.col("kind") == kind).count()
        while seen("element") < 2 and time.time() < deadline:
            time.sleep(0.5)
        assert seen("timer") == 0
        write([(3, "a")])
        while seen("timer") < 3 and time.time() < deadline:
            time.sleep(0.5)
        q.stop()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    got = spark.table("timer_rows").collect()
    assert sorted((r.seq, r.id, r.length) for r in got if r.kind == "element") == [(1, "a", 1), (2, "bb", 2), (3, "a", 1)]
    fired = {r.seq: r.timer_ms for r in got if r.kind == "timer"}
    assert sorted(fired) == [1, 2, 3] and fired[3] > fired[1]
