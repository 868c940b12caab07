"""File sources: text folders and typed CSV tables, read back after writing."""

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from kelvin.plans import messages, words
from kelvin.sinks import files
from kelvin.sources.files import csv_lines_with_rejects, read_csv_table, read_text


def test_word_count_over_text_files(spark, scratch):
    root = data_dir("sf0.001")
    folder = os.path.join(scratch, "text")
    lines = spark.read.parquet(f"{root}/text_lines.parquet").select("value")
    lines.repartition(3).write.text(folder)
    assert read_text(spark, folder).count() == lines.count()
    got = sorted(tuple(r) for r in words.word_count_files(spark, folder).collect())
    assert got == sorted(tuple(r) for r in words.batch_word_count(spark, root).collect())


def test_csv_table_round_trip(spark, scratch):
    root = data_dir("sf0.01")
    folder = os.path.join(scratch, "csv")
    rows = messages.csv_file_output(spark, root)
    files.write_csv_table(rows, folder, ["id", "temperature"], doubles=("temperature",))
    back = read_csv_table(spark, folder, name="sensor_out", schema="id STRING, temperature DOUBLE")
    assert sorted((tuple(r) for r in spark.table("sensor_out").collect()), key=str) == \
        sorted(((r.id, r.temperature) for r in rows.collect()), key=str)
    assert back.count() == rows.count()


def test_csv_table_fails_or_sets_aside_bad_lines(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    # Made-up lines: two good readings and three malformed ones.
    text = ["sensor_1,5,1.5", "bad line", "sensor_2,6,2.5", "sensor_3,x,1.0", "sensor_4,7,1.0,9"]
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(folder)
    with pytest.raises(Exception):
        read_csv_table(spark, folder).collect()
    good, bad = csv_lines_with_rejects(spark, folder)
    assert sorted(tuple(r) for r in good.collect()) == [("sensor_1", 5, 1.5), ("sensor_2", 6, 2.5)]
    assert sorted(r.value for r in bad.collect()) == ["bad line", "sensor_3,x,1.0", "sensor_4,7,1.0,9"]


def test_text_lines_as_a_stream(spark, scratch):
    from kelvin.sources.files import stream_text
    root = data_dir("sf0.001")
    folder = os.path.join(scratch, "lines")
    lines = spark.read.parquet(f"{root}/text_lines.parquet").select("value")
    lines.repartition(2).write.text(folder)
    q = (stream_text(spark, folder, files_per_batch=1).writeStream.format("memory").queryName("text_stream_lines")
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination(120)
    got = spark.table("text_stream_lines")
    assert sorted(r.value for r in got.collect()) == sorted(r.value for r in lines.collect())
    assert sorted(tuple(r) for r in words.word_counts(got).collect()) == \
        sorted(tuple(r) for r in words.batch_word_count(spark, root).collect())


def test_topic_messages_as_typed_csv_table(spark):
    from kelvin.sources.topics import topic_as_csv_table
    # Topic messages made up for this test.
    values = ["sensor_3,1770000000,21.5", "sensor_8,1770000004,-3", "bad line", "sensor_3,1770000005,20.0,extra"]
    msgs = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "topic_part int, offset bigint, value string")
    rows, rejects = topic_as_csv_table(msgs)
    assert sorted(map(tuple, rows.collect())) == [(0, 0, "sensor_3", 1770000000, 21.5), (0, 1, "sensor_8", 1770000004, -3.0)]
    assert sorted(r.value for r in rejects.collect()) == sorted(values[2:])
