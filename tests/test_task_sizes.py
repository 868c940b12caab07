"""The tasks that hold readings in memory stay small however many readings there are."""

import re

import pytest
from pyspark.sql import functions as F

from kelvin.operators.rolling import scan_by
from kelvin.plans.catalog import JOBS

QUERIES = [
    "sensor_silence_alert",
    "retract_stream",
    "partition_by_key",
    "partition_shuffle",
    "session_count",
    "tumble_apply",
    "keyed_reducing_state",
    "tumble_sum",
    "event_timer",
    "tumble_count",
    "site_hourly_temps",
    "rolling_max_by",
    "overheat_episodes",
    "keyed_list_state",
    "rolling_max",
    "window_udaf",
    "count_window_tumbling",
    "keyed_running_count",
]


@pytest.mark.parametrize("query", QUERIES)
def test_tasks_follow_the_number_of_readings(spark, scratch, capsys, query):
    rows = spark.range(4000).selectExpr("id AS seq", "concat('sensor_', greatest(id % 40 - 20, 0)) AS id", "id DIV 2 AS ts",
                                        "CAST(id % 13 AS DOUBLE) AS temp", "timestamp_seconds(id) AS arrived_at")
    rows.write.parquet(f"{scratch}/sensor_readings.parquet")
    spark.createDataFrame([], "cmd_id bigint, id string, issued_at timestamp, op string, name string, value string").write.parquet(
        f"{scratch}/sensor_commands.parquet")
    spark.conf.set("kelvin.taskRows", "100")
    try:
        JOBS[query](spark, scratch).explain()
    finally:
        spark.conf.unset("kelvin.taskRows")
    tasks = re.findall(r"hashpartitioning\([^()]*, (\d+)\), REPARTITION", capsys.readouterr().out)
    assert max(map(int, tasks)) == 40


def test_busy_keys_fill_all_tasks_alike(spark):
    rows = spark.range(60_000).selectExpr("id AS seq", "if(id % 3 = 0, id, id % 5) AS id")
    spark.conf.set("kelvin.taskRows", "1000")
    try:
        tasks = scan_by(rows, ["id"], ["seq"], "seq").rows.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("kelvin.taskRows")
    assert sum(t["count"] for t in tasks) == 60_000
    assert max(t["count"] for t in tasks) < 2000


@pytest.mark.parametrize("query", ["rolling_max_by", "rolling_max", "session_count", "overheat_episodes"])
def test_no_task_sorts_what_it_reads_from_files(spark, scratch, capsys, query):
    spark.createDataFrame([], "seq bigint, id string, ts bigint, temp double").write.parquet(f"{scratch}/sensor_readings.parquet")
    spark.createDataFrame([], "cmd_id bigint, id string, issued_at timestamp, op string, name string, value string").write.parquet(
        f"{scratch}/sensor_commands.parquet")
    JOBS[query](spark, scratch).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan
    assert not re.search(r"Sort(?:(?!Exchange).)*FileScan", plan, re.DOTALL)
