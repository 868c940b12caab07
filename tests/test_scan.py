"""Buckets of the ordered scan and per-task resources."""

import os

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from kelvin.functions.udfs import average
from kelvin.operators.partitioning import per_task
from kelvin.operators.scan import BUCKET, with_key_buckets
from kelvin.plans import readings


@pytest.mark.parametrize("keys", [["id"], []])
def test_far_off_values_and_bursts_leave_buckets_bounded(spark, keys):
    rows = spark.range(50_000).select(F.lit("hot").alias("id"), F.when(F.col("id") < 40_000, F.col("id") % 9000)
                                      .otherwise(F.col("id") * 1000).alias("ts"))
    rows = rows.union(spark.createDataFrame([("hot", 10 ** 15), ("cold", 5), ("hot", None), (None, 3)], "id string, ts bigint"))
    bucketed = with_key_buckets(rows, keys, "ts", 1000)
    sizes = bucketed.where(f"id = 'hot' and {BUCKET} is not null").groupBy(BUCKET).agg(
        F.count("*").alias("n"), F.min("ts").alias("low"), F.max("ts").alias("high")).orderBy(BUCKET).collect()
    assert max(r.n for r in sizes) <= 2000
    assert len(sizes) <= 60
    assert all(a.high < b.low for a, b in zip(sizes, sizes[1:]))
    assert bucketed.count() == rows.count()


@pytest.mark.parametrize("fails", [False, True])
def test_each_task_is_set_up_and_torn_down_once(spark, scratch, fails):
    def note(kind):
        def write(index, *_):
            with open(os.path.join(scratch, f"{kind}-{index}"), "a") as f:
                f.write("x")
            return kind
        return write

    def process(batch, index, resource):
        assert resource == "start"
        if fails:
            raise ValueError("a task that fails")
        return batch

    df = per_task(spark.range(0, 100, 1, 4), "id bigint", process, note("start"), note("end"))
    if fails:
        with pytest.raises(Exception, match="a task that fails"):
            df.collect()
        started = {f.split("-")[1] for f in os.listdir(scratch) if f.startswith("start")}
        assert started and started == {f.split("-")[1] for f in os.listdir(scratch) if f.startswith("end")}
    else:
        assert df.count() == 100
        assert sorted(os.listdir(scratch)) == sorted(f"{k}-{i}" for k in ("start", "end") for i in range(4))
        assert all(os.path.getsize(os.path.join(scratch, f)) == 1 for f in os.listdir(scratch))


def test_table_function_runs_without_python(spark):
    plan = readings.udtf_split(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_average_ignores_nulls(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", None), ("b", None)], "k string, v double")
    assert dict(map(tuple, df.groupBy("k").agg(average("v")).collect())) == {"a": 10.0, "b": None}
