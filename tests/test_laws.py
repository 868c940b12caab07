"""Jobs without a SQL statement of their result: brute force and laws."""

import math
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from kelvin.functions.strings import string_hash_py
from kelvin.plans import readings, state, windows


def clean_rows(root):
    con = duckdb.connect()
    return con.execute(f"""
        SELECT DISTINCT seq, id, ts, temp FROM read_parquet('{root}/sensor_readings.parquet')
        WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT (CAST(temp AS VARCHAR) = 'nan')
        ORDER BY seq""").fetchall()


def rising_brute_force(rows, interval=10):
    state_ = {}
    out = []
    for _, sid, ts, temp in rows:
        last, due = state_.get(sid, (4.9e-324, None))
        if due is not None and due <= ts:
            out.append((sid, due))
            due = None
        if temp > last and due is None:
            due = ts + interval
        elif temp < last and due is not None:
            due = None
        state_[sid] = (temp, due)
    out.extend((sid, due) for sid, (_, due) in state_.items() if due is not None)
    return sorted(out)


@pytest.mark.parametrize("data,bucket_rows", [("sf0.001", None), ("odd", None), ("sf0.001", 53)])
def test_rising_alert_matches_sequential_state(spark, data, bucket_rows):
    root = data_dir(data)
    if bucket_rows:
        spark.conf.set("kelvin.scan.bucketRows", str(bucket_rows))
    try:
        got = sorted((r.id, r.alert_ts) for r in state.rising_alert(spark, root).collect())
    finally:
        spark.conf.unset("kelvin.scan.bucketRows")
    assert got == rising_brute_force(clean_rows(root))


def changelog_brute_force(rows):
    acc = {}
    out = []
    for seq, sid, _, temp in rows:
        s, n, prev = acc.get(sid, (0.0, 0, None))
        s, n = s + temp, n + 1
        avg = s / n
        if prev is None:
            out.append((seq, True, sid, avg))
        elif avg != prev:
            out.append((seq, False, sid, prev))
            out.append((seq, True, sid, avg))
        acc[sid] = (s, n, avg)
    return sorted(out)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_retract_stream_matches_sequential_accumulator(spark, data):
    root = data_dir(data)
    got = sorted(tuple(r) for r in state.retract_stream(spark, root).collect())
    assert got == changelog_brute_force(clean_rows(root))


def test_retract_stream_folds_to_final_average(spark):
    root = data_dir("sf0.001")
    spark.conf.set("kelvin.scan.bucketRows", "61")
    try:
        msgs = state.retract_stream(spark, root).orderBy("seq", "is_add").collect()
    finally:
        spark.conf.unset("kelvin.scan.bucketRows")
    current = {}
    for m in msgs:
        if m.is_add:
            assert m.id not in current
            current[m.id] = m.avgTemp
        else:
            assert current.pop(m.id) == m.avgTemp
    finals = defaultdict(list)
    for _, sid, _, temp in clean_rows(root):
        finals[sid].append(temp)
    assert set(current) == set(finals)
    for sid, temps in finals.items():
        assert current[sid] == pytest.approx(sum(temps) / len(temps), rel=1e-12)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_scalar_hash_matches_definition(spark, data):
    rows = readings.udf_scalar_hash(spark, data_dir(data)).collect()
    assert rows
    for r in rows:
        assert r.hash_code == string_hash_py(r.id, 23)


def test_quantiles_within_rank_bounds(spark):
    root = data_dir("sf0.01")
    got = {(r.id, r.day): r for r in windows.approx_daily_temp_quantiles(spark, root).collect()}
    groups = defaultdict(list)
    for _, sid, ts, temp in clean_rows(root):
        groups[(sid, (ts // 86400))].append(temp)
    assert len(got) == len(groups)
    for (sid, day), r in got.items():
        temps = sorted(groups[(sid, (r.day - r.day.__class__(1970, 1, 1)).days)])
        assert r.cnt == len(temps)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in temps
            target = math.ceil(q * len(temps))
            ranks = [i + 1 for i, t in enumerate(temps) if t == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(temps) + 1


def test_distinct_sensors_within_error(spark):
    root = data_dir("odd")
    got = {r.window_start: r.sensors for r in windows.approx_distinct_sensors_hourly(spark, root).collect()}
    exact = (spark.read.parquet(f"{root}/sensor_readings.parquet")
             .where(F.col("id").isNotNull() & F.col("ts").isNotNull())
             .groupBy(F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(3600))).alias("h"))
             .agg(F.countDistinct("id").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        est = got[r.h]
        if r.n < 100:
            assert est == r.n
        else:
            assert abs(est - r.n) <= 0.05 * r.n


def test_partition_laws(spark):
    root = data_dir("odd")
    n = 6
    total = spark.read.parquet(f"{root}/sensor_readings.parquet").select("seq").distinct().count()
    by_key = readings.partition_by_key(spark, root, n)
    assert by_key.count() == total == by_key.select("seq").distinct().count()
    assert by_key.groupBy("id").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0
    assert by_key.where(F.col("id").isNull()).select("partition").distinct().count() <= 1
    spread = readings.partition_shuffle(spark, root, n)
    assert spread.count() == total == spread.select("seq").distinct().count()
    hot = spread.where(F.col("id") == "sensor_1").select("partition").distinct().count()
    assert hot == n
    one = readings.partition_global(spark, root)
    assert one.count() == total
    assert [r.partition for r in one.select("partition").distinct().collect()] == [0]


def test_rich_map_tags_task_index(spark):
    root = data_dir("sf0.001")
    df = readings.rich_map(spark, root)
    rows = df.collect()
    expected = spark.read.parquet(f"{root}/sensor_readings.parquet").where("id IS NOT NULL") \
        .select("seq").distinct().count()
    assert len(rows) == expected == len({r.seq for r in rows})
    parts = df.rdd.getNumPartitions()
    assert all(0 <= r.subtask < max(parts, 1) for r in rows)


def test_processing_time_columns(spark):
    root = data_dir("sf0.001")
    t = readings.processing_timer(spark, root)
    assert t.columns == ["seq", "id", "length", "timer_at"]
    assert t.where(F.col("timer_at") <= F.current_timestamp()).count() == 0
    p = readings.proctime_attribute(spark, root)
    assert p.columns == ["seq", "id", "ts", "temp", "pt"]
    assert p.select("pt").distinct().count() == 1


@pytest.mark.parametrize("job", [state.keyed_running_count, state.rolling_max_by, windows.session_count,
                                 windows.count_window_sliding, state.jump_alert])
def test_results_do_not_depend_on_partitioning(spark, job):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts, bucket_rows in (("3", None), ("17", "211")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            if bucket_rows:
                spark.conf.set("kelvin.scan.bucketRows", bucket_rows)
            results.append(sorted((tuple(r) for r in job(spark, root).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("kelvin.scan.bucketRows")
    assert results[0] == results[1]
