"""Operators on a small sensor sample and hand-made boundary cases."""

import pytest
from pyspark.sql import functions as F

from kelvin.operators import alerts, rolling, windows
from kelvin.operators.changelog import retractions, running_sum_count
from kelvin.operators.routing import tag_by_threshold

T0 = 1547718000
# A small sample of readings: (seq, id, seconds after T0, temperature).
SAMPLE = [
    (1, "sensor_1", 199, 35.8), (2, "sensor_6", 201, 15.4), (3, "sensor_7", 202, 6.7),
    (4, "sensor_10", 205, 38.1), (5, "sensor_1", 207, 36.3), (6, "sensor_1", 209, 32.8),
    (7, "sensor_1", 212, 37.1), (8, "sensor_2", 212, 36.6),
]
SCHEMA = "seq bigint, id string, ts bigint, temp double"


@pytest.fixture
def sample(spark):
    # Duplicated first row: a redelivered copy must count once.
    rows = [(s, i, T0 + t, v) for s, i, t, v in SAMPLE] + [(1, "sensor_1", T0 + 199, 35.8)]
    return spark.createDataFrame(rows, SCHEMA)


def one_key(spark, pairs):
    return spark.createDataFrame([(i + 1, "k", t, v) for i, (t, v) in enumerate(pairs)], SCHEMA)


def by_seq(df, *cols):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


@pytest.fixture(params=[None, 2])
def buckets(request, spark):
    if request.param:
        spark.conf.set("kelvin.scan.bucketRows", str(request.param))
    yield request.param
    spark.conf.unset("kelvin.scan.bucketRows")


def test_rolling_forms(sample, buckets):
    s1 = F.col("id") == "sensor_1"
    mx = by_seq(rolling.rolling_max(sample).where(s1), "timestamp", "temperature")
    assert mx == [(T0 + 199, 35.8), (T0 + 199, 36.3), (T0 + 199, 36.3), (T0 + 199, 37.1)]
    mb = by_seq(rolling.rolling_max_by(sample).where(s1), "timestamp", "temperature")
    assert mb == [(T0 + 199, 35.8), (T0 + 207, 36.3), (T0 + 207, 36.3), (T0 + 212, 37.1)]
    rd = by_seq(rolling.rolling_reduce(sample).where(s1), "timestamp", "temperature")
    assert rd == [(T0 + 199, 35.8), (T0 + 207, 36.3), (T0 + 209, 36.3), (T0 + 212, 37.1)]


def test_rolling_max_by_keeps_earliest_tie(spark, buckets):
    df = one_key(spark, [(1, 5.0), (2, 5.0)])
    assert by_seq(rolling.rolling_max_by(df), "timestamp") == [(1,), (1,)]


def test_tumbling_windows(sample):
    from kelvin.plans.windows import coldest
    c = coldest(sample, 15)
    assert c.count() == 6
    got = sorted(tuple(r) for r in c.where(F.col("id") == "sensor_1")
                 .select(F.unix_seconds("window_start") - T0, F.col("timestamp") - T0, "temperature").collect())
    assert got == [(195, 209, 32.8), (210, 212, 37.1)]
    sums = windows.tumbling(sample, 15, [F.min(F.struct("seq", "ts")).getField("ts").alias("t"),
                                         F.sum("temp").alias("s")])
    assert sums.count() == 6
    got = sorted((r.t - T0, round(r.s, 6)) for r in sums.where(F.col("id") == "sensor_1").collect())
    assert got == [(199, 104.9), (212, 37.1)]
    tt = windows.tumbling(sample, 10, [F.count(F.lit(1)).alias("n"), F.avg("temp").alias("a")])
    assert tt.count() == 7
    got = sorted((r._ws + 10 - T0, r.n, round(r.a, 6)) for r in tt.where(F.col("id") == "sensor_1").collect())
    assert got == [(200, 1, 35.8), (210, 2, 34.55), (220, 1, 37.1)]


def test_window_edges(spark):
    df = one_key(spark, [(14, 1.0), (15, 2.0)])
    got = sorted(r._ws for r in windows.tumbling(df, 15, [F.count(F.lit(1)).alias("n")]).collect())
    assert got == [0, 15]


def test_sessions_merge_at_exactly_one_gap(spark, buckets):
    df = one_key(spark, [(0, 1.0), (60, 1.0), (121, 1.0)])
    got = sorted((r._start, r._last + 60, r.cnt) for r in windows.sessions(df, 60).collect())
    assert got == [(0, 120, 2), (121, 181, 1)]


def test_count_windows(spark, sample, buckets):
    df = one_key(spark, [(i, float(i)) for i in range(1, 14)])
    got = [r.avg_temp for r in windows.count_window_sliding(df, 10, 2).orderBy("seq").collect()]
    assert got == pytest.approx([1.5, 2.5, 3.5, 4.5, 5.5, 7.5])
    s = windows.count_window_sliding(sample, 10, 2).orderBy("seq").collect()
    assert [(r.id, round(r.avg_temp, 6)) for r in s] == [("sensor_1", 36.05), ("sensor_1", 35.5)]
    blocks = windows.count_window_tumbling(df, 5).orderBy("block").collect()
    assert [(r.block, r.first_seq, r.last_seq, r.avg_temp) for r in blocks] == [(1, 1, 5, 3.0), (2, 6, 10, 8.0)]


def test_over_three_rows(sample, buckets):
    scan = rolling.scan_by(sample, ["id"], ["ts", "seq"], "ts")
    out = (rolling.with_recent(scan, "temp", 3, "r").where(F.col("id") == "sensor_1")
           .select("seq", F.size("r").alias("n"), rolling.mean_of(F.col("r")).alias("a")).orderBy("seq"))
    got = [(r.n, round(r.a, 4)) for r in out.collect()]
    assert got == [(1, 35.8), (2, 36.05), (3, 34.9667), (3, 35.4)]


def test_jump_alerts(spark, sample, buckets):
    assert alerts.jump_alerts(sample, 10.0).count() == 0
    got = by_seq(alerts.jump_alerts(sample, 3.0), "last_temp", "temp")
    assert got == [(36.3, 32.8), (32.8, 37.1)]
    df = one_key(spark, [(0, 20.0), (1, 30.0), (2, 39.5), (3, 29.5)])
    assert by_seq(alerts.jump_alerts(df, 10.0), "last_temp", "temp") == [(20.0, 30.0), (39.5, 29.5)]


@pytest.mark.parametrize("pairs,expected", [
    ([(0, 5.0), (9, 4.0)], []),
    ([(0, 5.0), (5, 5.0), (12, 6.0)], [10, 22]),
    ([(0, -5.0), (3, -4.0)], [13]),
    ([(0, 0.0)], []),
])
def test_rising_alert_cases(spark, pairs, expected, buckets):
    got = sorted(r.alert_ts for r in alerts.rising_alerts(one_key(spark, pairs), 10).collect())
    assert got == expected


def test_rising_alert_sample(sample, buckets):
    got = sorted((r.id, r.alert_ts - T0) for r in alerts.rising_alerts(sample, 10).collect())
    assert got == [("sensor_1", 209), ("sensor_1", 222), ("sensor_10", 215), ("sensor_2", 222),
                   ("sensor_6", 211), ("sensor_7", 212)]
    msg = alerts.rising_alerts(sample, 10).where(F.col("id") == "sensor_6").first().message
    assert msg == "传感器sensor_6温度值连续10秒上升"


def test_routing_threshold(spark):
    df = spark.createDataFrame([(30.0,), (30.01,), (float("nan"),)], "temp double")
    assert [r[0] for r in df.select(tag_by_threshold("temp", 30.0)).collect()] == ["low", "high", "low"]


def test_average_changelog(sample, buckets):
    rows = running_sum_count(sample, ["id"], ["seq"])
    avg = F.col("_sum") / F.col("_cnt")
    prev = F.try_divide("_psum", "_pcnt")
    out = retractions(rows, F.struct(prev.alias("a")), F.struct(avg.alias("a")), F.col("_cnt") == 1,
                      ~avg.eqNullSafe(prev)).collect()
    assert len(out) == 11
    assert sum(1 for r in out if not r.is_add) == 3
