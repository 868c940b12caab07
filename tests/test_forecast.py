"""Forecasts: accuracy on readings that were held back, and rows that must have no say."""

import math
import random

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from kelvin.plans.forecast import HOURS, START, daily_cycles, temp_forecast
from kelvin.sources.tables import clean_readings, readings

FIRST = int(START.timestamp())
SCHEMA = "seq bigint, id string, ts bigint, temp double"


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_mean(spark, data):
    root = data_dir(data)
    rows = clean_readings(readings(spark, root)).distinct()
    past, coming = rows.where(F.col("ts") < FIRST), rows.where(F.col("ts").between(FIRST, FIRST + HOURS * 3600 - 1))
    means = past.groupBy("id").agg(F.avg("temp").alias("mean"), F.count("*").alias("n"))
    forecast = temp_forecast(spark, root).persist()
    assert forecast.count() == means.count() * HOURS
    assert forecast.where("forecast is null or isnan(forecast) or abs(forecast) > 1000").count() == 0
    assert forecast.join(means, "id").where("history != n").count() == 0
    hour = F.timestamp_seconds(F.col("ts") - F.col("ts") % 3600).alias("window_start")
    ours, plain = (coming.select("id", "temp", hour).join(forecast, ["id", "window_start"]).join(means, "id")
                   .agg(F.sum(F.abs(F.col("temp") - F.col("forecast"))), F.sum(F.abs(F.col("temp") - F.col("mean")))).first())
    forecast.unpersist()
    assert ours <= 0.6 * plain


def test_copies_and_later_readings_change_nothing(spark, scratch):
    rows = readings(spark, data_dir("odd"))
    later = rows.withColumn("ts", F.lit(FIRST)).withColumn("seq", F.col("seq") + 10 ** 12).withColumn("temp", F.lit(99.0))
    found = []
    for name, table in (("plain", rows), ("more", rows.union(rows).union(later))):
        table.repartition(3).write.parquet(f"{scratch}/{name}/sensor_readings.parquet")
        found.append({(r.id, r.window_start): (r.history, round(r.forecast, 6)) for r in temp_forecast(spark, f"{scratch}/{name}").collect()})
    assert found[0] == found[1]


def test_cycles_of_made_up_sensors(spark):
    rng = random.Random(5)
    wave = lambda ts: 20 + 6 * math.cos((ts / 3600 - 15) * math.pi / 12)
    times = [rng.randrange(0, 20 * 86400) for _ in range(2000)]
    rows = [("wave", ts, round(wave(ts), 1)) for ts in times] + [("wave", ts, 850.0) for ts in times[:40]]
    rows += [("once", 5, 12.5), ("apart", 5, -273.1), ("apart", 6, 850.0)]
    got = {r.id: r for r in daily_cycles(spark.createDataFrame(rows, "id string, ts bigint, temp double")).collect()}
    assert got["wave"].history == 2040 and got["once"].history == 1
    assert abs(got["wave"].level - 20) < 0.1 and abs(math.hypot(got["wave"].across, got["wave"].up) - 6) < 0.2
    assert (got["once"].level, got["once"].across, got["once"].up) == (12.5, 0, 0)
    assert math.isclose(got["apart"].level, (850 - 273.1) / 2) and got["apart"].up == 0
