"""Alerts over each sensor's readings in arrival order."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvin.operators.rolling import scan_by, with_previous
from kelvin.operators.scan import BUCKET, UNBOUNDED, before

# Smallest positive double: the "previous temperature" before a sensor's first
# reading, so a positive first reading counts as a rise.
SMALLEST_POSITIVE = 4.9e-324


def jump_alerts(df: DataFrame, threshold: float, key: str = "id", order: str = "seq",
                value: str = "temp", bucket_rows: int | None = None) -> DataFrame:
    """Rows whose value differs from the key's previous one by at least ``threshold``.

    The first row of a key never alerts; the previous value always advances.
    Returns the input columns plus ``last_temp``.
    """
    scan = scan_by(df, [key], [order], order, bucket_rows)
    rows = with_previous(scan, value, "last_temp").drop(BUCKET)
    return rows.where(F.col("last_temp").isNotNull()
                      & (F.abs(F.col(value) - F.col("last_temp")) >= F.lit(threshold)))


def rise_message(sensor, interval: int):
    """Alert text: "sensor <id> temperature rose for <interval> seconds"."""
    return F.concat(F.lit("传感器"), sensor, F.lit(f"温度值连续{interval}秒上升"))


def _alerts_frame(ids: list, times: list) -> pd.DataFrame:
    return pd.DataFrame({"id": pd.Series(ids, dtype=object), "alert_ts": pd.Series(times, dtype="int64")})


def _rise_chain(interval: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = None
        due = None
        out_id: list = []
        out_ts: list = []
        last_row = None

        def flush_end():
            # The pending timer of a sensor's final run fires at end of input.
            if last_row is not None and due is not None and last_row[1]:
                out_id.append(last_row[0])
                out_ts.append(due)

        for pdf in batches:
            ids = pdf["id"].tolist()
            runs = pdf["_run"].tolist()
            ts = pdf["ts"].tolist()
            rise = pdf["_rise"].tolist()
            fall = pdf["_fall"].tolist()
            final = pdf["_final_run"].tolist()
            for i in range(len(ids)):
                g = (ids[i], runs[i])
                if g != group:
                    flush_end()
                    group, due = g, None
                t = ts[i]
                if due is not None and due <= t:
                    out_id.append(ids[i])
                    out_ts.append(due)
                    due = None
                if rise[i] and due is None:
                    due = t + interval
                elif fall[i] and due is not None:
                    due = None
                last_row = (ids[i], final[i])
            if len(out_id) >= 10000:
                yield _alerts_frame(out_id, out_ts)
                out_id, out_ts = [], []
        flush_end()
        if out_id:
            yield _alerts_frame(out_id, out_ts)
    return run


def rising_alerts(df: DataFrame, interval: int = 10, key: str = "id", order: str = "seq",
                  time: str = "ts", value: str = "temp",
                  bucket_rows: int | None = None) -> DataFrame:
    """Alert when a key's value rises and does not fall for ``interval`` seconds of event time.

    Per key in arrival order the state is the last value and an optional due
    time. A row first fires a due time at or before its own time, then a
    strict rise with no due time sets one ``interval`` ahead, a strict fall
    clears it. Pending due times fire at end of input.

    A strict fall always leaves no due time, so falls cut each key's rows
    into independent runs. Runs come from parallel prefix scans; only the
    short timer chain inside each run is walked row by row, in Arrow batches
    of a partition sorted by (key, run, order). Returns ``key, alert_ts, message``.
    """
    scan = scan_by(df, [key], [order], order, bucket_rows)
    rows = with_previous(scan, value, "_prev")
    last = F.coalesce(F.col("_prev"), F.lit(SMALLEST_POSITIVE))
    rows = (rows.withColumn("_rise", F.col(value) > last)
            .withColumn("_fall", F.col(value) < last))
    fall_n = F.col("_fall").cast("bigint")
    rows = rows.withColumn("_lfalls", F.coalesce(F.sum(fall_n).over(scan.frame(end=-1)), F.lit(0)))
    carried = scan.carry(
        [F.sum(fall_n).alias("_bf")],
        lambda w: [F.coalesce(F.sum("_bf").over(before(w)), F.lit(0)).alias("_pf"),
                   F.sum("_bf").over(w.rowsBetween(UNBOUNDED, Window.unboundedFollowing)).alias("_tf")],
        source=rows)
    rows = (scan.attach(rows, carried)
            .withColumn("_run", F.col("_pf") + F.col("_lfalls"))
            .withColumn("_final_run", F.col("_run") == F.col("_tf"))
            .select(key, "_run", order, time, "_rise", "_fall", "_final_run"))
    chained = (rows.repartition(key, "_run")
               .sortWithinPartitions(key, "_run", order)
               .mapInPandas(_rise_chain(interval), "id string, alert_ts bigint"))
    return chained.select(F.col("id").alias(key), "alert_ts",
                          rise_message(F.col("id"), interval).alias("message"))
