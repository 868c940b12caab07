"""Stream jobs whose state Spark keeps, and their sinks.

Windows, timers of equal length and copies are left to Spark's own operators. Two
jobs fold a sensor's readings one by one, with ``applyInPandasWithState``: they
take the new readings of a micro-batch in arrival order, and skip those at or
before the last one applied, so arrival order must grow from one micro-batch to the
next. Ordered jobs that also report late rows are in :mod:`kelvin.streaming.ordered_jobs`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kelvin.sources.tables import clean_readings


def _in_order(batches: Iterator[pd.DataFrame], order: str, after: int | None, *columns: str) -> Iterator[tuple]:
    """A key's new rows in ``order``, once each: only the named columns are held, as plain arrays."""
    parts = [[batch[c].to_numpy() for c in (order, *columns)] for batch in batches]
    ranks, *values = map(np.concatenate, zip(*parts, strict=True))
    for i in np.unique(ranks, return_index=True)[1].tolist():
        if after is None or ranks[i] > after:
            yield int(ranks[i]), *(v[i].item() for v in values)


def write_batches(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append an insert-only stream to Parquet files under ``path``, exactly once.

    Spark's file sink records each committed micro-batch in a log next to the
    data; a batch replayed after a failure is committed only once and files
    of a failed attempt are never listed, so readers of ``path`` see every
    row once. Offsets and state come back from ``checkpoint`` on restart.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def start_append_only(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                      trigger: dict | None = None) -> StreamingQuery:
    """Write an insert-only result as an append stream.

    Spark refuses to start this for a result that can change (an
    aggregation without an event-time watermark), so only insert-only
    queries reach the sink.
    """
    return (df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(path))


def start_routed(df: DataFrame, path: str, checkpoint: str, route: str = "output",
                 trigger: dict | None = None) -> StreamingQuery:
    """Write every route of a tagged stream (main and side outputs) from one
    read of the source, into ``path/<route>=<name>``."""
    return (df.writeStream.format("parquet").partitionBy(route).outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(path))


def windowed_count_avg(readings_stream: DataFrame, size: str = "10 seconds",
                       delay: str = "2 seconds") -> DataFrame:
    """Per sensor and event-time tumbling window: count, mean and window end.

    With a watermark ``delay`` behind the greatest event time, each window
    is emitted once in append mode when the watermark passes its end.
    """
    rows = (clean_readings(readings_stream)
            .withColumn("rt", F.timestamp_seconds("ts"))
            .withWatermark("rt", delay)
            .dropDuplicatesWithinWatermark(["seq"]))
    return (rows.groupBy("id", F.window("rt", size))
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp"))
            .select("id", "cnt", "avg_temp", F.col("window.end").alias("window_end")))


def session_counts(readings_stream: DataFrame, gap: int = 60, delay: str = "2 seconds") -> DataFrame:
    """Readings per sensor and event-time session; a pause of more than ``gap`` seconds ends one.

    Open sessions lie in Spark's state store. A late reading joins the session it
    belongs to, or merges two. A session is written once the watermark has passed it.
    """
    rows = (readings_stream.where("id is not null and ts is not null").withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", delay)
            .dropDuplicatesWithinWatermark(["seq"]))
    # Times are whole seconds, so half a second more lets a pause of exactly ``gap`` continue a session.
    window = F.session_window("rt", f"{gap * 1000 + 500} milliseconds")
    return (rows.groupBy("id", window).agg(F.count(F.lit(1)).alias("cnt"), F.max("ts").alias("_last"))
            .select("id", F.col("session_window.start").alias("session_start"), F.timestamp_seconds(F.col("_last") + gap).alias("session_end"), "cnt"))


def distinct_stream(df: DataFrame, ident: tuple[str, ...] = ("seq",), event_time: str | None = None,
                    delay: str | None = None) -> DataFrame:
    """Drop redelivered copies from a stream.

    With ``event_time`` and ``delay`` the dedupe state is bounded by the
    watermark (a copy arriving after the watermark passed is dropped as
    late); without them every message id stays in the state store, which
    is exact but grows with the stream.
    """
    if event_time and delay:
        return df.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(list(ident))
    return df.dropDuplicates(list(ident))


def _rising(interval: int):
    from kelvin.operators.alerts import SMALLEST_POSITIVE

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sensor = key[0]
        last, due, last_seq = state.get if state.exists else (SMALLEST_POSITIVE, None, None)
        fired: list[int] = []
        if state.hasTimedOut:
            if due is not None:
                fired.append(int(due))
            due = None
        else:
            for seq, t, temp in _in_order(batches, "seq", last_seq, "ts", "temp"):
                if due is not None and due <= t:
                    fired.append(int(due))
                    due = None
                if temp > last and due is None:
                    due = t + interval
                elif temp < last and due is not None:
                    due = None
                last, last_seq = temp, seq
            if due is not None and due * 1000 <= state.getCurrentWatermarkMs():
                fired.append(int(due))
                due = None
        state.update((float(last), None if due is None else int(due), last_seq))
        if due is not None:
            state.setTimeoutTimestamp(int(due) * 1000 + 1)
        if fired:
            yield pd.DataFrame({"id": pd.Series([sensor] * len(fired), dtype=object),
                                "alert_ts": pd.Series(fired, dtype="int64")})
    return fn


def rising_alerts(readings_stream: DataFrame, interval: int = 10, delay: str = "2 seconds") -> DataFrame:
    """Rising-temperature alerts as a stream, with per-sensor state and event-time timers.

    Each sensor's readings are applied in arrival order as in the batch job;
    a pending alert fires when a later reading of the sensor reaches its due
    time, or when the event-time watermark passes it.
    """
    from kelvin.operators.alerts import rise_message
    rows = (clean_readings(readings_stream)
            .withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", delay)
            .select("seq", "id", "ts", "temp", "rt"))
    alerts = (rows.groupBy("id")
              .applyInPandasWithState(_rising(interval), "id string, alert_ts long",
                                      "last double, due long, seq long", "append",
                                      GroupStateTimeout.EventTimeTimeout))
    return alerts.withColumn("message", rise_message(F.col("id"), interval))


def event_timers(readings_stream: DataFrame, delay_seconds: int = 10, lateness: str = "2 seconds") -> DataFrame:
    """One row per distinct (sensor, ts + delay) timer, emitted once the watermark passes it.

    The pending timers and their registration counts live in the state
    store of a watermarked aggregation.
    """
    timers = (readings_stream.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
              .withColumn("timer_ts", F.col("ts") + delay_seconds)
              .withColumn("_at", F.timestamp_seconds("timer_ts"))
              .withWatermark("_at", lateness)
              .dropDuplicatesWithinWatermark(["seq"]))
    return (timers.groupBy("id", "_at", "timer_ts").agg(F.count(F.lit(1)).alias("readings"))
            .select("id", "timer_ts", "readings"))


def _average_changelog():
    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, count, avg, last_seq = state.get if state.exists else (0.0, 0, None, None)
        out_seq, out_add, out_avg = [], [], []
        for seq, temp in _in_order(batches, "seq", last_seq, "temp"):
            total += temp
            count += 1
            new = total / count
            if avg is None:
                out_seq.append(seq), out_add.append(True), out_avg.append(new)
            elif new != avg:
                out_seq += [seq, seq]
                out_add += [False, True]
                out_avg += [avg, new]
            avg, last_seq = new, seq
        if count:
            state.update((total, count, avg, last_seq))
        if out_seq:
            yield pd.DataFrame({"seq": pd.Series(out_seq, dtype="int64"), "is_add": out_add,
                                "id": key[0], "avgTemp": out_avg})
    return fn


def average_changelog(readings_stream: DataFrame) -> DataFrame:
    """Changelog of each sensor's running mean temperature: an add for the first
    reading, then a retraction and an add whenever the mean changes. The sum,
    count and current mean per sensor are kept as state."""
    rows = clean_readings(readings_stream)
    return (rows.select("seq", "id", "temp").groupBy("id")
            .applyInPandasWithState(_average_changelog(),
                                    "seq long, is_add boolean, id string, avgTemp double",
                                    "total double, count long, avg double, seq long", "append",
                                    GroupStateTimeout.NoTimeout))
