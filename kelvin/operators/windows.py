"""Time, session and count windows over keyed readings.

Time windows are epoch-aligned ``[start, start + size)`` on an epoch-seconds
column, computed with integer arithmetic so results do not depend on the
session time zone. Empty windows emit nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvin.operators.rolling import mean_of, scan_by, with_previous, with_recent, with_running_count
from kelvin.operators.scan import BUCKET, before
from kelvin.operators.tasks import dealt


def window_start(seconds: Column | str, size: int) -> Column:
    """Start (epoch seconds) of the ``size``-second window holding ``seconds``."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return s - F.pmod(s, F.lit(size))


def as_time(seconds: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP."""
    return F.timestamp_seconds(F.col(seconds) if isinstance(seconds, str) else seconds)


def grouped_once(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate rows by ``keys`` and drop redelivered copies within each group.

    Copies share every column, so they meet in the same partition; the dedupe
    and any later aggregation by the same keys reuse this single shuffle. Use
    it for fine-grained keys (short windows); coarse keys are better served by
    a distinct followed by a partially aggregated group-by.
    """
    return dealt(df, *keys).dropDuplicates()


def tumbling(df: DataFrame, size: int, aggs: Sequence[Column], key: str = "id",
             time: str = "ts") -> DataFrame:
    """Aggregate each key's ``size``-second tumbling windows.

    Returns ``key, _ws`` (window start in epoch seconds) and the aggregates.
    Redelivered copies are dropped inside the window groups.
    """
    rows = df.withColumn("_ws", window_start(time, size))
    return grouped_once(rows, [key, "_ws"]).groupBy(key, "_ws").agg(*aggs)


def sliding_by_panes(df: DataFrame, size: int, slide: int, key: str = "id", time: str = "ts",
                     value: str = "temp") -> DataFrame:
    """Count and mean over sliding windows, built from per-pane partial sums.

    Rows are summed once into ``slide``-second panes (map-side partial
    aggregation keeps the shuffle small); each pane then feeds the
    ``size / slide`` windows that contain it. Returns ``key, _ws, cnt, _sum``.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    k = size // slide
    panes = (df.withColumn("_ps", window_start(time, slide))
             .groupBy(key, "_ps")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")))
    spread = panes.withColumn("_ws", F.explode(F.sequence(F.col("_ps") - (k - 1) * slide,
                                                        F.col("_ps"), F.lit(slide))))
    return spread.groupBy(key, "_ws").agg(F.sum("_n").alias("cnt"), F.sum("_s").alias("_sum"))


def sessions(df: DataFrame, gap: int, key: str = "id", time: str = "ts", order: str = "seq",
             bucket_rows: int | None = None) -> DataFrame:
    """Event-time sessions per key: each row spans ``[t, t + gap)``; touching spans merge.

    Rows are scanned per key in time order (parallel across time ranges even
    for a hot key); a row starts a session when it is more than ``gap`` after
    the previous row. Returns ``key, _start, _last, cnt`` with times in
    epoch seconds.
    """
    scan = scan_by(df, [key], [time, order], time, bucket_rows)
    rows = with_previous(scan, time, "_prev")
    rows = rows.withColumn("_start", F.col("_prev").isNull() | (F.col(time) - F.col("_prev") > gap))
    rows = rows.withColumn("_lstart", F.max(F.when(F.col("_start"), F.col(time))).over(scan.frame()))
    carried = scan.carry([F.max(F.when(F.col("_start"), F.col(time))).alias("_bstart")],
                         lambda w: [F.max("_bstart").over(before(w)).alias("_pstart")],
                         source=rows)
    rows = scan.attach(rows, carried).withColumn("_sess", F.coalesce("_lstart", "_pstart"))
    return (rows.groupBy(key, "_sess")
            .agg(F.count(F.lit(1)).alias("cnt"), F.max(time).alias("_last"))
            .withColumnRenamed("_sess", "_start"))


def recent_means(df: DataFrame, order: Sequence[str], size: int, key: str = "id", value: str = "temp") -> DataFrame:
    """Every row with ``cnt`` and ``avg_temp`` over itself and up to ``size - 1`` rows before it in ``order``."""
    rows = with_recent(scan_by(df, [key], order, order[0]), value, size, "_recent")
    return rows.withColumn("cnt", F.size("_recent").cast("bigint")).withColumn("avg_temp", mean_of(F.col("_recent"))).drop("_recent", BUCKET)


def count_window_sliding(df: DataFrame, size: int, slide: int, key: str = "id", order: str = "seq",
                         value: str = "temp", bucket_rows: int | None = None) -> DataFrame:
    """At every ``slide``-th row of a key, the mean of its last ``size`` rows (fewer at first).

    Returns ``key, order, n, avg_temp``.
    """
    scan = scan_by(df, [key], [order], order, bucket_rows)
    rows = with_running_count(scan, "n")
    rows = with_recent(scan, value, size, "_recent", df=rows)
    return (rows.where(F.col("n") % slide == 0)
            .select(key, order, "n", mean_of(F.col("_recent")).alias("avg_temp")))


def count_window_tumbling(df: DataFrame, size: int, key: str = "id", order: str = "seq",
                          value: str = "temp", bucket_rows: int | None = None) -> DataFrame:
    """Mean over each complete block of ``size`` consecutive rows of a key.

    Returns ``key, block, first_seq, last_seq, avg_temp``; an incomplete last
    block emits nothing.
    """
    scan = scan_by(df, [key], [order], order, bucket_rows)
    rows = with_running_count(scan, "_n").drop(BUCKET)
    blocks = (rows.withColumn("block", ((F.col("_n") - 1) / size).cast("bigint") + 1)
              .groupBy(key, "block")
              .agg(F.count(F.lit(1)).alias("_c"), F.min(order).alias("first_seq"),
                   F.max(order).alias("last_seq"), F.avg(value).alias("avg_temp")))
    return blocks.where(F.col("_c") == size).drop("_c")
