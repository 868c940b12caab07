"""Running aggregates per key in arrival order, one output row per input row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelvin.operators.scan import BUCKET, UNBOUNDED, KeyedScan, before, with_key_buckets


def scan_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket_on: str,
            bucket_rows: int | None = None, dedupe: bool = True,
            major: Sequence[str] = (), count: int | None = None) -> KeyedScan:
    """Scan ``df`` per ``keys`` in ``order``, cutting ``bucket_on`` into ranges.

    Buckets must not decrease along ``order``: ``bucket_on`` is the first
    ordering column after the ``major`` ones, which lead the bucket as-is
    (for an order such as (partition, offset)). ``count`` bounds the number of rows;
    without it ``df`` is counted.
    """
    split_by = [*keys, *major]
    bucketed = with_key_buckets(df, split_by, bucket_on, bucket_rows)
    if major:
        bucketed = bucketed.withColumn(BUCKET, F.struct(*[F.col(c) for c in major],
                                                        F.col(BUCKET).alias("_range")))
    return KeyedScan(bucketed, keys, list(order), None, dedupe=dedupe, count=df.count() if count is None else count)


def with_running_count(scan: KeyedScan, out: str = "n", df: DataFrame | None = None) -> DataFrame:
    """Number rows 1, 2, 3 ... per key in scan order."""
    base = scan.rows if df is None else df
    local = base.withColumn("_ln", F.row_number().over(scan.ordered()))
    carried = scan.carry([F.count(F.lit(1)).alias("_bc")],
                         lambda w: [F.coalesce(F.sum("_bc").over(before(w)), F.lit(0)).alias("_c0")])
    return (scan.attach(local, carried)
            .withColumn(out, (F.col("_c0") + F.col("_ln")).cast("bigint"))
            .drop("_ln", "_c0"))


def with_previous(scan: KeyedScan, value: str, out: str, df: DataFrame | None = None) -> DataFrame:
    """Add the key's previous ``value`` in scan order (null for its first row)."""
    base = scan.rows if df is None else df
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in scan.order])
    local = (base.withColumn("_lag", F.lag(value).over(scan.ordered()))
             .withColumn("_lfirst", F.row_number().over(scan.ordered()) == 1))
    carried = scan.carry(
        [F.max_by(F.col(value), order_struct).alias("_blast")],
        lambda w: [F.lag("_blast", 1).over(w).alias("_pprev")],
        source=base)
    return (scan.attach(local, carried)
            .withColumn(out, F.when(F.col("_lfirst"), F.col("_pprev")).otherwise(F.col("_lag")))
            .drop("_lag", "_lfirst", "_pprev"))


def with_recent(scan: KeyedScan, value: str, n: int, out: str, df: DataFrame | None = None) -> DataFrame:
    """Add the key's last ``min(n, k)`` values up to and including each row, oldest first."""
    base = scan.rows if df is None else df
    order_cols = [F.col(c) if isinstance(c, str) else c for c in scan.order]
    local = (base.withColumn("_lrec", F.collect_list(value).over(scan.frame(-(n - 1), 0)))
             .withColumn("_lrn", F.row_number().over(scan.ordered()))
             .withColumn("_lcnt", F.count(F.lit(1)).over(scan.whole())))
    if n <= 1:
        return local.withColumnRenamed("_lrec", out).drop("_lrn", "_lcnt")
    tail = local.where(F.col("_lrn") > F.col("_lcnt") - (n - 1))
    carried = scan.carry(
        [F.transform(F.sort_array(F.collect_list(F.struct(*order_cols, F.col(value).alias("_v")))),
                     lambda s: s["_v"]).alias("_btail")],
        lambda w: [F.flatten(F.collect_list("_btail").over(w.rowsBetween(-(n - 1), -1))).alias("_ctx")],
        source=tail)
    full = F.concat(F.coalesce(F.col("_ctx"), F.array().cast(f"array<{dict(base.dtypes)[value]}>")),
                    F.col("_lrec"))
    return (scan.attach(local, carried)
            .withColumn("_full", full)
            .withColumn(out, F.slice("_full", F.greatest(F.size("_full") - n + 1, F.lit(1)), n))
            .drop("_lrec", "_lrn", "_lcnt", "_ctx", "_full"))


def rolling_max(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temp",
                time: str = "ts", bucket_rows: int | None = None) -> DataFrame:
    """Running maximum of ``value`` per key, carrying the time of the key's first row."""
    scan = scan_by(df, [key], [order], order, bucket_rows)
    local = scan.rows.withColumn("_lmax", F.max(value).over(scan.frame()))
    carried = scan.carry(
        [F.max(value).alias("_bmax"), F.min(F.struct(F.col(order), F.col(time))).alias("_bfirst")],
        lambda w: [F.max("_bmax").over(before(w)).alias("_pmax"),
                   F.min("_bfirst").over(w.rowsBetween(UNBOUNDED, Window.unboundedFollowing))
                   .getField(time).alias("_first_time")])
    return (scan.attach(local, carried)
            .select(order, key, F.col("_first_time").alias("timestamp"),
                    F.greatest("_pmax", "_lmax").alias("temperature")))


def rolling_max_by(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temp",
                   time: str = "ts", bucket_rows: int | None = None) -> DataFrame:
    """The whole row holding the running maximum per key; the earliest wins ties."""
    scan = scan_by(df, [key], [order], order, bucket_rows)
    best = F.struct(F.col(value).alias("v"), (-F.col(order)).alias("o"), F.col(time).alias("t"))
    local = scan.rows.withColumn("_lbest", F.max(best).over(scan.frame()))
    carried = scan.carry([F.max(best).alias("_bbest")],
                         lambda w: [F.max("_bbest").over(before(w)).alias("_pbest")])
    win = F.greatest("_pbest", "_lbest")
    return (scan.attach(local, carried)
            .select(order, key, win.getField("t").alias("timestamp"),
                    win.getField("v").alias("temperature")))


def rolling_reduce(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temp",
                   time: str = "ts", bucket_rows: int | None = None) -> DataFrame:
    """Running maximum per key paired with the current (last-arrived) row's time."""
    scan = scan_by(df, [key], [order], order, bucket_rows)
    local = scan.rows.withColumn("_lmax", F.max(value).over(scan.frame()))
    carried = scan.carry([F.max(value).alias("_bmax")],
                         lambda w: [F.max("_bmax").over(before(w)).alias("_pmax")], before_shuffle=True)
    return (scan.attach(local, carried)
            .select(order, key, F.col(time).alias("timestamp"),
                    F.greatest("_pmax", "_lmax").alias("temperature")))


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket_on: str,
                  out: str = "n", bucket_rows: int | None = None) -> DataFrame:
    """Every row with its 1-based position among its key's rows in ``order``."""
    scan = scan_by(df, keys, order, bucket_on, bucket_rows)
    return with_running_count(scan, out).drop(BUCKET)


def mean_of(values: Column) -> Column:
    """Mean of a numeric array, summed oldest first."""
    return (F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)).cast("double")
