"""Ordered per-key scans that stay parallel when one key holds most rows.

A running count, a running maximum or "the previous reading" needs a key's
rows in order. Partitioning by the key alone would put a hot key (a third of
all rows, say) into one task. Instead the ordering column is cut at its
quantiles into ranges ("buckets"), and rows are partitioned by (key, bucket):

1. inside each (key, bucket) a window computes local running values;
2. a per-(key, bucket) summary (one row per non-empty bucket, far smaller
   than the input) is scanned across buckets of a key to get what every
   earlier bucket contributes (the carry);
3. the carry is joined back on (key, bucket) and combined with the local
   values.

Only the rows are shuffled once, by (key, bucket); the summaries are small
and the join back lands on the same partitioning. A (key, bucket) group exceeds
the bucket size only where rows share one ordering value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kelvin.operators.tasks import dealt, task_rows

BUCKET = "_bucket"
# A (key, bucket) group holds about a task's rows divided by this. Buckets are dealt
# to tasks by hash: with few large ones, some task gets several, and the more tasks
# there are the fuller the fullest is. The session setting ``kelvin.scan.bucketRows``
# overrides the resulting number of rows.
BUCKETS_PER_TASK = 8
BUCKET_ROWS_CONF = "kelvin.scan.bucketRows"

UNBOUNDED = Window.unboundedPreceding


# A key is cut into at most this many buckets. Beyond that many full buckets (270
# million rows of one key by default) they grow evenly with the key.
MAX_PIECES = 4096
# The quantiles as one literal: thousands of them slow down the building of a plan.
STEPS = ",".join(str(i / MAX_PIECES) for i in range(1, MAX_PIECES))
# Cut points are looked up in two steps, among blocks and inside one.
BLOCK = 64


def bucket_rows_setting(df: DataFrame, bucket_rows: int | None = None) -> int:
    if bucket_rows is None:
        spark = df.sparkSession
        bucket_rows = int(spark.conf.get(BUCKET_ROWS_CONF, str(task_rows(spark) // BUCKETS_PER_TASK)))
    return max(1, bucket_rows)


def _cut_points(column: str, count: Column | str, rows: int) -> Column:
    """Aggregate: ascending values that cut ``column`` into runs of about ``rows`` rows."""
    quantiles = F.percentile_approx(column, F.expr(f"CAST(split('{STEPS}', ',') AS ARRAY<DOUBLE>)"), F.lit(10 * MAX_PIECES))
    pieces = F.least(F.ceil(count / F.lit(rows)), F.lit(MAX_PIECES)).cast("int")
    chosen = F.transform(F.sequence(F.lit(1), F.greatest(pieces - 1, F.lit(1))),
                         lambda i: F.get(quantiles, (i * MAX_PIECES / pieces).cast("int") - 1))
    return F.when(pieces > 1, F.array_distinct(chosen))


def _bucket(cuts: Column, value: Column) -> Column:
    """How many cut points lie below ``value``; equal values share a bucket."""
    blocks = F.size(F.filter(F.transform(F.sequence(F.lit(BLOCK), F.greatest(F.size(cuts), F.lit(BLOCK)), F.lit(BLOCK)),
                                         lambda i: F.get(cuts, i - 1)), lambda c: c < value))
    inside = F.size(F.filter(F.slice(cuts, blocks * BLOCK + 1, BLOCK), lambda c: c < value))
    return F.when(cuts.isNull(), F.lit(0)).otherwise(blocks * BLOCK + inside).cast("bigint")


def with_key_buckets(df: DataFrame, keys: Sequence[str], column: str,
                     bucket_rows: int | None = None) -> DataFrame:
    """Add ``BUCKET``: ranges of ``column`` for hot keys, a single bucket for the rest.

    Per-key counts (partially aggregated before their shuffle) find the keys
    holding more than ``bucket_rows`` rows. Each such key is cut at quantiles of
    ``column``, so bursts and far-off values leave buckets of about
    ``bucket_rows`` rows; only rows with equal values can't be parted. Other keys
    keep one bucket. The table of cut points is broadcast: it has at most one
    entry for every ``bucket_rows`` rows of input. Rows with a null key or
    ``column`` get a null bucket. Nothing is collected to the driver.
    """
    rows = bucket_rows_setting(df, bucket_rows)
    if not keys:
        return with_range_bucket(df, column, rows)
    present = F.col(column).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    hot = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_kn")).where(F.col("_kn") > rows)
    cuts = (df.where(present).select(*keys, column).join(F.broadcast(hot), on=list(keys))
            .groupBy(*keys, "_kn").agg(_cut_points(column, F.col("_kn"), rows).alias("_cuts")).drop("_kn"))
    joined = df.join(F.broadcast(cuts), on=list(keys), how="left")
    return joined.select(*df.columns, F.when(present, _bucket(F.col("_cuts"), F.col(column))).alias(BUCKET))


def with_range_bucket(df: DataFrame, column: str, bucket_rows: int | None = None) -> DataFrame:
    """Add ``BUCKET`` cutting ``column`` into ranges of about ``bucket_rows`` rows.

    The cut points come from one aggregate over the column, evaluated as a
    scalar subquery inside the plan, so nothing runs on the driver while the
    query is being built. A table that fits one bucket is only counted.
    """
    rows = bucket_rows_setting(df, bucket_rows)
    large = df.agg(F.count(column).alias("n")).scalar() > rows
    cuts = df.where(large).agg(_cut_points(column, F.count(column), rows).alias("cuts")).scalar()
    return (df.withColumn("_cuts", cuts)
            .withColumn(BUCKET, F.when(F.col(column).isNotNull(), _bucket(F.col("_cuts"), F.col(column)))).drop("_cuts"))


class KeyedScan:
    """Rows partitioned by (keys, bucket) for an ordered scan per key.

    ``keys`` must be non-null columns (rows with a null key are left out); an
    empty ``keys`` gives one scan over all rows. ``bucket`` is the bucket
    column, or None when ``df`` already has a ``BUCKET`` column. ``order`` gives the scan order and
    must be unique within a key; ``bucket`` must not decrease along ``order``.
    With ``dedupe`` redelivered copies (identical rows) are collapsed; copies
    share keys and bucket, so this happens inside the partitions without
    another shuffle. The dedupe groups on every column on purpose: grouping
    columns cannot be pruned, so the per-row branch and the summary branch
    read the very same shuffle and Spark reuses it instead of shuffling the
    rows twice. ``count`` is the number of rows or a bound of it, where it is known;
    otherwise they are counted.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 bucket: Column | None, dedupe: bool = False, count: int | None = None):
        self.keys = list(keys)
        self.order = list(order)
        # Keys and bucket must be non-null; stating it here keeps the
        # filter Spark would infer from the join-back out of only one branch.
        present = F.col(BUCKET).isNotNull()
        for k in self.keys:
            present = present & F.col(k).isNotNull()
        with_bucket = df if bucket is None else df.withColumn(BUCKET, bucket)
        self.source = with_bucket.where(present)
        rows = dealt(self.source, *self.keys, BUCKET, rows=df.count() if count is None else count)
        self.rows = rows.dropDuplicates() if dedupe else rows

    # Windows inside one (keys, bucket) group.
    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BUCKET).orderBy(*self.order)

    def frame(self, start: int = UNBOUNDED, end: int = Window.currentRow) -> WindowSpec:
        return self.ordered().rowsBetween(start, end)

    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BUCKET)

    def across(self) -> WindowSpec:
        """Window over the per-bucket summary of one key, in bucket order."""
        spec = Window.partitionBy(*self.keys) if self.keys else Window
        return spec.orderBy(BUCKET)

    def carry(self, summary: Sequence[Column],
              prefix: Callable[[WindowSpec], Sequence[Column]],
              source: DataFrame | None = None, before_shuffle: bool = False) -> DataFrame:
        """Summarise each (keys, bucket), then scan the summaries per key.

        ``summary`` are aggregate columns over one bucket's rows; ``prefix``
        receives the across-bucket window and returns the carried columns.
        With ``before_shuffle`` the summary is aggregated from the input
        before the row shuffle, so Spark combines it map-side and only the
        small partial results move; use it for numbers that redelivered copies
        cannot change (max, min) over input columns. For structs and strings
        Spark would first sort all that a task reads from the files, in memory.
        """
        base = self.source if before_shuffle else (self.rows if source is None else source)
        s = base.groupBy(*self.keys, BUCKET).agg(*summary)
        return s.select(*self.keys, BUCKET, *prefix(self.across()))

    def attach(self, df: DataFrame, carried: DataFrame) -> DataFrame:
        """Join carried values back onto rows of the same (keys, bucket)."""
        return df.join(carried, on=[*self.keys, BUCKET], how="left")


def before(w: WindowSpec) -> WindowSpec:
    """Frame of all earlier buckets."""
    return w.rowsBetween(UNBOUNDED, -1)


def through(w: WindowSpec) -> WindowSpec:
    """Frame of all buckets up to and including this one."""
    return w.rowsBetween(UNBOUNDED, Window.currentRow)
