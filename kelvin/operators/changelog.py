"""Changelogs of running per-key aggregates as add and retract messages.

A key's first row emits one add; a later row whose result differs from the
previous one emits a retraction of the old result and an add of the new.
Folding the messages (add = insert, retract = delete) leaves the final
aggregate per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from kelvin.operators.rolling import scan_by
from kelvin.operators.scan import BUCKET, KeyedScan


def _runs(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[tuple[tuple, int, int]]:
    """Neighbouring rows with equal ``keys``: the keys, the first row and the end."""
    ids = list(zip(*(batch.column(k).to_pylist() for k in keys), strict=True))
    starts = [i for i, key in enumerate(ids) if i == 0 or key != ids[i - 1]]
    for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
        yield ids[start], start, end


def _floats(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).to_numpy(zero_copy_only=False).astype(float)


def _added(total: float, values: np.ndarray) -> np.ndarray:
    """``total`` and the sums after adding each value to it, one by one."""
    return np.add.accumulate(np.concatenate(([total], values)))


def _bucket_starts(scan: KeyedScan, value: str) -> DataFrame:
    """Count and sum of all rows before each bucket, for keys with more than one.

    Only the values go to the task of their key, packed into a few long rows.
    """
    keys, types = scan.keys, scan.rows.schema
    several = (scan.source.groupBy(*keys).agg(F.min(BUCKET).alias("_low"), F.max(BUCKET).alias("_high"))
               .where("_low < _high").select(*keys))
    group = StructType([types[k] for k in [*keys, BUCKET]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = 0
        for batch in batches:
            runs, values = list(_runs(batch, [*keys, BUCKET])), _floats(batch, value)
            first = pa.array([start for _, start, _ in runs], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(first) for k in [*keys, BUCKET]), pa.array(range(piece, piece + len(runs)), pa.int64()),
                 pa.array([values[start:end].tobytes() for _, start, end in runs], pa.binary())], [*keys, BUCKET, "_piece", "_values"])
            piece += len(runs)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, bucket, count, total = None, None, 0, 0.0
        for batch in batches:
            pieces, firsts, counts, totals = batch.column("_values"), [], [], []
            for i, (*key, now) in enumerate(zip(*(batch.column(k).to_pylist() for k in [*keys, BUCKET]), strict=True)):
                if key != last:
                    last, bucket, count, total = key, None, 0, 0.0
                if now != bucket:
                    bucket = now
                    firsts.append(i), counts.append(count), totals.append(total)
                values = np.frombuffer(pieces[i].as_buffer(), float)
                count, total = count + len(values), float(_added(total, values)[-1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(firsts, pa.int64())) for k in [*keys, BUCKET]),
                 pa.array(counts, pa.int64()), pa.array(totals, pa.float64())], [*keys, BUCKET, "_cnt0", "_sum0"])

    packed = (scan.rows.join(F.broadcast(several), keys, "left_semi").sortWithinPartitions(*keys, BUCKET, *scan.order)
              .select(*keys, BUCKET, value)
              .mapInArrow(pack, StructType([*group, StructField("_piece", LongType()), StructField("_values", BinaryType())])))
    return (packed.repartition(*keys).sortWithinPartitions(*keys, BUCKET, "_piece")
            .mapInArrow(add_up, StructType([*group, StructField("_cnt0", LongType()), StructField("_sum0", DoubleType())])))


def running_sum_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str = "temp") -> DataFrame:
    """Add running ``_cnt``/``_sum`` per key and the same before the row (``_pcnt``/``_psum``).

    Each value is added to the sum in ``order``, as floating-point results depend
    on it: the outcome is the same however rows are split. A hot key is cut into
    ranges of ``order``. One task adds up its bare values to find the sum at the
    start of each range; then the ranges are worked through side by side.
    Redelivered copies (identical rows) are collapsed.
    """
    added = {"_cnt": LongType(), "_sum": DoubleType(), "_pcnt": LongType(), "_psum": DoubleType()}
    scan = scan_by(df, keys, order, order[-1], major=order[:-1])
    rows = scan.attach(scan.rows, _bucket_starts(scan, value)).sortWithinPartitions(*scan.keys, BUCKET, *order)
    kept, bucket = df.columns, [*scan.keys, BUCKET]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, count, total = None, 0, 0.0
        for batch in batches:
            values, n = _floats(batch, value), batch.num_rows
            sums, counts, earlier = np.empty(n), np.empty(n, np.int64), np.empty(n)
            for key, start, end in _runs(batch, bucket):
                if key != last:
                    last, count, total = key, batch.column("_cnt0")[start].as_py() or 0, batch.column("_sum0")[start].as_py() or 0.0
                run = _added(total, values[start:end])
                earlier[start:end], sums[start:end] = run[:-1], run[1:]
                counts[start:end] = np.arange(count + 1, count + 1 + end - start)
                count, total = count + end - start, float(run[-1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *map(pa.array, (counts, sums, counts - 1, earlier))], [*kept, *added])

    schema = StructType([*df.schema.fields, *(StructField(n, t) for n, t in added.items())])
    return rows.mapInArrow(fold, schema)


def retractions(df: DataFrame, old: Column, new: Column, is_first: Column,
                changed: Column) -> DataFrame:
    """Explode each row into its changelog messages.

    ``old`` and ``new`` are structs of the result before and after the row.
    Returns the input columns plus ``is_add`` and ``_msg`` (the result struct).
    """
    add_new = F.struct(F.lit(True).alias("is_add"), new.alias("r"))
    drop_old = F.struct(F.lit(False).alias("is_add"), old.alias("r"))
    msgs = (F.when(is_first, F.array(add_new))
            .when(changed, F.array(drop_old, add_new))
            .otherwise(F.filter(F.array(add_new), lambda m: F.lit(False))))
    return (df.withColumn("_m", F.explode(msgs))
            .withColumn("is_add", F.col("_m.is_add"))
            .withColumn("_msg", F.col("_m.r"))
            .drop("_m"))
