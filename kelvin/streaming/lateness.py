"""Late data in a stream: classification with the exact per-row watermark,
a too-late side output, and window results re-emitted when a late row
changes them.

Two queries cooperate. The first classifies each micro-batch: a row's
watermark comes from the greatest event time among earlier rows, i.e. the
greatest event time of all earlier micro-batches (carried in a small file
per batch) and of earlier rows in the same batch (a parallel prefix scan).
It writes every kept row with its status, and too-late rows to their own
output. The second query streams the admitted rows and keeps the coldest
reading per sensor and window in the state store, emitting a window again
whenever a late row changes it.

Arrival order must grow across micro-batches (an offset or event id).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvin.operators import lateness as L
from kelvin.operators.windows import as_time, window_start
from kelvin.sources.tables import clean_readings

CLASSIFIED_SCHEMA = ("seq bigint, id string, ts bigint, temp double, window_start bigint, "
                     "status string")


def _carry_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch={batch_id}"


def _read_carry(spark: SparkSession, folder: str, batch_id: int) -> int | None:
    while batch_id >= 0:
        try:
            row = spark.read.parquet(_carry_path(folder, batch_id)).first()
        except AnalysisException:
            batch_id -= 1
            continue
        return None if row is None else row["max_ts"]
    return None


def start_lateness_router(stream: DataFrame, classified: str, side: str, carry: str, checkpoint: str,
                          size: int = 15, delay: int = 2, allowed: int = 60,
                          trigger: dict | None = None) -> StreamingQuery:
    """Classify readings per micro-batch; write all kept rows to ``classified``
    and too-late rows to ``side`` as ``batch=<id>`` folders. ``carry`` holds
    each batch's greatest event time. The ``batch=<id>`` folders belong to
    this job: a batch replayed after a failure replaces its own folder, so
    point the three paths at folders reserved for it."""
    def route(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _read_carry(spark, carry, batch_id - 1)
        rows = clean_readings(batch.select("seq", "id", "ts", "temp"))
        out = L.with_max_before(rows)
        m = F.greatest(F.col("_max_before"), F.lit(before).cast("bigint"))
        out = (out.withColumn("_m", m).withColumn("window_start", window_start("ts", size))
               .withColumn("status", L.lateness_status(F.col("_m"), F.col("window_start") + size,
                                                       delay, allowed))
               .select("seq", "id", "ts", "temp", "window_start", "status"))
        out.write.mode("overwrite").parquet(f"{classified}/batch={batch_id}")
        (out.where(F.col("status") == L.TOO_LATE)
         .select("seq", "id", F.col("ts").alias("timestamp"), F.col("temp").alias("temperature"),
                 as_time("window_start").alias("window_start"))
         .write.mode("overwrite").parquet(f"{side}/batch={batch_id}"))
        newest = rows.agg(F.max("ts")).first()[0]
        known = [v for v in (before, newest) if v is not None]
        top = max(known) if known else None
        spark.createDataFrame([(top,)], "max_ts bigint").write.mode("overwrite").parquet(
            _carry_path(carry, batch_id))

    writer = stream.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def coldest_updates(classified_stream: DataFrame, size: int = 15) -> DataFrame:
    """Coldest admitted reading per sensor and window, as updates (use update mode)."""
    admitted = classified_stream.where(F.col("status") != L.TOO_LATE)
    best = F.min(F.struct(F.col("temp").alias("t"), F.col("seq").alias("s"), F.col("ts").alias("ts")))
    return (admitted.groupBy("id", "window_start").agg(best.alias("_b"))
            .select("id", as_time("window_start").alias("window_start"),
                    as_time(F.col("window_start") + size).alias("window_end"),
                    F.col("_b.ts").alias("timestamp"), F.col("_b.t").alias("temperature"),
                    F.col("_b.s").alias("seq")))


def start_coldest_updates(classified_stream: DataFrame, path: str, checkpoint: str, size: int = 15,
                          trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's changed windows to ``path/batch=<id>``; the
    latest row per window across batches is the current result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return (coldest_updates(classified_stream, size).writeStream.outputMode("update")
            .foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_windows(updates: DataFrame) -> DataFrame:
    """The latest emitted row per (sensor, window) of an update log."""
    latest = F.max_by(F.struct("window_end", "timestamp", "temperature", "seq"), "batch")
    return (updates.groupBy("id", "window_start").agg(latest.alias("_r"))
            .select("id", "window_start", "_r.window_end", "_r.timestamp", "_r.temperature", "_r.seq"))
