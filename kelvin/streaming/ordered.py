"""Ordered per-key jobs on a stream, run with the batch operators.

A micro-batch is a table, so a hot key is spread over tasks as in a batch job, and
no task holds all rows of a key. What later rows can depend on is a few earlier rows
of each key, such as the last ten or the warmest so far. They are written beside
the results and join the next micro-batch; the job then runs over both, and only
the results of new rows are written.

Rows count once: copies of rows already applied are skipped. A row that arrives
after a later row of its key was applied is written to the table ``late``.
With ``delay``, rows are held back until the first ordering column has passed them
by that much, so only rows later than that end there.

All tables of a micro-batch are written to new folders and become visible with one
line in the table ``commits``. A batch that is repeated after a failure finds that
line and does nothing, or starts anew in other folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from kelvin.operators.rolling import running_count

POSITION = "n"
COMMITS = "batch bigint, attempt string"


def _commits(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(COMMITS).parquet(f"{path}/commits")
    except AnalysisException:  # nothing has been written yet
        return spark.createDataFrame([], COMMITS)


def read_results(spark: SparkSession, path: str, table: str = "results", before: int | None = None) -> DataFrame:
    """A table of an ordered stream job: all batches that were written as a whole.

    ``results`` holds the job's output, ``applied`` every row with its position
    ``n`` within its key, and ``late`` the rows that came too late.
    """
    done = _commits(spark, path)
    if before is not None:
        done = done.where(F.col("batch") < before)
    return spark.read.parquet(f"{path}/{table}").join(F.broadcast(done.select("attempt")), "attempt", "left_semi").drop("attempt")


def last_rows(keys: Sequence[str], count: int = 1, best: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """What to remember: each key's last ``count`` rows, its first one and the first with the highest ``best``."""
    def pick(rows: DataFrame) -> DataFrame:
        top = F.max_by(F.col(POSITION), F.struct(F.col(best), -F.col(POSITION))) if best else F.max(POSITION)
        ends = rows.groupBy(*keys).agg(F.max(POSITION).alias("_last"), top.alias("_top"))
        return (rows.join(ends, list(keys)).where((F.col(POSITION) > F.col("_last") - count) | (F.col(POSITION) == 1) | (F.col(POSITION) == F.col("_top")))
                .select(*rows.columns))
    return pick


def start_ordered(stream: DataFrame, job: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                  keys: Sequence[str] = ("id",), order: Sequence[str] = ("seq",),
                  remember: Callable[[DataFrame], DataFrame] | None = None, delay: int | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Run ``job`` over a stream whose rows are ordered by ``order`` within ``keys``.

    ``job`` gets rows with their position ``n`` within the key, and returns rows that
    hold the key and ordering columns. ``remember`` picks the rows that later ones
    need (by default each key's first and last). Keys and ordering columns must not
    be null. Stop the query at any point and start it again with the same folders.
    """
    keys, order = list(keys), list(order)
    remember = remember or last_rows(keys)
    place = F.struct(*order)

    def apply(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        done = {r["batch"]: r["attempt"] for r in _commits(spark, path).where(F.col("batch") >= number - 1).collect()}
        if number in done:
            return
        attempt = uuid.uuid4().hex

        def written(table: str, df: DataFrame) -> DataFrame:
            folder = f"{path}/{table}/attempt={attempt}"
            df.write.parquet(folder)
            return spark.read.schema(df.schema).parquet(folder)

        earlier = lambda table, schema: spark.read.schema(schema).parquet(f"{path}/{table}/attempt={done[number - 1]}")
        arrived = batch.distinct()
        if number and delay is not None:
            arrived = arrived.union(earlier("held", batch.schema)).distinct()
        if delay is not None:
            arrived = written("arrived", arrived)
            newest = arrived.agg(F.max(order[0])).first()[0]
            ready = F.col(order[0]) <= F.lit(newest) - delay
            written("held", arrived.where(~ready))
            arrived = arrived.where(ready)
        if number:
            context = earlier("context", StructType([*batch.schema.fields, StructField(POSITION, LongType())]))
            last = context.groupBy(*keys).agg(F.max(place).alias("_place"), F.max(POSITION).alias("_n"))
            arrived = arrived.join(last, keys, "left")
            old = arrived.where(place <= F.col("_place")).select(*batch.columns)
            known = read_results(spark, path, "applied", number).select(*keys, *order).union(
                read_results(spark, path, "late", number).select(*keys, *order))
            written("late", old.join(known, [*keys, *order], "left_anti"))
            arrived = arrived.where(F.col("_place").isNull() | (place > F.col("_place"))).drop("_place")
        else:
            written("late", arrived.limit(0))
            arrived = arrived.withColumn("_n", F.lit(0))
        counted = running_count(arrived, keys, order, order[0], "_new")
        fresh = written("applied", counted.select(*batch.columns, (F.col("_new") + F.coalesce("_n", F.lit(0))).alias(POSITION)))
        rows = fresh.union(context) if number else fresh
        written("results", job(rows).join(fresh.select(*keys, *order), [*keys, *order], "left_semi"))
        written("context", remember(rows))
        spark.createDataFrame([(number, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")

    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
