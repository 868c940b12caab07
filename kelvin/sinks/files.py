"""File sinks: headerless CSV tables and routed outputs written in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvin.functions.strings import number_text


def csv_table_rows(df: DataFrame, columns: list[str], doubles: tuple[str, ...] = ()) -> DataFrame:
    """Project ``columns`` by position, doubles as shortest round-trip text."""
    return df.select(*[number_text(c).alias(c) if c in doubles else F.col(c).cast("string")
                       for c in columns])


def write_csv_table(df: DataFrame, path: str, columns: list[str], doubles: tuple[str, ...] = (),
                    checkpoint: str | None = None, mode: str = "errorifexists") -> StreamingQuery | None:
    """Write ``columns`` as a headerless CSV folder.

    A streaming input is written in append mode, so Spark refuses an
    updating (aggregated) result for this sink; ``checkpoint`` is then
    required. A batch write fails if ``path`` exists unless the caller
    passes another ``mode``.
    """
    rows = csv_table_rows(df, columns, doubles)
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a stream needs a checkpoint folder")
        return (rows.writeStream.format("csv").option("header", "false")
                .option("checkpointLocation", checkpoint).outputMode("append").start(path))
    rows.write.mode(mode).option("header", "false").csv(path)
    return None


def write_routed(df: DataFrame, path: str, route: str = "output", fmt: str = "parquet",
                 mode: str = "errorifexists") -> None:
    """Write every route of ``df`` into ``path/<route>=<name>`` in one job.

    The input is scanned once whatever the number of routes (main output and
    side outputs alike). Fails if ``path`` exists unless the caller passes
    another ``mode``.
    """
    df.write.mode(mode).partitionBy(route).format(fmt).save(path)
