"""Database tables kept up to date from a stream of raw messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvin.functions.parse import with_parsed
from kelvin.plans.sinks import sensor_summaries
from kelvin.sinks.keyed import merge_rows

STORE_COLUMNS = """id TEXT PRIMARY KEY, readings BIGINT, last_timestamp BIGINT, last_arrived BIGINT, last_part BIGINT,
    last_offset BIGINT, last_temp DOUBLE PRECISION, max_temp DOUBLE PRECISION, max_timestamp BIGINT, batch BIGINT"""
NEWEST = ["last_timestamp", "last_arrived", "last_part", "last_offset"]


def store_changes(table: str) -> dict[str, str]:
    """What a stored row becomes when a batch brings more messages of its sensor."""
    both = lambda columns: tuple(f"({', '.join(f'{side}.{c}' for c in columns)})" for side in ("excluded", table))
    newer = " > ".join(both(NEWEST))
    higher = (f"excluded.max_temp > {table}.max_temp OR (excluded.max_temp = {table}.max_temp "
              f"AND excluded.max_timestamp < {table}.max_timestamp)")
    pick = lambda when, c: f"CASE WHEN {when} THEN excluded.{c} ELSE {table}.{c} END"
    return {"readings": f"{table}.readings + excluded.readings", **{c: pick(newer, c) for c in (*NEWEST, "last_temp")},
            **{c: pick(higher, c) for c in ("max_temp", "max_timestamp")}}


def start_sensor_store(lines_stream: DataFrame, connect: Callable[[], object], table: str, rejects: str, checkpoint: str,
                       placeholder: str = "?", trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per sensor: its message count, newest reading and record high.

    ``table`` must exist with ``STORE_COLUMNS``. Redelivered messages count once: Spark
    keeps the ids of those seen. Messages that don't parse go to ``rejects`` as
    ``topic_part``, ``offset``, ``value`` and their ``batch``. A batch that is repeated after
    a failure changes no row, and may list its rejects twice under the same number.
    """
    sent = lines_stream.select("topic_part", "offset", "arrived_at", "value").dropDuplicates(["topic_part", "offset"])

    def store(batch: DataFrame, number: int) -> None:
        parsed = with_parsed(batch, finite_only=True).persist()
        try:
            merge_rows(sensor_summaries(parsed.where("_valid")), connect, table, "id", store_changes(table), number, placeholder=placeholder)
            (parsed.where("not _valid").select("topic_part", "offset", "value", F.lit(number).alias("batch"))
             .write.mode("append").parquet(rejects))
        finally:
            parsed.unpersist()

    return (sent.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
