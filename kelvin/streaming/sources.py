"""Replayable stream inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_SCHEMA = "seq bigint, id string, ts bigint, temp double, arrived_at timestamp"
LINES_SCHEMA = "topic_part int, offset bigint, arrived_at timestamp, value string"
TEXT_SCHEMA = "line_id bigint, file string, line_no int, value string"


def parquet_stream(spark: SparkSession, folder: str, schema: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``; offsets are file names,
    so a restarted query resumes after the last committed file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
