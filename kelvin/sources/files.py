"""File sources: folders of text files and headerless typed CSV tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions.parse import with_parsed

READING_CSV_SCHEMA = "id STRING, timestamp BIGINT, temp DOUBLE"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``value`` (bounded input, fixed string schema)."""
    return spark.read.schema("value STRING").text(path)


def stream_text(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files arriving under ``path`` as an unbounded, replayable stream."""
    reader = spark.readStream.schema("value STRING")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path)


def read_csv_table(spark: SparkSession, path: str, name: str | None = None,
                   schema: str = READING_CSV_SCHEMA) -> DataFrame:
    """A headerless CSV folder with a declared schema, optionally registered as view ``name``.

    A line that does not fit the schema fails the job; use
    :func:`csv_lines_with_rejects` to set such lines apart.
    """
    df = (spark.read.schema(schema).option("header", "false")
          .option("mode", "FAILFAST").csv(path))
    if name:
        df.createOrReplaceTempView(name)
    return df


def csv_lines_with_rejects(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Reading lines of a CSV folder as (typed rows, rejected lines).

    Lines are read as text and validated with the three-field rule, so
    rejects keep their raw text for a quarantine output.
    """
    parsed = with_parsed(read_text(spark, path), exact_fields=True)
    good = parsed.where(F.col("_valid")).select(F.col("_id").alias("id"), F.col("_timestamp").alias("timestamp"),
                                                F.col("_temperature").alias("temp"))
    bad = parsed.where(~F.col("_valid")).select("value")
    return good, bad
