"""Message topics through Spark's Kafka source (shipped separately from Spark)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions.parse import split_messages


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Stream a topic as ``topic_part, offset, value`` (value as text).

    ``starting`` applies only when the query has no checkpoint yet, like a
    consumer group without committed offsets.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(F.col("partition").alias("topic_part"), "offset",
                      F.col("value").cast("string").alias("value"))


def topic_as_csv_table(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read each message value as one ``id,timestamp,temp`` record: (typed rows, rejected messages)."""
    good, bad = split_messages(messages.select("topic_part", "offset", "value"), exact_fields=True)
    return good.withColumnRenamed("temperature", "temp"), bad
