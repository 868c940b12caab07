"""Message topics through Spark's Kafka connector.

The connector ships separately from Spark, which says how to deploy it when it is
missing. Messages carry no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish the ``value`` column to ``topic``, one message per row, no key."""
    out = df.select(F.col("value").cast("string").alias("value"))
    if df.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
