"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from kelvin.session import checkpoint_root, ensure_checkpoint_dir


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a temporary folder only where none is set."""
    root = checkpoint_root(spark)
    if root and spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        return root
    return ensure_checkpoint_dir(spark, root or tempfile.mkdtemp(prefix="kelvin-checkpoint-"))


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the written rows.

    Later reads neither repeat the work nor depend on an executor's disk.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table in the shared folder."""
    return f"{checkpoint_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Like ``materialized``, as a compressed columnar table."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
