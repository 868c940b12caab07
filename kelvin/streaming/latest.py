"""External stores that follow a stream of readings.

Spark's state keeps the last-arrived temperature of each sensor, and every
micro-batch writes those of the sensors it touched. A reading that is read late never
replaces a newer one, and a batch that is repeated after a failure writes the same
values again. Clients are created by ``connect`` as in :mod:`kelvin.sinks.keyed`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvin.functions.strings import number_text
from kelvin.plans.sinks import latest_temps
from kelvin.sinks.keyed import upsert_rows, write_documents, write_hash
from kelvin.sources.tables import accepted_readings


def _start(rows: DataFrame, write: Callable[[DataFrame], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (rows.writeStream.outputMode("update").foreachBatch(lambda batch, number: write(batch))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def start_latest_hash(readings_stream: DataFrame, connect: Callable[[], object], checkpoint: str, name: str = "sensor_temp",
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the hash ``name``: sensor id to the text of its last-arrived temperature."""
    fields = latest_temps(readings_stream).select(F.col("id").alias("field"), number_text("latest").alias("value"))
    return _start(fields, lambda batch: write_hash(batch, connect, name), checkpoint, trigger)


def start_latest_upsert(readings_stream: DataFrame, connect: Callable[[], object], checkpoint: str, table: str = "sensor_temp",
                        placeholder: str = "?", trigger: dict | None = None) -> StreamingQuery:
    """Keep the database table ``table(id, temp)``: each sensor's last-arrived temperature."""
    rows = latest_temps(readings_stream).select("id", F.col("latest").alias("temp"))
    return _start(rows, lambda batch: upsert_rows(batch, connect, table, "id", "temp", placeholder=placeholder), checkpoint, trigger)


def start_document_index(readings_stream: DataFrame, connect: Callable[[], object], checkpoint: str, index: str = "sensor",
                         doc_type: str = "readingdata", trigger: dict | None = None) -> StreamingQuery:
    """Index every reading as a document of string fields under its ``seq``; copies overwrite each other."""
    docs = accepted_readings(readings_stream).select("seq", "id", number_text("temp").alias("temp"), F.col("ts").cast("string").alias("ts"))
    return _start(docs, lambda batch: write_documents(batch, connect, index, doc_type), checkpoint, trigger)
