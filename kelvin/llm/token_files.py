"""Corpora as token ids in ORC files that can be read stripe by stripe.

Each file holds a range of document ids in ascending order. Ids are stored with
ORC's integer run-length encoding; row indexes and a Bloom filter on ``doc_id``
let readers skip the stripes and row groups that a filter on ids rules out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.llm.storage import new_folder
from kelvin.llm.tokens import encoder, id_lists, text_slices, vocabulary_path

ORC_OPTIONS = {
    "compression": "snappy",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every whole text, followed by ``end_id``, in id order.

    Columns written: ``doc_id``, ``file_start`` (ids before the document in its
    file), ``n_tokens`` and ``ids``. A null text counts as empty and gives the
    end id alone. Rows with a null id come first; repeated ids are all written.
    Other columns are ignored. ``path`` must not exist yet.
    """
    vocabulary = vocabulary_path(vocabulary)
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for ids, texts in text_slices(batches):
            encoded = [e + end for e in encoder(vocabulary).encode(texts)]
            sizes = np.array([len(e) // 4 for e in encoded], np.int64)
            starts = written + np.cumsum(sizes) - sizes
            written += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([ids, pa.array(starts), pa.array(sizes), id_lists(encoded)],
                                             ["doc_id", "file_start", "n_tokens", "ids"])

    (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"doc_id {kind}, file_start bigint, n_tokens bigint, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files, with the name of each one's file."""
    return spark.read.orc(path).select("*", F.col("_metadata.file_name").alias("file"))


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: the number of ids in all files before it, in the order of document ids."""
    totals = read_token_files(spark, path).groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    before = Window.orderBy(F.asc_nulls_first("first")).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        ends, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("file"), batch.column("file_start"),
             pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "file", "file_start", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a folder of token files starts, with a checksum of its stored ids."""
    docs = read_token_files(spark, path).select("doc_id", "file", "file_start", "ids")
    kind = docs.schema["doc_id"].dataType.simpleString()
    sums = docs.mapInArrow(
        _checksums, f"doc_id {kind}, file string, file_start bigint, n_tokens bigint, ids_crc32 bigint")
    return sums.join(file_starts(spark, path), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32")


def document_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table ``documents`` as token files to the shared folder and index what was written."""
    path = new_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return token_index(spark, path)
