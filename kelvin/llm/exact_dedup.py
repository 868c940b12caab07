"""Exact duplicate texts by sorting the corpus on its content.

Sampled splitters deal the rows out by ranges of (first characters, hash, id) of
the normalised text, each partition is sorted externally, and equal texts then
lie next to each other, where neighbours are compared in full. The id belongs
to the splitters, so a text that fills a third of the corpus is spread over many
partitions. A run of equal neighbours is a whole group, unless it may go on beyond
the edge of its batch of rows: only such runs, about two a batch, are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.storage import materialized

# Splitters hold this many leading characters, so the sample stays small however long texts are.
KEY_CHARS = 32


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pc.fill_null(pc.ascii_lower(batch.column(1)), "")
        yield pa.RecordBatch.from_arrays([batch.column(0), text], ["id", "text"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of equal neighbours in a sorted batch: its ids, digest and whether it may go on elsewhere.

    Splitters don't see whole texts, so all texts that share the hash of an edge row may go on.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text, code = batch.column("text"), batch.column("code").to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)) + 1])
        ids = pa.ListArray.from_arrays(pa.array([*starts, len(text)], pa.int32()), batch.column("id"))
        digests = [hashlib.sha256(text[i].as_buffer()).hexdigest() for i in starts.tolist()]
        yield pa.RecordBatch.from_arrays([ids, pa.array(digests), pa.array(np.isin(code[starts], code[[0, -1]]))],
                                         ["ids", "digest", "open"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Group rows whose texts are equal after lower-casing A-Z, and nothing else.

    Returns one row per input row: the id, ``keep_id`` (the group's smallest or
    largest id, by ``keep``), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text. A null text counts as empty. Null ids stay only in groups
    without any other id. Rows that repeat an id and text count in
    ``group_size`` and are all marked kept. Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    start = F.substring("text", 1, KEY_CHARS)
    best = F.array_min if keep == "smallest" else F.array_max
    runs = materialized(
        rows.mapInArrow(_lower, f"id {kind}, text string").withColumn("code", F.xxhash64("text"))
        .repartitionByRange(start, "code", "id")
        .sortWithinPartitions(start, "code", "text", "id")
        .mapInArrow(_runs, f"ids array<{kind}>, digest string, open boolean"))
    sized = runs.select("ids", "digest", "open", best("ids").alias("keep_id"), F.size("ids").cast("bigint").alias("group_size"))
    parts = sized.where("open")
    pick = F.min if keep == "smallest" else F.max
    sums = parts.groupBy("digest").agg(pick("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = sized.where("not open").drop("open").unionByName(parts.select("ids", "digest").join(sums, "digest"))
    return groups.select(F.explode("ids").alias("id"), "keep_id", "group_size", "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """Keep one row of each group of equal texts, with all of its columns.

    Rows are dropped by id, so ids should be unique: rows that repeat the id and text
    of a kept row stay, and an id that stands on two texts may go with either of them.
    Null texts count as empty. Rows with a null id stay only where their group has no other id.
    """
    dropped = exact_duplicates(docs, id_col, text_col, keep).where(~F.col("kept")).select(F.col(id_col).alias("_gone"))
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["_gone"]), "left_anti")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups of the table ``documents``; the newest (largest) id of each stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), keep="largest")
