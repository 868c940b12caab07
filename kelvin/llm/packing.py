"""Packing of documents into training sequences of one length.

Every task packs its own rows as they come. Documents longer than a sequence
fill whole sequences first; the rest goes to the fill level that keeps the sum
of squared counts of partly filled sequences smallest. That rule keeps a
sequence of nearly every level at hand, so most documents find a gap of exactly
their size. What is still open at the end of a task is cut to close the gaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.tokens import encoder, text_slices, vocabulary_path

NO_LEVEL = np.iinfo(np.int64).max
# A piece: document id, its start in the document, its ids as bytes, ids of the whole document.
Piece = tuple[object, int, bytes, int]


class Packer:
    """Sequences of ``capacity`` ids; ``counts[level]`` partly filled ones hold ``level`` ids."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def level_for(self, size: int) -> int:
        """The level at which adding ``size`` ids least raises the sum of squared counts."""
        used = self.counts[1:self.capacity - size + 1]
        rise = np.where(used > 0, 2 * (self.counts[size + 1:] - used) + 2, NO_LEVEL)
        rise[-1] -= 1  # a sequence that becomes full is no longer counted
        best = int(np.argmin(rise))
        return best + 1 if rise[best] <= 2 * self.counts[size] else 0

    def add(self, doc: object, ids: bytes) -> Iterator[list[Piece]]:
        """Place a document and yield the sequences that it fills."""
        total, step = len(ids) // 4, 4 * self.capacity
        full = len(ids) - len(ids) % step
        for start in range(0, full, step):
            yield [(doc, start // 4, ids[start:start + step], total)]
        if rest := (len(ids) - full) // 4:
            level = self.level_for(rest)
            pieces = self.open[level].pop() if level else []
            self.counts[level] -= level > 0
            pieces.append((doc, full // 4, ids[full:], total))
            if level + rest == self.capacity:
                yield pieces
            else:
                self.counts[level + rest] += 1
                self.open[level + rest].append(pieces)

    def close(self) -> Iterator[list[Piece]]:
        """Join what is open, fullest first, cutting pieces where a sequence ends."""
        sequence: list[Piece] = []
        room = 4 * self.capacity
        for doc, start, ids, total in (p for level in reversed(self.open) for s in level for p in s):
            while ids:
                part, ids = ids[:room], ids[room:]
                sequence.append((doc, start, part, total))
                start, room = start + len(part) // 4, room - len(part)
                if not room:
                    yield sequence
                    sequence, room = [], 4 * self.capacity
        if sequence:
            yield sequence


def _rows(sequences: list[tuple[int, list[Piece]]], ids: pa.DataType) -> pa.RecordBatch:
    rows = []
    for number, pieces in sequences:
        offset = 0
        for doc, start, part, total in pieces:
            rows.append((doc, start, len(part) // 4, zlib.crc32(part), total, number, offset, part))
            offset += len(part) // 4
    kinds = [ids, *[pa.int64()] * 6, pa.binary()]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
        ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every whole text, as token ids with ``end_id`` behind, into sequences of ``capacity`` ids.

    Returns one row per piece: its document, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens`` (ids of the whole
    document), ``sequence_id``, ``offset`` in the sequence and ``ids`` (unsigned
    32-bit integers, little-endian). Each id of a document lies in exactly one
    piece. Per task at most one sequence stays partly filled, to be padded. A
    null text counts as empty: one piece with the end id. Null and repeated ids
    are packed like others; other columns are ignored.
    """
    vocabulary = vocabulary_path(vocabulary)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(capacity), TaskContext.get().partitionId() << 32
        kind = pa.int64()
        for ids, texts in text_slices(batches):
            kind, done = ids.type, []
            for doc, encoded in zip(ids.to_pylist(), encoder(vocabulary).encode(texts), strict=True):
                for pieces in packer.add(doc, encoded + end):
                    done.append((number, pieces))
                    number += 1
            yield _rows(done, kind)
        for pieces in packer.close():
            yield _rows([(number, pieces)], kind)
            number += 1

    return rows.mapInArrow(pack, f"doc_id {docs.schema[id_col].dataType.simpleString()}, start bigint, length bigint, "
                                 "ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the table ``documents`` lies in sequences of 2048 ids."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("ids")
