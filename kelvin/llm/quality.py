"""Text quality by compression with dictionaries of good and of bad text.

Two zstandard dictionaries are trained on labelled texts. A text compresses
better with the dictionary of the class that it resembles, so the normalised
difference of its two compressed sizes, next to how far it compresses at all,
says how good it is; a logistic curve fitted on labelled rows turns both into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.storage import materialized

# Texts are compressed in blocks, so a dictionary helps all along a long text.
BLOCK = 512
LEVEL = 3
DICTIONARY_BYTES = 112_640


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)] or [b""]


def _spread(blocks: list[bytes], count: int) -> list[bytes]:
    """At most ``count`` blocks at even distances, from the first to the last."""
    if len(blocks) <= count:
        return blocks
    return [blocks[i * (len(blocks) - 1) // max(count - 1, 1)] for i in range(count)]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the weights of the logistic curve."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...] = ()

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
                                         write_content_size=False, write_dict_id=False) for d in self.dictionaries]


def _features(sizes: np.ndarray) -> np.ndarray:
    """Columns of the logistic curve from sizes (raw, with the bad, with the good dictionary)."""
    raw, bad, good = sizes.astype(float).T
    gain = (bad - good) / np.maximum(np.maximum(bad, good), 1)
    packed = np.log((np.minimum(bad, good) + 1) / (raw + 1))
    return np.column_stack([np.ones(len(raw)), gain, packed, gain * packed, gain ** 2, packed ** 2])


def _sizes(texts: list[str | None], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    out = np.zeros((len(texts), 3), np.int64)
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        out[i] = [len(raw), *(sum(len(c.compress(b)) for b in _blocks(raw)) for c in compressors)]
    return out


def _scores(model: QualityModel, sizes: np.ndarray) -> np.ndarray:
    if not model.weights:
        return np.full(len(sizes), 0.5)
    return 1 / (1 + np.exp(-np.clip(_features(sizes) @ np.array(model.weights), -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; too few samples to train on serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "label", rows_per_class: int = 3000, blocks_per_row: int = 4) -> QualityModel:
    """Fit the classifier on the texts of labelled documents (1 good, 0 bad).

    At most ``rows_per_class`` documents of each label are used, chosen by a hash
    of the id; each gives ``blocks_per_row`` blocks, spread over its whole
    length, to its dictionary, and its compressed sizes to the curve. Null texts,
    null ids and other labels are left out. Without texts of both labels the
    model scores every text 0.5.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    drawn = [labels.where((F.col("label") == label) & F.col("id").isNotNull())
             .orderBy(F.xxhash64("id"), "id").limit(rows_per_class) for label in (0, 1)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    # The drawn ids are few, so the texts needn't be shuffled to meet them.
    chosen = rows.join(F.broadcast(materialized(drawn[0].union(drawn[1]))), "id").select("text", "label")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = [_spread(_blocks(t.encode()), blocks_per_row) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(picked, pa.list_(pa.binary())), batch.column(1)], ["blocks", "label"])

    samples: tuple[list[bytes], list[bytes]] = ([], [])
    for row in chosen.mapInArrow(spread, "blocks array<binary>, label int").collect():
        samples[row["label"]].extend(map(bytes, row["blocks"]))
    if not all(samples):
        return QualityModel((b"", b""))
    model = QualityModel((_dictionary(sorted(samples[0])), _dictionary(sorted(samples[1]))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            sizes = _sizes(batch.column(0).to_pylist(), compressors)
            yield pa.RecordBatch.from_arrays([*map(pa.array, sizes.T), batch.column(1)], ["raw", "bad", "good", "label"])

    seen = np.array(chosen.mapInArrow(measure, "raw bigint, bad bigint, good bigint, label int").collect(), np.int64)
    return QualityModel(model.dictionaries, tuple(_fit_curve(_features(seen[:, :3]), seen[:, 3]).tolist()))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge documents: one row per document with ``score`` and ``predicted``.

    ``score`` is the probability, from 0 to 1, that the whole text is good, and
    ``predicted`` is 1 from a score of 0.5. A null text is scored as empty.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            scores = _scores(model, _sizes(batch.column(1).to_pylist(), compressors))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["id", "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(judge, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)


def keep_good_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Drop the documents that the model calls bad; all columns stay."""
    bad = score_quality(docs, model, id_col, text_col).where("predicted = 0").select(F.col(id_col).alias("_bad")).distinct()
    return docs.join(bad, docs[id_col].eqNullSafe(bad["_bad"]), "left_anti")


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """The classifier learnt from two thirds of the table ``labels``; the rest is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return train_quality_model(docs, labels.where(~held_out()))


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``, with the rows kept out of training marked."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_quality(docs, quality_model(spark, folder)).select("doc_id", held_out().alias("held_out"), "score", "predicted")
