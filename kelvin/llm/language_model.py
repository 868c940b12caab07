"""Language-model scores of whole texts, learnt from the corpus itself.

The model is a context tree over bytes (see ``context_tree``). Documents are
dealt into chunks of bounded size. Each chunk lists its distinct grams and words
with their counts in training texts; these lists are summed over the corpus, the
tree is weighted in parts that share their last two context bytes, and every
chunk gets back the values of the grams and words that it asked for. No task or
driver ever holds the counts of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.llm import context_tree as tree
from kelvin.llm.storage import written
from kelvin.llm.words import word_hashes

CHUNK_BYTES = 24 << 20
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1 << 12
# A gram and its row in a slice fit one integer.
DEEPEST = 5
# The tree is cut into parts of about so many grams; contexts with the same last two bytes share one.
PART_GRAMS = 250_000
END_WORD = 1
GRAM, WORD = 0, 1


def _slices(table: pa.Table) -> Iterator[tuple[list[bytes], np.ndarray, int]]:
    """Texts and training marks, a few megabytes at a time, with each slice's first row."""
    texts, first, size = [], 0, 0
    marks = table.column("train").to_numpy()
    for row, text in enumerate(table.column("text")):
        texts.append((text.as_py() or "").encode())
        size += len(texts[-1])
        if size > SLICE_BYTES or len(texts) == SLICE_ROWS:
            yield texts, marks[first:row + 1], first
            texts, first, size = [], row + 1, 0
    if texts:
        yield texts, marks[first:], first


def _count(parts: list[np.ndarray], marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of some texts, and how often each occurs in the marked ones."""
    marked = np.concatenate([p << 1 | int(m) for p, m in zip(parts, marks, strict=True)])
    distinct, counts = np.unique(marked, return_counts=True)
    return _add_up(distinct >> 1, counts * (distinct & 1))


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal neighbours."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts, starts)


def _words(text: bytes) -> np.ndarray:
    return np.append(word_hashes(text.lower()) >> np.uint64(2), END_WORD).astype(np.int64)


def _listed(depth: int):
    """List the grams and words of one chunk with their counts in training texts."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        found: dict[int, list] = {GRAM: [], WORD: []}
        for texts, marks, _ in _slices(table):
            found[GRAM].append(_count([tree.grams(t, depth) for t in texts], marks))
            found[WORD].append(_count([_words(t) for t in texts], marks))
        out = []
        for kind in (GRAM, WORD):
            keys, counts = map(np.concatenate, zip(*found.pop(kind), strict=True))
            order = np.argsort(keys)
            distinct, total = _add_up(keys[order], counts[order])
            out.append(pa.table({"chunk": np.full(len(distinct), key[0].as_py(), np.int32), "kind": np.full(len(distinct), kind, np.int32),
                                 "key": distinct, "n": total}))
        return pa.concat_tables(out)
    return run


def _top_levels(parts: DataFrame) -> dict[int, tree.Level]:
    """The levels of no and of one context byte: at most 65,536 nodes, whatever the corpus."""
    rows = parts.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).orderBy("node").toPandas()
    nodes, zeros, ones, longer = (rows[c].to_numpy() for c in ("node", "zeros", "ones", "longer"))
    if not len(nodes):
        return {}
    ratio, weighted = tree.weigh(zeros, ones, longer)
    level = (nodes, zeros, ones, ratio)
    root, *sums = tree.parents_of(level, weighted, 0)
    return {1: level, 0: (root, sums[0], sums[1], tree.weigh(*sums)[0])}


def _gram_values(grams: DataFrame, depth: int) -> DataFrame:
    """Log10 probability of every listed gram under the tree of the training counts."""
    count = 1 + grams.count() // PART_GRAMS
    parts = grams.withColumn("part", F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND(0xFFFF)), F.lit(count)))

    def below(rows: pd.DataFrame) -> pd.DataFrame:
        levels, weighted = tree.subtree(rows["key"].to_numpy(), rows["n"].to_numpy(), 2, depth)
        return pd.DataFrame(dict(zip(("node", "zeros", "ones", "longer"), tree.parents_of(levels[2], weighted, 1), strict=True)))

    top = _top_levels(parts.where("n > 0").groupBy("part").applyInPandas(
        below, "node bigint, zeros double, ones double, longer double"))

    def value(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy()
        levels, _ = tree.subtree(keys, rows["n"].to_numpy(), 2, depth)
        return pd.DataFrame({"key": keys, "value": tree.log10_probability(keys, levels | top)})

    return parts.groupBy("part").applyInPandas(value, "key bigint, value double")


def _table(answers: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys in ascending order and their values."""
    rows = answers.filter(pc.equal(answers.column("kind"), kind))
    keys = rows.column("key").to_numpy()
    order = np.argsort(keys)
    return keys[order], rows.column("value").to_numpy()[order]


def score_texts(docs: DataFrame, held_out: Column, depth: int = 5, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every whole text under a model of the texts where ``held_out`` is false.

    Returns per row the id, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training texts hold), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word frequencies) and
    ``score``: the context tree's log10 probability of the text's bytes and its
    end. Minus ``score`` times 3.32, by the text's length, is its code length in
    bits per byte. A null text counts as empty; a null ``held_out`` as true. Null
    and repeated ids are scored like others; other columns are ignored.
    """
    if not 2 <= depth <= DEEPEST:
        raise ValueError(f"depth must be from 2 to {DEEPEST}")
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       (~F.coalesce(held_out, F.lit(True))).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(chunks)).cast("int"))
    listed = written(dealt.groupBy("chunk").applyInArrow(_listed(depth), "chunk int, kind int, key bigint, n bigint"), "counts")

    # A word has one row per chunk that holds it.
    word = Window.partitionBy("key")
    words = written(listed.where(F.col("kind") == WORD).select(
        "chunk", "kind", "key", F.sum("n").over(word).cast("double").alias("value"), "n",
        (F.row_number().over(word.orderBy("chunk")) == 1).alias("once")), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("once") & (F.col("value") > 0))).first()

    grams = listed.where(F.col("kind") == GRAM)
    values = _gram_values(written(grams.groupBy("key").agg(F.sum("n").alias("n")), "grams"), depth)
    answers = words.select("chunk", "kind", "key", "value").union(
        grams.select("chunk", "kind", "key").join(values, "key").select("chunk", "kind", "key", "value"))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        (grams, chances), (words, counts) = _table(answers, GRAM), _table(answers, WORD)
        out = np.zeros((4, texts.num_rows))
        for part, _, first in _slices(texts):
            for row, text in enumerate(part, first):
                seen = counts[np.searchsorted(words, _words(text))]
                out[:3, row] = len(seen), np.count_nonzero(seen), np.log10((seen + 0.1) / (total + 0.1 * (distinct + 1))).sum()
            # Sorted grams find their values in order, several times faster than one by one.
            asked = np.sort(np.concatenate([tree.grams(t, depth) * SLICE_ROWS + i for i, t in enumerate(part)]))
            values = chances[np.searchsorted(grams, asked // SLICE_ROWS)]
            out[3, first:first + len(part)] = np.bincount(asked % SLICE_ROWS, values, len(part))
        return pa.table({"id": texts.column("id"), "train": texts.column("train"), "n_tokens": out[0].astype(np.int64),
                         "n_known": out[1].astype(np.int64), "base_score": out[2], "score": out[3]})

    scored = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"id {kind}, train boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the table ``documents`` by a model of nine tenths of it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
