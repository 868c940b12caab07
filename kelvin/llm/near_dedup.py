"""Near-duplicate texts by sketches of their word shingles.

A text's set of shingles is summarised in a SetSketch: each register keeps the
minimum of exponential values drawn from the shingles, truncated to exponentially
spaced steps. Two sets agree in a register with about the probability of their
Jaccard similarity. Texts that agree in all registers of some band are
candidates; a joint likelihood over all registers and both set sizes rules out
those that are surely too different, and the rest is confirmed on the full sets.

Texts with equal sets are one node from the start. Within a band's bucket, nodes
are compared with a few pivots first. Buckets that are connected by then
need no more comparisons; in the others all unconnected nodes are compared, block
by block, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.components import connected_components
from kelvin.llm.storage import materialized
from kelvin.llm.words import POWER, mix, word_hashes

# A pair with similarity 0.8 agrees in none of the bands once in two million times.
BANDS, ROWS = 48, 6
REGISTERS = BANDS * ROWS
BASE = 1.001
LONGEST = 4.0  # exponential values above e^4 share the lowest step
PIVOTS = 3
CROWD_BLOCK = 1024
# Pairs are ruled out where the data are e^16 times likelier under a similarity below the threshold.
SURELY = 16.0

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 2 ** 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 2 ** 64, REGISTERS, np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, with A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes = word_hashes((text or "").encode().lower())
    if not len(hashes):
        return hashes
    count = max(1, len(hashes) - words + 1)
    total = np.full(count, min(words, len(hashes)), np.uint64)
    for i in range(min(words, len(hashes))):
        total = mix(total * POWER + hashes[i:i + count])
    return np.unique(total)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row each."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.empty((REGISTERS, len(sets)), np.uint64)
    for i in range(REGISTERS):
        least[i] = np.minimum.reduceat((values ^ _MASKS[i]) * _FACTORS[i], starts)
    drawn = -np.log1p(-(least.T.astype(float) + 0.5) / 2.0 ** 64)
    steps = np.floor(1 + (LONGEST - np.log(np.maximum(drawn, 1e-300))) / np.log(BASE))
    return np.clip(steps, 0, 65535).astype("<u2")


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether pairs of sketches may stem from sets of at least this similarity.

    The likelihood of a similarity follows from how many registers of ``a`` are
    larger, smaller and equal, given both set sizes.
    """
    larger, smaller = (a > b).sum(1), (a < b).sum(1)
    share = size_a / (size_a + size_b)
    most = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = (-np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
                    for x in (share - (1 - share) * j, (1 - share) - share * j))
        return larger * np.log(up) + smaller * np.log(down) + (len(a[0]) - larger - smaller) * np.log(np.maximum(1 - up - down, 1e-12))

    curve = np.array([likelihood(most * x) for x in np.linspace(0, 1, 41)])
    enough = np.array([likelihood(similarity + (most - similarity) * x) for x in np.linspace(0, 1, 11)])
    return (most >= similarity - 1e-12) & (enough.max(0) >= curve.max(0) - SURELY)


def _sketched(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                sets = [shingle_set(t, words) for t in part.column(1).to_pylist()]
                full = [s for s in sets if len(s)]
                rows = iter(sketches(full)) if full else iter(())
                marks = [(int(mix(s).sum()) << 64 | int(mix(s ^ _MASKS[0]).sum())).to_bytes(16) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(list(map(len, sets)), pa.int64()), pa.array(marks, pa.binary()),
                     pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary())],
                    ["id", "size", "mark", "sketch"])
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                sets = [shingle_set(t, words).tobytes() for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])
    return run


def _link_test(similarity: float) -> Column:
    """Exact test of a pair on its full sets, in integers."""
    per_mille = round(similarity * 1000)

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(1000 * both >= per_mille * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    return linked("set_a", "set_b")


def _likely_test(similarity: float) -> Column:
    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        if a.empty:
            return pd.Series([], dtype=bool)
        rows = [np.frombuffer(b"".join(x), "<u2").reshape(-1, REGISTERS) for x in (a, b)]
        return pd.Series(may_reach(*rows, size_a.to_numpy(float), size_b.to_numpy(float), similarity))

    return likely("sketch_a", "sketch_b", "size_a", "size_b")


def _compare_all(unsettled: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between unconnected nodes of the same buckets, without listing pairs.

    ``unsettled`` has ``bucket``, its ``pivot``, ``node`` and ``component``. Buckets
    that overlap form one crowd. A crowd is cut into blocks, and each task
    compares the full sets of two blocks.
    """
    per_mille = round(similarity * 1000)
    kind = unsettled.schema["node"].dataType.simpleString()
    crowds = connected_components(unsettled.select(F.col("pivot").alias("a"), F.col("node").alias("b"))).select(
        "node", F.col("component").alias("crowd"))
    blocks = crowds.groupBy("crowd").agg(F.ceil(F.count(F.lit(1)) / CROWD_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = (unsettled.select("node", "component").distinct().join(crowds, "node").join(blocks, "crowd")
            .select("crowd", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("crowd", "node", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        parts, own, nodes = rows["component"].to_numpy(), rows["own"].to_numpy(), rows["node"].to_numpy()
        held = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        sizes, values = np.array(list(map(len, held))), np.concatenate(held)
        starts = np.cumsum(sizes) - sizes
        names, counts = np.unique(parts, return_counts=True)
        across = rows["low"].iloc[0] != rows["high"].iloc[0]
        found = []
        for i in np.flatnonzero(parts != names[counts.argmax()]):  # the rest are one component
            place = np.minimum(np.searchsorted(held[i], values), sizes[i] - 1)
            both = np.add.reduceat((held[i][place] == values).astype(np.int64), starts)
            linked = (parts != parts[i]) & (1000 * both >= per_mille * (sizes + sizes[i] - both))
            if across:
                linked &= own != own[i]
            at = np.flatnonzero(linked)
            found += [(nodes[i], nodes[j]) for j in at[np.unique(parts[at], return_index=True)[1]]]  # one per component
        return pd.DataFrame(found, columns=["a", "b"])

    return rows.join(sets, "node").groupBy("crowd", "low", "high").applyInPandas(compare, f"a {kind}, b {kind}")


def _sided(table: DataFrame, side: str, **columns: str) -> DataFrame:
    return table.select(F.col("node").alias(side), *(F.col(c).alias(f"{n}_{side}") for n, c in columns.items()))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """Components of texts linked by a Jaccard similarity of at least ``similarity``.

    Sets are the distinct shingles of ``words`` words, with A-Z lower-cased.
    Returns per row: the id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is its own). A null or
    empty text has no shingles and no links. An id that stands on several texts
    is linked wherever one of them is. Rows with a null id take no part: their
    component is null and they are kept. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = materialized(texts.mapInArrow(_sketched(words), f"id {kind}, size bigint, mark binary, sketch binary"))
    # Equal sets are one node, named by its smallest id.
    nodes = materialized(rows.where("size > 0 and id is not null").groupBy("mark").agg(
        F.min("id").alias("node"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))

    bands = F.array(*(F.xxhash64(F.substring("sketch", 1 + 2 * ROWS * i, 2 * ROWS), F.lit(i)) for i in range(BANDS)))
    dealt = nodes.select("node", F.explode(bands).alias("bucket"))
    shared = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first"),
                                         F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
    # Of buckets with the same members one is enough.
    shared = shared.groupBy("n", "first", "members").agg(F.min("bucket").alias("bucket"))
    members = materialized(dealt.join(shared.select("bucket"), "bucket"))

    candidates = members.select("node").distinct()
    sets = materialized(texts.join(candidates, F.col("id") == F.col("node"), "left_semi").mapInArrow(
        _full_sets(words), f"node {kind}, shingles binary"))
    known = materialized(nodes.join(candidates, "node", "left_semi").select("node", "size", "sketch"))

    def links(pairs: DataFrame) -> DataFrame:
        likely = (pairs.join(_sided(known, "a", sketch="sketch", size="size"), "a")
                  .join(_sided(known, "b", sketch="sketch", size="size"), "b")
                  .where(F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b") - 1e-6)
                  .where(_likely_test(similarity)).select("a", "b"))
        return (likely.join(_sided(sets, "a", set="shingles"), "a")
                .join(_sided(sets, "b", set="shingles"), "b").where(_link_test(similarity)).select("a", "b").distinct())

    found = None
    parts = members.select("bucket", "node", F.col("node").alias("component"))
    for turn in range(PIVOTS + 1):
        spread = parts.groupBy("bucket").agg(
            F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn)) if turn else F.col("node")).alias("pivot"),
        ).where("low <> high")
        if turn < PIVOTS:
            pairs = parts.join(spread, "bucket").where("component <> pivot.component").select(
                F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b"))
            new = links(pairs.distinct())
        else:
            # A pivot has settled buckets of two.
            left = parts.join(spread.where("n > 2").select("bucket", F.col("pivot.node").alias("pivot")), "bucket")
            new = _compare_all(left, sets, similarity)
        found = materialized(new if found is None else found.union(new))
        components = connected_components(found)
        parts = members.join(components, "node", "left").select(
            "bucket", "node", F.coalesce("component", "node").alias("component"))

    named = nodes.select("mark", "node").join(components, "node", "left").select(
        F.col("mark").alias("of"), F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNull(), F.lit(None)).otherwise(F.coalesce("component", "id"))
    return rows.join(named, (F.col("mark") == F.col("of")) & (F.col("size") > 0), "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """Keep one document of each component of near duplicates, with all of its columns."""
    dropped = near_duplicates(docs, id_col, text_col, words, similarity).where(~F.col("kept")).select(
        F.col(id_col).alias("_gone"))
    return docs.join(dropped, docs[id_col] == dropped["_gone"], "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the table ``documents``, on shingles of two words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
