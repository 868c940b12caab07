"""Shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text. A sample weighted by size gives
splitters that cut this order into many ranges of about equal bytes; a range
that still holds too much, because one text has very many copies, is subdivided
by record. Exact range totals then say where each shard begins. Copies of a text
are neighbours in this order and stay in one shard unless they are a large part
of it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.llm.storage import materialized

# Ranges for each shard, and sampled records for each range.
RANGES = 64
SAMPLED = 16
# Records of more than this part of a shard are dealt singly; there are at most shards / LARGE of them.
LARGE = 1 / 64


def _splitters(records: DataFrame, total: int, shards: int) -> np.ndarray:
    """Ascending hash values between ranges, from a sample of about the same number at every size.

    A record is drawn with a chance in proportion to its size: when the first
    event of a process that runs at that rate comes early enough.
    """
    chance = F.xxhash64("crc", "id", F.lit(11)) / F.lit(2.0 ** 64) + 0.5
    event = -F.log(chance + 1e-18) / F.col("size")
    drawn = records.where(event < shards * RANGES * SAMPLED / max(1, total)).select("code").toPandas()
    return np.unique(np.sort(drawn["code"].to_numpy(np.int64))[SAMPLED::SAMPLED])


def _deal_large(sizes: list[int], total: int, shards: int) -> tuple[list[int], list[int]]:
    """Give each large record, in falling order, to the emptiest shard.

    Returns their shards and the room left in each shard for all other records,
    which levels the loads as water fills a vessel.
    """
    load, chosen = [0] * shards, []
    for size in sizes:
        chosen.append(min(range(shards), key=load.__getitem__))
        load[chosen[-1]] += size
    rest, fill, level = total - sum(load), sorted(load), 0.0
    for n in range(1, shards + 1):
        level = (rest + sum(fill[:n])) / n
        if n == shards or level <= fill[n]:
            break
    return chosen, [max(0, round(level) - x) for x in load]


def shard_by_bytes(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every record into one of ``shards`` shards of nearly equal total size.

    A record's size is the UTF-8 length of its text plus one (null: one). Returns
    per row: the id, ``size``, ``text_crc32`` (unsigned), ``shard`` and ``slot``,
    its position in the shard, gapless from 0. Null and repeated ids are dealt
    like others. With fewer records than shards some shards stay empty. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    records = materialized(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("code")))
    total = records.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    cuts = _splitters(records, total, shards)
    limit = max(1, int(total / shards * LARGE))

    @F.pandas_udf("int")
    def range_of(code: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, code.to_numpy(), "right"))

    # Large records lie in a range of their own, before all others.
    ranged = records.withColumn("range", F.when(F.col("size") > limit, F.lit(-1)).otherwise(range_of("code")))
    loads = ranged.groupBy("range").agg(F.sum("size").alias("load"))
    overfull = loads.where((F.col("range") >= 0) & (F.col("load") > 2 * limit)).select(
        "range", F.ceil(F.col("load") / limit).alias("parts"))
    parted = ranged.join(F.broadcast(overfull), "range", "left").withColumn(  # at most one row per range
        "part", F.pmod(F.xxhash64("id", "crc"), F.coalesce("parts", F.lit(1))))

    piece, copies = Window.partitionBy("range", "part"), Window.partitionBy("range", "part", "code")
    order = piece.orderBy(F.when(F.col("range") < 0, -F.col("size")), "code", "id", "crc", "size")
    counted = parted.select("*", F.row_number().over(order).alias("nth"), F.sum("size").over(
        order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))
    # The middle of a record, or of all copies of its text while those are few, decides its shard.
    together = F.sum("size").over(copies)
    middle = F.when(together <= limit, F.max("upto").over(copies) - together / 2).otherwise(F.col("upto") - F.col("size") / 2)
    placed = materialized(counted.select("id", "size", "crc", "range", "part", "nth", middle.alias("middle")))

    large = [r["size"] for r in placed.where("range < 0").select("size", "nth").orderBy("nth").collect()]
    chosen, room = _deal_large(large, total, shards)
    ends = np.cumsum(room)[:-1].tolist()
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.where("range >= 0").groupBy("range", "part").agg(F.sum("size").alias("load")).select(
        "range", "part", F.coalesce(F.sum("load").over(before), F.lit(0)).alias("base"))
    shard = sum((F.when(F.col("base") + F.col("middle") >= end, 1).otherwise(0) for end in ends), F.lit(0))
    if chosen:
        dealt = F.element_at(F.array(*map(F.lit, chosen)), F.when(F.col("range") < 0, F.col("nth")).otherwise(1))
        shard = F.when(F.col("range") < 0, dealt).otherwise(shard)
    dealt = placed.join(bases, ["range", "part"], "left").withColumn("shard", shard)

    # Large records of one shard aren't neighbours in their range: each is a run of its own.
    run = F.when(F.col("range") < 0, F.col("nth")).otherwise(0)
    dealt = dealt.withColumn("run", run)
    unit = ["shard", "range", "part", "run"]
    earlier = Window.partitionBy("shard").orderBy("range", "part", "run").rowsBetween(Window.unboundedPreceding, -1)
    units = dealt.groupBy(*unit).agg(F.count(F.lit(1)).alias("n"), F.min("nth").alias("first")).select(
        *unit, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    return dealt.join(units, unit).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), F.col("shard").cast("int").alias("shard"),
        (F.col("earlier") + F.col("nth") - F.col("first")).cast("bigint").alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` in 16 shards of nearly equal bytes.

    ``law`` names what is equal; ``grown_shard`` is null, as shards by size move
    when their number changes.
    """
    return shard_by_bytes(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
