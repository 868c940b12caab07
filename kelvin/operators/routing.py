"""Tagging, splitting, merging and unioning of reading streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH = "high"
LOW = "low"


def above(value: Column | str, threshold: float) -> Column:
    """Strictly above ``threshold``; NaN is never above (Spark orders NaN above all numbers)."""
    v = F.col(value) if isinstance(value, str) else value
    return (v > F.lit(threshold)) & ~F.isnan(v)


def tag_by_threshold(value: Column | str, threshold: float, high: str = HIGH, low: str = LOW) -> Column:
    """``high`` when strictly above ``threshold``, else ``low`` (the threshold and NaN are low)."""
    return F.when(above(value, threshold), F.lit(high)).otherwise(F.lit(low))


def select_tags(df: DataFrame, tag: str, tags: tuple[str, ...]) -> DataFrame:
    """Keep rows whose tag is among ``tags``."""
    return df.where(F.col(tag).isin(*tags))


def union_all(*frames: DataFrame) -> DataFrame:
    """N-ary union by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def with_membership(df: DataFrame, memberships: Column, out: str) -> DataFrame:
    """One copy of each row per stream it belongs to, in a single pass.

    ``memberships`` is an array of stream names per row; this is the union of
    the streams without reading the input once per stream.
    """
    return df.withColumn(out, F.explode(memberships))


def co_map(df: DataFrame, is_first: Column, first: dict[str, Column],
           second: dict[str, Column]) -> DataFrame:
    """Map two differently shaped inputs into one output shape.

    Rows matching ``is_first`` are projected with ``first``, the others with
    ``second``; a column missing from one side is null there.
    """
    names = list(dict.fromkeys([*first, *second]))
    cols = []
    for name in names:
        a = first.get(name, F.lit(None))
        b = second.get(name, F.lit(None))
        cols.append(F.when(is_first, a).otherwise(b).alias(name))
    return df.select(*cols)
