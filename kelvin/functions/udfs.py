"""User functions registered for DataFrame and SQL use.

* the string hash is a SQL function (see :mod:`kelvin.functions.strings`);
* ``split_words`` is a table function yielding ``(pos, word, length)`` rows,
  for ``LATERAL`` joins in SQL;
* user aggregates are declared as accumulator fields that Spark can merge
  (sum, count, min, max), plus a finishing expression; Spark then runs them
  with partial aggregation before the shuffle, like its own aggregates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def register_split_words(spark: SparkSession, name: str = "split_words") -> str:
    """Register a table function of the ``_``-separated tokens of a string with their lengths.

    Trailing empty tokens are dropped; an empty string is one empty token.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, sep STRING DEFAULT '_')
        RETURNS TABLE(pos INT, word STRING, length INT)
        RETURN SELECT pos, word, length(word) FROM (
          SELECT split(s, concat('\\\\Q', sep, '\\\\E')) AS words) LATERAL VIEW posexplode(words) t AS pos, word
        WHERE s = '' OR exists(slice(words, pos + 1, size(words)), w -> w <> '')""")
    return name


@dataclass(frozen=True)
class MergeableAggregate:
    """A user aggregate whose accumulator fields merge with built-in aggregates.

    ``fields`` maps each accumulator field to ``(lift, merge)``: ``lift`` turns
    one input value into the field's contribution (the *add* step applied to
    the empty accumulator) and ``merge`` names how two accumulators combine
    (``sum``, ``min`` or ``max``). ``result`` finishes an accumulator.
    Spark evaluates it as partial aggregates per task, merged after the
    shuffle, so no group is ever held in memory whole.
    """

    fields: dict[str, tuple[Callable[[Column], Column], str]]
    result: Callable[[dict[str, Column]], Column]

    def __call__(self, value: Column | str) -> Column:
        v = F.col(value) if isinstance(value, str) else value
        merges = {"sum": F.sum, "min": F.min, "max": F.max}
        acc = {name: merges[merge](lift(v)) for name, (lift, merge) in self.fields.items()}
        return self.result(acc)


# Average as (sum, count) accumulator: add folds one value in, merge adds two
# accumulators, result is sum / count.
average = MergeableAggregate(
    fields={"sum": (lambda v: v, "sum"), "count": (lambda v: v.isNotNull().cast("bigint"), "sum")},
    result=lambda acc: F.try_divide(acc["sum"], acc["count"]),
)


def register_average(spark: SparkSession, name: str = "avgTemp") -> str:
    """Register the (sum, count) average for SQL as ``name(value)``.

    SQL can only call a Python aggregate as a grouped pandas function, which
    receives a whole group at once; DataFrame code should call
    :data:`average` instead, which Spark aggregates partially.
    """
    @F.pandas_udf("double")
    def avg_udaf(values: pd.Series) -> float:
        count = int(values.count())
        return float(values.sum()) / count if count else None

    spark.udf.register(name, avg_udaf)
    return name
