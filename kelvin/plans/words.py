"""Word counts over lines of text files (``text_lines``).

Lines are split on a single space: leading and inner empty tokens are kept,
trailing ones dropped, a line of only spaces gives no token and an empty line
one empty token. Words are case-sensitive with punctuation and tabs kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.functions.strings import split_keep_leading
from kelvin.operators.rolling import running_count
from kelvin.plans.sql_fragments import split_tokens
from kelvin.sources.tables import text_lines

TOP_K = 20


def tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per token: the line's other columns plus ``pos`` and ``word``."""
    keep = [c for c in lines.columns if c != value]
    return lines.select(*keep, F.posexplode(split_keep_leading(value, " ")).alias("pos", "word"))


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, n`` over all lines; counting is partially aggregated before the shuffle."""
    words = lines.select(F.explode(split_keep_leading(value, " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """How often each word occurs over every line of the text files."""
    return word_counts(text_lines(spark, root, "value"))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({split_tokens('value', ' ')}) AS word FROM text_lines)
GROUP BY word
"""


def word_top_k(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order.

    The limit plans as a per-partition top-k merged once, so only ``k`` rows
    per partition travel.
    """
    counts = word_counts(text_lines(spark, root, "value"))
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col("word").asc())).cast("int"))
    return ranked.select("rank", "word", "n")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word ASC LIMIT 20
"""


def file_word_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every word per file: its count there times the log of how rare it is among files."""
    lines = text_lines(spark, root, "file", "value")
    counts = (lines.select("file", F.explode(split_keep_leading("value", " ")).alias("word"))
              .groupBy("file", "word").agg(F.count(F.lit(1)).alias("n")))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = lines.agg(F.count_distinct("file").alias("total")).scalar()
    return counts.join(files, "word").select(
        "file", "word", "n", "files", (F.col("n") * F.log(total / F.col("files"))).alias("weight"))


WORD_WEIGHTS_SQL = f"""
WITH c AS (
  SELECT file, word, count(*) AS n
  FROM (SELECT file, unnest({split_tokens('value', ' ')}) AS word FROM text_lines) GROUP BY ALL)
SELECT file, word, n, files, n * ln((SELECT count(DISTINCT file) FROM text_lines) / files) AS weight
FROM c JOIN (SELECT word, count(*) AS files FROM c GROUP BY word) USING (word)
"""


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Per token in arrival order (line, then position): the word's running count.

    A hot word is spread over ranges of line ids by the ordered scan; the
    stream form is :func:`kelvin.streaming.jobs.running_word_counts`.
    """
    toks = tokens(text_lines(spark, root, "line_id", "value"))
    return (running_count(toks, ["word"], ["line_id", "pos"], "line_id")
            .select("line_id", "pos", "word", "n"))


RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, f[i] AS word,
       row_number() OVER (PARTITION BY f[i] ORDER BY line_id, i) AS n
FROM (SELECT line_id, f, unnest(generate_series(1, len(f))) AS i
      FROM (SELECT line_id, {split_tokens('value', ' ')} AS f FROM text_lines))
"""


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Word counts over a folder of plain-text files read line by line."""
    from kelvin.sources.files import read_text
    return word_counts(read_text(spark, path))
