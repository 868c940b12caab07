"""Quality rules, with lines judged by how many documents of a host hold them.

Menus, notices and other boilerplate repeat across the documents of one host.
Lines are hashed without case and white space, and the documents that hold each
one are counted per host. Lines above the limit are taken out of the texts, and
documents of which too little is left are rejected. All of it is DataFrame
expressions. Texts are read twice, to find the common lines and to take them out;
only hashes of lines are shuffled while the common lines fit a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.columns import let, without_spaces, words_of
from kelvin.llm.storage import written

SYMBOLS = "#*$%&|<>"


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: without_spaces(line) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that the text holds more than once."""
    def covered(runs: Column) -> Column:
        def alike(ordered: Column) -> Column:
            same = lambda run, other: F.coalesce(F.get(ordered, other)["run"] == run["run"], F.lit(False))
            starts = F.sort_array(F.filter(
                F.transform(ordered, lambda run, i: F.when(same(run, i - 1) | same(run, i + 1), run["at"])), F.isnotnull))
            return F.aggregate(
                starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                lambda sofar, at: F.struct((sofar["n"] + at + 3 - F.greatest(at, sofar["end"])).alias("n"), (at + 3).alias("end")),
                lambda sofar: sofar["n"])

        numbered = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(let(F.sort_array(numbered), alike))

    return let(words, lambda found: let(
        F.transform(F.slice(found, F.lit(1), F.greatest(F.size(found) - 2, F.lit(0))),
                    lambda word, i: F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2))), covered))


def line_hash(line: Column) -> Column:
    """A hash without case and white space; null for a line without a word."""
    return let(without_spaces(line), lambda bare: F.when(bare != "", F.xxhash64(F.lower(bare))))


def common_lines(texts: DataFrame, share: float, least: int) -> DataFrame:
    """Per ``host``, hashes of the lines held by more than ``least`` of its different texts and more than ``share`` of them.

    A host has at most 1 / ``share`` times as many of them as one of its texts has lines on average.
    """
    marked = texts.select("host", F.xxhash64("text").alias("text_mark"), "text")
    hosts = marked.select("host", "text_mark").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    held = (marked.select("host", "text_mark", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_hash))).alias("line"))
            .where("line is not null").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("holders"))
            .where(F.col("holders") > least))
    return (held.join(hosts, "host").where(F.col("holders") > share * F.col("texts"))
            .groupBy("host").agg(F.collect_list("line").alias("common")))


def without_lines(text: Column, common: Column) -> Column:
    """The text without its lines whose hash is among ``common``; all of it where that is null."""
    return F.when(common.isNull(), text).otherwise(F.array_join(F.filter(
        F.split(text, "\n"), lambda line: ~F.coalesce(F.array_contains(common, line_hash(line)), F.lit(False))), "\n"))


def apply_quality_rules(docs: DataFrame, share: float = 0.01, least: int = 20, left: float = 0.5, id_col: str = "doc_id",
                        text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Take common lines out of every text, and judge it by its own figures and by what is left.

    Returns per row: the id, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in runs of three that occur more than once),
    ``common_chars`` (code points in lines that are common on the host),
    ``base_failed`` (under 50 words, or over half of them repeated), ``kept`` and
    ``left_text`` (the text without common lines). The figures are of the whole text.
    A document is kept if it passes the base rules and more than ``left`` of its
    characters lie outside common lines. A line is common when more than ``least``
    different texts of the host hold it, and more than ``share`` of all its texts.

    Exact copies of a text count as one holder. A null text has no words and stays
    empty; rows with a null host form a host of their own; null and repeated ids are
    judged like others; further columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Written first, so that Spark knows their size when it joins them to the texts.
    common = written(common_lines(texts, share, least), "common-lines")
    text, words, repeated = F.col("text"), F.col("of_words.n_words"), F.col("of_words.n_repeat_words")
    judged = texts.join(common, "host", "left").select(
        "id", let(words_of(text), lambda found: F.struct(
            F.size(found).cast("bigint").alias("n_words"), repeated_words(found).cast("bigint").alias("n_repeat_words"))).alias("of_words"),
        F.length(without_spaces(text)).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
        let(without_lines(text, F.col("common")), lambda rest: F.struct(
            rest.alias("text"), F.length(without_spaces(rest)).cast("bigint").alias("chars"))).alias("rest"))
    failed = (words < 50) | (100 * repeated > 50 * words)
    return judged.select(
        F.col("id").alias(id_col), words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
        (F.col("word_chars") - F.col("rest.chars")).alias("common_chars"), failed.alias("base_failed"),
        (~failed & (F.col("rest.chars") > left * F.col("word_chars"))).alias("kept"), F.col("rest.text").alias("left_text"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over the table ``documents``, with its sources as hosts; what is left of a text is given by its hash."""
    judged = apply_quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.withColumn("left_sha256", F.sha2("left_text", 256)).drop("left_text")
