"""Phrases whose words stand together more often than their parts suggest.

Every word is counted once, with the two words that follow it in its piece of
text. Those windows are all that is counted on the texts: shorter phrases are the
windows' prefixes, and a rollup adds their counts up. Each task first counts the
windows of a few megabytes of text, and all windows that start with the same two
words then meet. Windows that turn out rare are folded into their prefixes there,
so the rollup has little left to add. Counts are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.llm.storage import written

# Pieces end at these characters; words end at spaces and tabs too.
ENDS = ".,;:!?\n\x0b\x0c\r"
END = b"\xff"  # a byte that no text holds
PLAIN = bytes.maketrans((ascii_uppercase + "\t" + ENDS).encode(), (ascii_lowercase + " ").encode() + END * len(ENDS))
WORDS = ["first", "second", "third"]
CHUNK_BYTES = 8 << 20
CHUNK_WORDS = 1 << 20


def fold_windows(words: np.ndarray, counts: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Add up equal windows, and fold those that occur less than ``least`` times into their prefixes.

    ``words`` has a row for each of a window's three words, as numbers below
    ``size``; 0 stands for no word.
    """
    pairs, pair = np.unique(words[0].astype(np.int64) * size + words[1], return_inverse=True)
    windows, place = np.unique(pair * size + words[2], return_inverse=True)
    times, of_pair = np.bincount(place, counts).astype(np.int64), windows // size
    pair_times = np.bincount(of_pair, times).astype(np.int64)
    whole = (times >= least) & (windows % size > 0)
    rest = pair_times - np.bincount(of_pair[whole], times[whole], len(pairs)).astype(np.int64)
    known = (pair_times >= least) & (pairs % size > 0)
    firsts, first = np.unique(pairs[~known] // size, return_inverse=True)
    left = known & (rest > 0)
    none = np.zeros(left.sum() + len(firsts), np.int64)
    return np.array([np.concatenate([pairs[of_pair[whole]] // size, pairs[left] // size, firsts]),
                     np.concatenate([pairs[of_pair[whole]] % size, pairs[left] % size, none[:len(firsts)]]),
                     np.concatenate([windows[whole] % size, none])]), np.concatenate(
                         [times[whole], rest[left], np.bincount(first, pair_times[~known], len(firsts)).astype(np.int64)])


def text_windows(texts: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Counted windows of some texts: the words, and each window's three as places among them."""
    words = END.join(texts).translate(PLAIN).replace(END, b" " + END + b" ").split()
    for start in range(0, len(words), CHUNK_WORDS):
        part = pa.array([END, *words[start:start + CHUNK_WORDS + 2], END, END], pa.binary()).dictionary_encode()
        code = part.indices.to_numpy().astype(np.int64)[1:]  # an end is 0
        first, second, third = (code[i:i + min(CHUNK_WORDS, len(words) - start)] for i in range(3))
        third = np.where(second > 0, third, 0)
        inside = first > 0
        found, counts = fold_windows(np.array([first, second, third])[:, inside], np.ones(inside.sum()), len(part.dictionary), 1)
        yield [b"", *part.dictionary[1:].to_pylist()], found, counts


def counted_windows(docs: DataFrame, least: int, text_col: str, lang_col: str) -> DataFrame:
    """How often each window occurs in each language, with windows below ``least`` cut to a prefix.

    A window's missing words are empty.
    """
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        for words, found, counts in text_windows(texts):
            marks = np.array(list(map(zlib.crc32, words)), np.int64)
            part = (marks[found[0]] * 31 + marks[found[1]]) % parts
            order = np.argsort(part, kind="stable")
            own, starts = np.unique(part[order], return_index=True)
            ends = pa.array(np.append(starts, len(order)), pa.int32())
            names = pa.array(words, pa.binary()).cast(pa.string())
            # One string per column and part takes half the space of a list of words.
            lists = [pc.binary_join(pa.ListArray.from_arrays(ends, names.take(pa.array(column[order]))), " ") for column in found]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(own)), pa.array(own, pa.int32()), *lists, pa.ListArray.from_arrays(ends, pa.array(counts[order]))],
                ["lang", "part", *WORDS, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.setdefault(lang, []).append(text.as_py().encode())
                size += len(held[lang][-1])
                if size > CHUNK_BYTES:
                    for own, texts in held.items():
                        yield from blocks(own, texts)
                    held, size = {}, 0
        for own, texts in held.items():
            yield from blocks(own, texts)

    def folded(lang: str, group: list[pa.RecordBatch]) -> pa.RecordBatch:
        words = [pc.split_pattern(row.column(c), " ").flatten() for c in WORDS for row in group]
        coded = pa.concat_arrays([pa.array([""]), *words]).dictionary_encode()
        counts = np.concatenate([row.column("n").flatten().to_numpy() for row in group])
        found, counts = fold_windows(coded.indices.to_numpy()[1:].reshape(3, -1), counts, len(coded.dictionary), least)
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(counts)), *(coded.dictionary.take(pa.array(column)) for column in found), pa.array(counts)],
            ["lang", *WORDS, "n"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, group = None, []
        for batch in batches:
            keys = list(zip(batch.column("part").to_pylist(), batch.column("lang").to_pylist(), strict=True))
            for row, key in enumerate(keys):
                if key != last and group:
                    yield folded(last[1], group)
                    group = []
                last = key
                group.append(batch.slice(row, 1))
        if group:
            yield folded(last[1], group)

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return (texts.mapInArrow(count, "lang string, part int, first string, second string, third string, n array<bigint>")
            .repartition("part").sortWithinPartitions("part", "lang")
            .mapInArrow(fold, "lang string, first string, second string, third string, n bigint"))


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """Phrases of one to three words that occur at least ``least`` times, and each language's words as size 0."""
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("cut"))
    # The rollup cuts no word, one, two, all three, or the language as well.
    size = F.when(F.col("cut") == 0, 3).when(F.col("cut") == 1, 2).when(F.col("cut") == 3, 1).when(F.col("cut") == 7, 0)
    last = F.coalesce("third", "second", "first", F.lit("all"))
    return (sums.withColumn("size", size).where(F.col("size").isNotNull() & (last != "") & ((F.col("n") >= least) | (F.col("size") == 0)))
            .select("lang", F.concat_ws(" ", *WORDS).alias("phrase"), "size", *WORDS, "n"))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, inside: int = 50, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how closely they hold together.

    A-Z are lower-cased; phrases don't reach across punctuation or line ends. A
    phrase that occurs ``a`` times is cut in two where its score is lowest; with
    parts that occur ``l`` and ``r`` times the score is a million times a²/(l·r),
    rounded down. Phrases below ``least`` occurrences are left out, and so are
    phrases inside a longer one that makes up ``inside`` percent of their
    occurrences. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (the language's words) and ``score``.

    A null text has no words, and a null language is named ``und``. Repeated rows
    count each time; other columns are ignored.
    """
    counted = written(phrase_counts(counted_windows(docs, least, text_col, lang_col), least), "phrases")
    phrases, totals = counted.where("size > 0"), counted.where("size = 0").select("lang", F.col("n").alias("total"))
    pair = lambda a, b: F.concat_ws(" ", a, b)
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    first, second, third = map(F.col, WORDS)
    cuts = F.when(F.col("size") == 2, F.array(cut(1, first, second))).otherwise(
        F.array(cut(1, first, pair(second, third)), cut(2, pair(first, second), third)))
    part = lambda side, count: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    scored = (phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.inline(cuts))
              .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .withColumn("over", exact("a") * exact("a") * F.lit(1000000)).withColumn("under", exact("l") * exact("r"))
              .withColumn("score", F.expr("over div under"))
              .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = (phrases.where("size = 3").select("lang", "n", F.explode(F.array(pair(first, second), pair(second, third))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    apart = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (apart.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the table ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
