"""Small made-up corpora for the tests of text operators."""

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Columns that clash with names the operators could use inside.
EXTRA = ["id", "size", "key", "node", "part", "n", "label", "domain", "train"]
SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                     *(StructField(c, StringType()) for c in EXTRA)])


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ne", "su", "tra"], k=rng.randint(1, 4))) for _ in range(words))


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Texts with copies, near copies, shared passages, nulls, white space and one very long text."""
    rng = random.Random(4)
    rows: list[tuple[int | None, str | None]] = [(i, sentence(rng, rng.randint(1, 80))) for i in range(40)]
    shared = sentence(rng, 40)
    rows += [(100 + i, f"{sentence(rng, 12)} {shared} {sentence(rng, 12)}") for i in range(6)]
    base = sentence(rng, 120).split(" ")
    for i in range(12):
        copy = base[:]
        for _ in range(i):
            copy[rng.randrange(len(copy))] = sentence(rng, 1)
        rows.append((200 + i, " ".join(copy)))
    rows += [(300, rows[3][1].upper()), (301, rows[3][1]), (302, "É" + rows[3][1]), (303, "é" + rows[3][1])]
    rows += [(400, None), (401, ""), (402, "  \n\t "), (403, None), (404, "one"), (405, "ONE"), (406, "a b  c　\n")]
    rows += [(500, sentence(rng, 30_000)), (501, "ab " * 3000)]
    rows += [rows[5], rows[5], (None, rows[7][1]), (None, None)]
    return rows


def frame(spark, rows, partitions: int = 3):
    return spark.createDataFrame([(*r, *["x"] * len(EXTRA)) for r in rows], SCHEMA).repartition(partitions)
