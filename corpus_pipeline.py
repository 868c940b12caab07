"""From raw documents to training sequences, one table after the other.

Each stage takes the documents that its predecessor kept and the folder with the
side tables. Results are written before the next stage reads them, so a failed
stage can start again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kelvin.llm.exact_dedup import drop_exact_duplicates
from kelvin.llm.mixing import LANGUAGE_SHARES, draw_mixture, labelled_languages
from kelvin.llm.near_dedup import drop_near_duplicates
from kelvin.llm.packing import pack_documents
from kelvin.llm.quality import keep_good_documents, quality_model
from kelvin.llm.storage import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read like those labelled as bad."""
    return keep_good_documents(docs, quality_model(spark, sf_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest of documents with equal texts."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that each language gets its share of tokens."""
    return draw_mixture(docs, labelled_languages(spark, sf_dir), LANGUAGE_SHARES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("mixing", balance_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
