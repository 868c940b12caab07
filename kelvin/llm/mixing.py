"""Mixing a corpus to target weights of its domains, with soft membership.

A word-count classifier, learnt from labelled documents, says how likely each
document belongs to each domain. Every document gets a rate, how often it is
drawn on average, such that the mixture is as large as the corpus and its tokens
per domain match the targets: documents of scarce domains repeat. This is a least
squares problem with nonnegative rates, solved by projected gradient steps. A
step needs only one total per domain, so the documents stay where they are. All
of it is DataFrame expressions.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.llm.storage import materialized

# Labelled documents used per domain, and words of the classifier: both tables fit any broadcast.
LABELLED = 1000
VOCABULARY = 2000


def _words(text: str) -> Column:
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), " ")


def word_weights(docs: DataFrame, labels: DataFrame, domains: list[str]) -> tuple[DataFrame, list[int]]:
    """Log likelihood of frequent words per domain, one column each (``w0``, ``w1`` ...), and the domains found.

    ``docs`` has ``id`` and ``text``; ``labels`` has ``id`` and ``domain``. At most
    ``LABELLED`` documents per domain are used, chosen by a hash of the id. What
    few of them leave open is filled in from the words of all domains.
    """
    nth = F.row_number().over(Window.partitionBy("domain").orderBy(F.xxhash64("id"), "id"))
    drawn = materialized(labels.where(F.col("domain").isin(domains) & F.col("id").isNotNull())
                         .withColumn("nth", nth).where(F.col("nth") <= LABELLED).select("id", "domain"))
    words = docs.join(F.broadcast(drawn), "id").select("domain", F.explode(_words("text")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), *(
        F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)))
    counts = materialized(counts)
    totals = counts.agg(*(F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(domains)))).first()
    # Every domain has the same say in which words are frequent, so scarce ones are recognised too.
    share = sum((F.col(f"n{i}") / max(n, 1) for i, n in enumerate(totals)), F.lit(0.0))
    counts = counts.orderBy(share.desc(), "word").limit(VOCABULARY)
    unseen = 0.5 * VOCABULARY / max(sum(totals), 1)
    return counts.select("word", *(
        F.log((F.col(f"n{i}") + unseen * F.col("n")) / (totals[i] + 0.5 * VOCABULARY)).alias(f"w{i}")
        for i in range(len(domains)))), [i for i, n in enumerate(totals) if n]


def memberships(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """``id``, ``tokens`` and the probability of each domain (``p0``, ``p1`` ...) per document.

    Words of a text are no independent evidence, so their sum counts as much as
    its square root's worth of words: short and mixed texts keep soft memberships.
    Domains without labelled documents in ``docs`` are absent, with probability 0.
    """
    weights, found = word_weights(docs, labels, domains)
    each = found or range(len(domains))
    words = docs.select("id", F.explode(_words("text")).alias("word"))
    sums = words.join(F.broadcast(weights), "word", "left").groupBy("id").agg(
        F.count(F.lit(1)).alias("tokens"), *(F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"w{i}") for i in each))
    scores = {i: F.col(f"w{i}") / F.sqrt("tokens") for i in each}
    best = F.greatest(*scores.values()) if len(scores) > 1 else scores[each[0]]
    chances = sums.select("id", "tokens", *(F.exp(s - best).alias(f"e{i}") for i, s in scores.items()))
    total = sum((F.col(f"e{i}") for i in each), F.lit(0.0))
    return chances.select("id", "tokens", *(
        (F.col(f"e{i}") / total if i in scores else F.lit(0.0)).alias(f"p{i}") for i in range(len(domains))))


def fit_rates(members: DataFrame, weights: list[float], steps: int = 30, close: float = 1e-4) -> Column:
    """Rates, as an expression on ``members``, whose expected tokens per domain match ``weights``.

    They add up to the tokens of ``members``; domains that are absent there leave
    their weight to the others. Errors are measured by the inverse of the tokens
    that domains share, so one step suffices unless it would make rates negative.
    Steps end once every domain is within ``close`` of its target; a warning tells
    the shares where that can't be reached.
    """
    each = range(len(weights))
    p, tokens = [F.col(f"p{i}") for i in each], F.col("tokens")
    shared = members.agg(*(F.coalesce(F.sum(tokens * p[i] * p[j]), F.lit(0.0)) for i in each for j in each),
                         *(F.coalesce(F.sum(tokens * p[i]), F.lit(0.0)) for i in each)).first()
    inverse = np.linalg.pinv(np.reshape(shared[:len(weights) ** 2], (len(weights), -1)), rcond=1e-12, hermitian=True)
    drawn = np.array(shared[len(weights) ** 2:])
    total, wanted = drawn.sum(), np.where(drawn > 0, weights, 0.0)
    goals = total * wanted / (wanted.sum() or 1.0)
    rate = F.lit(1.0)
    for _ in range(steps):
        if np.abs(drawn - goals).max() <= close * total:
            return rate
        slope = sum((p[i] * F.lit(float(x)) for i, x in enumerate(inverse @ (drawn - goals))), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - slope)
        drawn = np.array(members.agg(*(F.coalesce(F.sum(tokens * p[i] * rate), F.lit(0.0)) for i in each)).first())
    if np.abs(drawn - goals).max() > close * total:
        warnings.warn(f"shares of {np.round(drawn / total, 4).tolist()} instead of {np.round(goals / total, 4).tolist()}", stacklevel=2)
    return rate


def mixture(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], id_col: str = "doc_id",
            text_col: str = "text", domain_col: str = "domain") -> DataFrame:
    """Decide how often each document is drawn so that domains get their share of tokens.

    The mixture has as many tokens as ``docs``, so documents of scarce domains are
    drawn more than once. Domains without labelled documents are left out.

    ``labels`` holds ids of documents with their domain; ``targets`` the wanted
    share per domain. Returns the id, ``tokens`` (pieces between spaces),
    ``memberships`` (domain to probability), ``rate`` (0 or more) and
    ``copies``: the rate rounded up or down by a hash of the id, so that it is
    right on average and the same in every run. A null text counts as one empty
    token. Rows that repeat an id are decided as one. Labels
    with a null or other domain are ignored, as are other columns.
    """
    domains = list(targets)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    members = materialized(memberships(rows, labels.select(F.col(id_col).alias("id"), F.col(domain_col).alias("domain")), domains))
    rate = fit_rates(members, [targets[d] for d in domains])
    chance = F.xxhash64(F.col("id"), F.lit(5)) / F.lit(2.0 ** 64) + 0.5
    named = F.create_map(*(x for i, d in enumerate(domains) for x in (F.lit(d), F.col(f"p{i}"))))
    return members.select("id", "tokens", named.alias("memberships"), rate.alias("rate")).select(
        F.col("id").alias(id_col), "tokens", "memberships", "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))


def draw_mixture(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], id_col: str = "doc_id",
                 text_col: str = "text", domain_col: str = "domain") -> DataFrame:
    """The documents of a mixture with all of their columns, each as often as it is drawn."""
    chosen = mixture(docs, labels, targets, id_col, text_col, domain_col).where("copies > 0").select(
        F.col(id_col).alias("_drawn"), F.sequence(F.lit(1), "copies").alias("_copies"))
    return docs.join(chosen, docs[id_col].eqNullSafe(chosen["_drawn"])).withColumn(
        "_copy", F.explode("_copies")).drop("_drawn", "_copies", "_copy")


# Shares of tokens per language: less English and more of the others than the web offers.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.18, "fr": 0.17, "es": 0.15}


def labelled_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and languages of the documents that people have labelled."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.col("lang").alias("domain"))
    return docs.join(labels, "doc_id", "left_semi")


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to draw each row of ``documents`` to reach ``LANGUAGE_SHARES``."""
    return mixture(spark.read.parquet(f"{folder}/documents.parquet"), labelled_languages(spark, folder), LANGUAGE_SHARES)
