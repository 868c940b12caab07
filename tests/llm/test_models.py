import math
import random
import zlib
from collections import Counter

import numpy as np
from corpus_rows import frame, odd_rows, sentence
from pyspark.sql import functions as F

from kelvin.llm import context_tree as tree
from kelvin.llm.language_model import score_texts
from kelvin.llm.mixing import draw_mixture, mixture
from kelvin.llm.quality import keep_good_documents, score_quality, train_quality_model


def held(i):
    return zlib.crc32(str(i).encode()) % 4 == 0


def test_scores_of_texts(spark):
    rows = odd_rows()
    result = score_texts(frame(spark, rows), F.crc32(F.col("doc_id").cast("string")) % 4 == 0).collect()
    tokens = {r: [*(r[1] or "").encode().lower().split(), None] for r in rows}
    counts = Counter(w for r in rows if r[0] is not None and not held(r[0]) for w in tokens[r])
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter()
    for r in rows:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens[r])
        expected[r[0], r[0] is None or held(r[0]), len(tokens[r]), sum(counts[w] > 0 for w in tokens[r]), total, round(base, 4)] += 1
    assert Counter((*r[:5], round(r.base_score, 4)) for r in result) == expected
    assert all(r.score < 0 for r in result)
    size = {i: len(t) for i, t in rows if i is not None and i < 40}
    new = [r for r in result if r.held_out and r.doc_id in size]
    assert -sum(r.score for r in new) / math.log10(2) < 4 * sum(size[r.doc_id] for r in new)  # bits, at 8 a byte before


def test_tree_gives_probabilities():
    text = b"abracadabra abracadabra"
    grams, counts = np.unique(tree.grams(text, 3), return_counts=True)
    levels, _ = tree.subtree(grams, counts, 0, 3)
    for context in (b"abr", b"dab", b"xyz"):
        start = int.from_bytes(context) << 8
        assert abs((10 ** tree.log10_probability(start + np.arange(256), levels)).sum() - 1) < 1e-9
    assert tree.log10_probability(np.array([int.from_bytes(b"abra")]), levels)[0] > math.log10(0.3)


def test_weighted_probability_by_definition():
    """Root probability of the first decision against the recursive definition on one byte of context."""
    text = b"aab"
    grams, counts = np.unique(tree.grams(text, 1), return_counts=True)
    _, weighted = tree.subtree(grams, counts, 0, 1)

    def estimate(bits):
        zeros = ones = 0
        p = 1.0
        for b in bits:
            p *= ((ones if b else zeros) + 0.5) / (zeros + ones + 1)
            ones, zeros = ones + b, zeros + 1 - b
        return p

    first = {}
    for before, after in zip(b"\0" + text, text + b"\xff", strict=True):
        first.setdefault(before, []).append(after >> 7)
    own = estimate([b for x in first.values() for b in x])
    assert math.isclose(math.exp(weighted[0]), (own + math.prod(map(estimate, first.values()))) / 2, rel_tol=1e-6)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    good = [(i, sentence(rng, rng.randint(20, 200))) for i in range(0, 400, 2)]
    bad = [(i, "!! ".join(sentence(rng, rng.randint(20, 200)).upper().split(" "))) for i in range(1, 400, 2)]
    docs = frame(spark, good + bad + [(900, None), (901, ""), (None, "x"), (902, "a" * 200_000)])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(None, 1), (5000, 0), (3, None)], "doc_id long, label int")
    model = train_quality_model(docs, labels)
    scores = {r.doc_id: r for r in score_quality(docs, model).collect()}
    assert len(scores) == 404
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores.values())
    assert np.mean([scores[i].predicted == 1 - i % 2 for i in range(300, 400)]) > 0.95
    kept = keep_good_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, r in scores.items() if r.predicted}
    undecided = train_quality_model(docs, labels.where("label = 1"))
    assert {r.score for r in score_quality(docs, undecided).collect()} == {0.5}


def test_dictionaries_see_the_end_of_texts(spark):
    rng = random.Random(7)
    ends = ["0123456789" * 2 + "zyxwvutsrq", "QWERTYUIOP" * 2 + "9876543210"]
    texts = [sentence(rng, 600)[:512 * (4 + i % 3)] + ends[i % 2] * 10 for i in range(60)]  # 5 to 7 blocks
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int")
    model = train_quality_model(frame(spark, list(enumerate(texts))), labels)
    assert all(end.encode() in d for end, d in zip(ends, model.dictionaries, strict=True))


def test_mixture_reaches_its_targets(spark):
    rng = random.Random(9)
    words = {d: [sentence(rng, 1) + d for _ in range(30)] for d in "pqr"}
    rows = [(i, " ".join(rng.choices(words["pppqqr"[i % 6]], k=rng.randint(5, 60)))) for i in range(900)]
    docs = frame(spark, rows + [(2000, None), (2001, ""), (None, "unknown words"), rows[0]])
    labels = spark.createDataFrame([(i, "pppqqr"[i % 6]) for i in range(200)] + [(1, None), (7000, "p"), (8, "z")], "doc_id long, domain string")
    targets = {"p": 0.3, "q": 0.4, "r": 0.3}
    drawn = mixture(docs, labels, targets).collect()
    assert {r.doc_id for r in drawn} == {*range(900), 2000, 2001, None}
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 and abs(sum(r.memberships.values()) - 1) < 1e-9 for r in drawn)
    expected = {d: sum(r.tokens * r.rate * r.memberships[d] for r in drawn) for d in targets}
    for d, share in targets.items():
        assert abs(expected[d] / sum(expected.values()) - share) < 0.01
    kept = draw_mixture(docs, labels, targets)
    assert kept.columns == docs.columns
    rows_of = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert Counter(r.doc_id for r in kept.collect()) == Counter({r.doc_id: r.copies * rows_of[r.doc_id] for r in drawn if r.copies})


def test_scarce_domains_repeat_and_absent_ones_are_left_out(spark):
    rng = random.Random(10)
    words = {d: [sentence(rng, 1) + d for _ in range(30)] for d in "pqr"}
    kinds = ["r" if i % 100 == 0 else "pq"[i % 2] for i in range(600)]
    docs = frame(spark, [(i, " ".join(rng.choices(words[d], k=rng.randint(30, 60)))) for i, d in enumerate(kinds)])
    labels = spark.createDataFrame([(i, kinds[i]) for i in range(150)], "doc_id long, domain string")
    for targets, there in (({"p": 0.4, "q": 0.4, "r": 0.2}, "pqr"), ({"p": 0.6, "q": 0.2, "z": 0.2}, "pq")):
        drawn = mixture(docs, labels, targets).collect()
        expected = {d: sum(r.tokens * r.rate * r.memberships[d] for r in drawn) for d in targets}
        tokens = sum(r.tokens for r in drawn)
        for d, share in targets.items():
            goal = share / sum(targets[t] for t in there) if d in there else 0
            assert abs(expected[d] / tokens - goal) < 0.001
        assert sum(r.tokens for r in drawn if r.copies) > 0.6 * tokens
        if "r" in there:
            assert all(r.copies > 3 for r in drawn if kinds[r.doc_id] == "r")


def test_empty_tables(spark):
    docs, labels = frame(spark, []), spark.createDataFrame([], "doc_id long, label int, domain string")
    assert score_texts(docs, F.lit(False)).count() == 0
    assert score_quality(docs, train_quality_model(docs, labels)).count() == 0
    assert mixture(docs, labels, {"p": 1.0}).count() == 0
