import hashlib
import random
from collections import Counter

import pytest
from corpus_rows import frame, odd_rows, sentence

from kelvin.llm.components import connected_components
from kelvin.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from kelvin.llm.near_dedup import drop_near_duplicates, near_duplicates
from kelvin.llm.substring_dedup import remove_repeats
from kelvin.llm.suffix_array import suffix_array


def lowered(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_equal_texts_form_groups(spark, keep):
    rows = odd_rows()
    groups = {}
    for i, text in rows:
        groups.setdefault(lowered(text), []).append(i)
    expected = Counter()
    for i, text in rows:
        ids = groups[lowered(text)]
        known = [x for x in ids if x is not None]
        best = (min if keep == "smallest" else max)(known) if known else None
        expected[i, best, len(ids), i == best, hashlib.sha256(lowered(text)).hexdigest()] += 1
    assert Counter(map(tuple, exact_duplicates(frame(spark, rows), keep=keep).collect())) == expected


def test_dropping_copies_keeps_columns(spark):
    docs = frame(spark, [(1, "Same"), (2, "same"), (3, "other"), (4, None), (5, "")])
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def shingles(text, words):
    found = lowered(text).split()
    if not found:
        return frozenset()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1)))


def linked_components(rows, words, similarity):
    sets = {(i, shingles(t, words)) for i, t in rows if i is not None}
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if i < j and a and len(a & b) >= similarity * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in parent}


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies_share_a_component(spark, words):
    rows = odd_rows()
    expected = linked_components(rows, words, 0.8)
    result = near_duplicates(frame(spark, rows), words=words).collect()
    assert len(result) == len(rows)
    sizes = {(i, len(shingles(t, words))) for i, t in rows}
    for row in result:
        assert (row.doc_id, row.n_shingles) in sizes
        assert row.component_id == expected.get(row.doc_id)
        assert row.kept == (row.doc_id == row.component_id)
    assert len(set(expected.values())) < len(expected)


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for _ in range(500):
        text = bytes(rng.choices(b"abcd"[:rng.randint(1, 4)], k=rng.randint(0, 30)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda s: text[s:])


def test_long_strings_that_start_earlier_are_removed(spark):
    rng = random.Random(8)
    rows = [r for r in odd_rows() if r[0] != 500]
    repeated = sentence(rng, 30)
    rows += [(600, f"{repeated} x {repeated} y {repeated}"), (601, repeated[:99]), (602, repeated[3:103]), (603, "ü" * 70)]
    seen, expected = set(), {}
    for i, text in sorted({r for r in rows if r[0] is not None}, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for s in range(len(raw) - 99):
            if raw[s:s + 100] in seen:
                gone[s:s + 100] = [True] * 100
            seen.add(raw[s:s + 100])
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        expected[i] = (len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    result = remove_repeats(frame(spark, rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        if row.doc_id is None:
            assert row.n_removed == 0
        else:
            assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.remaining)) == expected[row.doc_id]


def test_empty_tables(spark):
    docs = frame(spark, [])
    for operator in (exact_duplicates, near_duplicates, drop_near_duplicates, remove_repeats):
        assert operator(docs).count() == 0


@pytest.mark.parametrize("task_edges", [3, 500_000])
def test_components_of_chains_and_stars(spark, task_edges):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(59, 3), (5, 5), (900, 901), (901, 900)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint").repartition(8), task_edges).collect()
    expected = {i: 100 for i in range(100, 161)} | {i: 3 for i in (3, 7, *range(20, 60))} | {900: 900, 901: 900}
    assert sorted(map(tuple, found)) == sorted(expected.items())


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_groups_may_cross_batches_and_partitions(spark, batch_rows):
    rows = [(i, "Hot text" if i % 3 == 0 else f"text {i % 50}" if i % 3 == 1 else None) for i in range(600)]
    groups = {}
    for i, text in rows:
        groups.setdefault(lowered(text), []).append(i)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        got = exact_duplicates(frame(spark, rows).repartition(5)).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == [
        (i, min(groups[lowered(t)]), len(groups[lowered(t)])) for i, t in rows]
