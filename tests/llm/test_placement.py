import random
import zlib

import numpy as np
import pytest
from corpus_rows import frame, odd_rows
from pyspark.sql import functions as F

from kelvin.llm.sharding import shard_by_bytes
from kelvin.llm.vector_search import nearest_vectors


@pytest.mark.parametrize("copies", [0, 3000])
def test_shards_hold_nearly_equal_bytes(spark, copies):
    rows = [r for r in odd_rows() if r[0] not in (500, 501)] + [(1000 + i, "one text with very many copies") for i in range(copies)]
    result = shard_by_bytes(frame(spark, rows), 4).collect()
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in result) == sorted(
        (str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    loads = []
    for shard in range(4):
        own = [r for r in result if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        loads.append(sum(r["size"] for r in own))
    assert max(loads) < 1.05 * min(loads)


def test_nearest_vectors_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(12)]) for i in range(300)]
    rows += [(1000 + i, rows[50][1]) for i in range(40)]  # ties
    odd = [(2000, None), (2001, []), (2002, [1.0, None] * 6), (2003, [float("nan")] * 12), (2004, [float("inf")] * 12),
           (None, rows[0][1]), (2050, [1.0, 2.0]), rows[3]]
    table = spark.createDataFrame([(i, v, "x", "x") for i, v in rows + odd], "vec_id long, embedding array<double>, id string, score string")
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0, 5).collect()
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    expected = []
    for query in ids[ids % 50 == 0]:
        scores = vectors @ vectors[ids == query][0]
        best = sorted((-s, i) for i, s in zip(ids.tolist(), scores.tolist(), strict=True) if i != query)[:5]
        expected += [(int(query), rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_tables(spark):
    assert shard_by_bytes(frame(spark, [])).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_vectors(vectors, F.lit(True)).count() == 0
