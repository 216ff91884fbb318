import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftline.llm import top_k as K

VECTORS = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("block", [K.BLOCK, 70])
def test_equals_all_inner_products(spark, monkeypatch, block):
    monkeypatch.setattr(K, "BLOCK", block)
    chance = np.random.default_rng(2)
    rows = [(i, [float(x) for x in chance.normal(0, 0.3, 16).astype(np.float32)], "x") for i in range(600)]
    rows += [(1000 + i, rows[100][1], "x") for i in range(30)]  # ties
    rows += [(700, [0.0] * 16, "x"), (801, None, "x"), (802, [1.0] * 15 + [None], "x"), (803, [math.nan] * 16, "x"), (900, [math.inf] * 16, "x")]
    found = K.top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 100 == 0, k=10).collect()
    whole = {i: [math.floor(x * 1024) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(100, [1.0], "x"), (1, [2.0], "x")], VECTORS)
    assert [tuple(r) for r in K.top_k(rows, F.col("vec_id") == 100).collect()] == [(100, 1, 1, 2 * 1024 * 1024)]
    assert K.top_k(rows.limit(0), F.col("vec_id") == 100).isEmpty()
