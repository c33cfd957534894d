import math

import numpy as np

from labelwork.llm import topk_search


def test_matches_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CELL_CANDIDATES", 60)
    monkeypatch.setattr(topk_search, "CELL_QUERIES", 7)
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=40).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(i, vectors[3][1]) for i in range(300, 340)]  # ties
    odd = [(400, None), (401, [math.nan] * 40), (402, [None] * 40), (403, [math.inf] + [0.0] * 39), (None, [1.0] * 40),
           (7, vectors[7][1]), (404, [5.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = topk_search.top_k_inner_products(df, df.where("vec_id % 20 = 0"), k=9).collect()
    whole = {i: np.floor(64 * np.pad(np.array(v, np.float64), (0, 40 - len(v)))) for i, v in [*vectors, odd[-1]]}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:9]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (20, [2.0])], "vec_id long, embedding array<float>")
    assert topk_search.top_k_inner_products(df, df).count() == 2
    assert topk_search.top_k_inner_products(df.limit(0), df.limit(0)).count() == 0
