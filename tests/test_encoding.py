"""Features from an encoder that the caller supplies."""

import tracemalloc

import numpy as np
import pandas as pd

from labelwork.operators.embedding import encode_tokens, mean_vectors


def load_running_means():
    """An encoder with three numbers per position, which looks at attended positions only."""
    def encode(ids, mask):
        seen = np.cumsum(ids * mask, axis=1) / np.maximum(np.cumsum(mask, axis=1), 1)
        return np.stack([seen, mask, ids], axis=2)
    return encode


def test_any_encoder_and_both_kinds_of_pooling(spark):
    rows = [(1, [7, 9], [1, 1]), (2, [], []), (3, [7, 9, 0, 0], [1, 1, 0, 0]), (4, [5], [0])] + [(i, [i, 3], [1, 1]) for i in range(10, 200)]
    df = spark.createDataFrame(rows, "id long, input_ids array<int>, attention_mask array<int>").repartition(3)
    got = {r.id: (r.first_token, r.flattened) for r in encode_tokens(df, load_running_means, "id").collect()}
    assert got[1] == ([7, 1, 7], [7, 1, 7, 8, 1, 9]) and got[2] == (None, []) and got[4] == ([0, 0, 5], [0, 0, 5])
    assert got[3] == ([7, 1, 7], [7, 1, 7, 8, 1, 9, 8, 0, 0, 8, 0, 0])
    assert len(got) == len(rows) and all(got[i][0] == [i, 1, i] for i in range(10, 200))


def test_mean_vectors_hold_no_wide_rows():
    rng = np.random.default_rng(3)
    table = rng.normal(size=(4096, 8)).astype(np.float32)
    ids = pd.Series([rng.integers(0, 50_000, n) for n in rng.integers(0, 40, 2000)])
    tracemalloc.start()
    got = mean_vectors(ids, table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2_000_000  # a count of each of the 4,096 tokens would take 65 MB
    bags = np.stack([np.bincount(own % 4096, minlength=4096) / max(len(own), 1) for own in ids])
    assert np.allclose(got, bags @ table)
