"""Frozen encoders over token ids, with their states pooled by first token and flattened."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwork.operators.scoring import load_once

# Rows that the encoder gets at once; states of long inputs are large.
ROWS_AT_ONCE = 64
# From ids and mask (rows x positions) to states (rows x positions x width).
Encoder = Callable[[np.ndarray, np.ndarray], np.ndarray]


def mean_vectors(ids: pd.Series, table: np.ndarray) -> list[np.ndarray]:
    """For each list of token ids the mean of their rows in ``table``, ids modulo its length; zeros for an empty list.

    Only one list's rows are held at once, so memory depends neither on the number of lists nor on the table's length.
    """
    none = np.zeros(table.shape[1])
    return [table[np.asarray(own) % len(table)].mean(axis=0, dtype=np.float64) if own is not None and len(own) else none
            for own in ids]


def encode_tokens(tokens: DataFrame, load: Callable[[], Encoder], key: str) -> DataFrame:
    """``(key, first_token, flattened)`` for every row of ``tokens``, which has ``input_ids`` and ``attention_mask``.

    ``first_token`` is the state at the first position and ``flattened`` holds those of all positions in
    order, padding included. A row without positions has a null and an empty list. The encoder only gets rows of
    the same length together, so it needs no padding of its own; each worker loads it once.
    """
    get = load_once(load)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = get()
        for batch in batches:
            for length, same in batch.groupby(batch["input_ids"].map(len)):
                for start in range(0, len(same), ROWS_AT_ONCE):
                    rows = same.iloc[start:start + ROWS_AT_ONCE]
                    if length == 0:
                        first, flat = [None] * len(rows), [np.zeros(0)] * len(rows)
                    else:
                        states = np.asarray(model(np.stack(rows["input_ids"]), np.stack(rows["attention_mask"])), np.float64)
                        first, flat = list(states[:, 0]), list(states.reshape(len(rows), -1))
                    yield pd.DataFrame({key: rows[key].to_numpy(), "first_token": first, "flattened": flat})

    kind = tokens.schema[key].dataType.simpleString()
    return tokens.select(F.col(key), "input_ids", "attention_mask").mapInPandas(
        encode, f"`{key}` {kind}, first_token array<double>, flattened array<double>")
