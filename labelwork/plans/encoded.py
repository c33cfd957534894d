"""Jobs over the tokenized review file: parse, frame model inputs, plan batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.operators.embedding import Encoder, encode_tokens
from labelwork.operators.sampling import plan_batches
from labelwork.operators.tokens import (
    WORDPIECE_END_ID, WORDPIECE_PAD_ID, WORDPIECE_START_ID, frame_sequences, parse_token_dict, unframe_ids,
)
from labelwork.session import new_run_folder
from labelwork.tables import read_table


def parse_encoded_reviews(encoded: DataFrame) -> DataFrame:
    """Each row's token dict parsed into three lists, seq_len and ok; 'valid' renamed 'validation'."""
    p = parse_token_dict("tok_ids")
    split = F.when(F.col("split") == "valid", F.lit("validation")).otherwise(F.col("split"))
    return encoded.select(
        "row_id", p["input_ids"].alias("input_ids"), p["token_type_ids"].alias("token_type_ids"),
        p["attention_mask"].alias("attention_mask"), p["seq_len"].alias("seq_len"), "sentiment",
        split.alias("split"), p["ok"].alias("ok"))


def read_tokenized_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Parse every tokenized review; rows that fail are also written to a quarantine table."""
    out = new_run_folder(spark, "tokenized-reviews")
    parsed = parse_encoded_reviews(read_table(spark, root, "encoded_reviews"))
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    back = spark.read.parquet(f"{out}/parsed")
    (read_table(spark, root, "encoded_reviews").join(back.where("NOT ok").select("row_id"), "row_id", "left_semi")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return back


def frame_token_sequences(spark: SparkSession, root: str, max_len: int = 128) -> DataFrame:
    """Re-frame the parsed sequences to fixed-length inputs with start 101, end 102, pad 0."""
    parsed = parse_encoded_reviews(read_table(spark, root, "encoded_reviews")).where("ok")
    raw = parsed.select("row_id", unframe_ids("input_ids", "attention_mask").alias("raw_ids"))
    framed = frame_sequences(raw, "raw_ids", max_len=max_len, start_id=WORDPIECE_START_ID,
                             end_id=WORDPIECE_END_ID, pad_id=WORDPIECE_PAD_ID)
    return framed.select("row_id", "input_ids", "attention_mask", "token_type_ids", "length")


def plan_training_batches(spark: SparkSession, root: str, batch_size: int = 32, epochs: int = 3,
                          drop_last: bool = False, max_steps: int | None = None, seed: int = 42) -> DataFrame:
    """Shuffled mini-batches for several epochs over the parsed training rows."""
    parsed = parse_encoded_reviews(read_table(spark, root, "encoded_reviews"))
    train = parsed.where((F.col("split") == "train") & F.col("ok")).select("row_id").distinct()
    return plan_batches(train, "row_id", batch_size, epochs, True, drop_last, max_steps, seed).select(
        "epoch", "batch_id", "row_id")


def load_sum_encoder() -> Encoder:
    """A tiny encoder that shows what one returns: at each position the token id, and the sum of all attended ids."""
    def encode(input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        total = (input_ids * (attention_mask == 1)).sum(axis=1, keepdims=True)
        return np.stack([input_ids, np.broadcast_to(total, input_ids.shape)], axis=2)
    return encode


def encode_with_given_model(spark: SparkSession, root: str, load: Callable[[], Encoder] = load_sum_encoder) -> DataFrame:
    """Run the encoder that ``load`` returns once over all tokenized reviews; save both kinds of pooled features."""
    out = new_run_folder(spark, "encoded-features")
    parsed = parse_encoded_reviews(read_table(spark, root, "encoded_reviews")).where("ok")
    encode_tokens(parsed, load, "row_id").write.parquet(out)
    return spark.read.parquet(out)


ENCODED_FEATURES_SQL = r"""
WITH texts AS (SELECT row_id, replace(tok_ids, '''', '"') AS t FROM encoded_reviews),
parsed AS (
    SELECT row_id, CAST(json_extract(t, '$.input_ids') AS BIGINT[]) AS ids, CAST(json_extract(t, '$.attention_mask') AS BIGINT[]) AS mask,
           CAST(json_extract(t, '$.token_type_ids') AS BIGINT[]) AS types
    FROM texts WHERE json_valid(t)),
summed AS (
    SELECT row_id, ids, coalesce(list_sum([CASE WHEN mask[i] = 1 THEN ids[i] ELSE 0 END for i in range(1, len(ids) + 1)]), 0) AS total
    FROM parsed WHERE len(ids) = len(mask) AND len(ids) = len(types))
SELECT row_id, CASE WHEN len(ids) > 0 THEN [CAST(ids[1] AS DOUBLE), CAST(total AS DOUBLE)] END AS first_token,
       flatten([[CAST(i AS DOUBLE), CAST(total AS DOUBLE)] for i in ids]) AS flattened
FROM summed
"""
