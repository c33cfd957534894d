"""Review preparation: raw review rows to a balanced, split, tokenized dataset.

The flow is clean -> label -> id -> balance and split -> tokenize -> shape
records -> write split folders and a feature table. Cleaning and labelling
are native expressions; balancing and splitting use exact quotas and a
bucketed hash rank; only the kept rows reach the tokenizer.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwork.functions.labels import SENTIMENT_CLASSES, encode_labels, rating_to_sentiment
from labelwork.operators.cleaning import REVIEW_KEY, clean_reviews, drop_copies
from labelwork.operators.profiling import class_distribution, profile_table
from labelwork.operators.ranking import dense_ids
from labelwork.operators.sampling import balanced_split
from labelwork.operators.tokens import (
    BPE_END_ID, BPE_PAD_ID, BPE_START_ID, frame_sequences, ids_as_text, parse_token_ids, tokenize_corpus,
)
from labelwork.session import new_run_folder
from labelwork.sources.feature_table import create_feature_table, ingest_features, read_features
from labelwork.sources.sinks import write_splits
from labelwork.sources.text_files import read_delimited
from labelwork.tables import read_table

log = logging.getLogger(__name__)

SPLIT_NAMES = ("train", "validation", "test")
N_SENTIMENTS = len(SENTIMENT_CLASSES)

FEATURE_SCHEMA = T.StructType([
    T.StructField(c, T.StringType()) for c in
    ("review_id", "date", "sentiment", "label_id", "input_ids", "review_body", "split_type")
])

PREPARED_TSV_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("sentiment", T.IntegerType()),
    T.StructField("label_id", T.IntegerType()), T.StructField("input_ids", T.StringType()),
    T.StructField("review_body", T.StringType()), T.StructField("date", T.StringType()),
])


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_rows")


def with_sentiment(df: DataFrame, rating_col: str = "rating") -> DataFrame:
    """Add sentiment (-1, 0, 1 or null) and label_id (0, 1, 2 or null)."""
    return (df.withColumn("sentiment", rating_to_sentiment(rating_col))
            .withColumn("label_id", encode_labels("sentiment", SENTIMENT_CLASSES)))


def labelled_reviews(raw: DataFrame) -> DataFrame:
    """Clean reviews with a sentiment; out-of-range ratings are dropped."""
    return with_sentiment(clean_reviews(raw)).where(F.col("sentiment").isNotNull())


def utc_now_seconds() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


# ---- queries over the raw rows -------------------------------------------------------------


def clean_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete reviews, one per (source_file, row_index), all six columns unchanged."""
    return clean_reviews(_raw(spark, root))


def review_sentiments(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment and label index per review; rejected marks ratings with no sentiment."""
    one = drop_copies(_raw(spark, root).select(*REVIEW_KEY, "rating"), REVIEW_KEY)
    return (with_sentiment(one)
            .withColumn("rejected", F.col("sentiment").isNull())
            .select("source_file", "row_index", "rating", "sentiment", "label_id", "rejected"))


def review_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and their share per sentiment after cleaning, before balancing."""
    return class_distribution(labelled_reviews(_raw(spark, root)), "sentiment").select(
        "sentiment", "n_rows", "share")


def review_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense zero-based ids by (source_file, row_index) over the clean reviews."""
    keys = clean_reviews(_raw(spark, root)).select(*REVIEW_KEY)
    return dense_ids(keys, REVIEW_KEY, "review_id").select("review_id", *REVIEW_KEY)


def profile_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row count, type and non-null count per column of the raw review rows."""
    return profile_table(_raw(spark, root))


def balanced_split_counts(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Reviews per split and sentiment in the balanced 90/5/5 dataset."""
    labelled = labelled_reviews(_raw(spark, root)).select(*REVIEW_KEY, "sentiment")
    split = balanced_split(labelled, "sentiment", list(REVIEW_KEY), seed=seed, n_classes_bound=N_SENTIMENTS)
    return split.groupBy("split", "sentiment").agg(F.count(F.lit(1)).alias("n_rows"))


def per_file_split_counts(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The balanced 90/5/5 split done within each source file."""
    labelled = labelled_reviews(_raw(spark, root)).select(*REVIEW_KEY, "sentiment")
    split = balanced_split(labelled, "sentiment", list(REVIEW_KEY), seed=seed, by=["source_file"])
    return (split.groupBy("source_file", "split", "sentiment").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("source_file", "split", "sentiment", "n_rows"))


def tokenize_reviews(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Subword ids of every clean review's whole text."""
    clean = clean_reviews(_raw(spark, root)).select(*REVIEW_KEY, "review_text")
    return (tokenize_corpus(clean, "review_text", "token_ids", tokenizer_path)
            .withColumn("n_tokens", F.size("token_ids").cast("int"))
            .select(*REVIEW_KEY, "token_ids", "n_tokens"))


# ---- the preparation job ---------------------------------------------------------------------


def split_reviews(raw: DataFrame, seed: int = 42, train=0.9, test=0.05, work_dir: str | None = None) -> DataFrame:
    """Plan: review_id, sentiment, label_id, split, review_body of the kept reviews.

    review_id ranks every clean review (before the rating filter and before
    sampling), so ids do not depend on the seed. With ``work_dir`` the
    labelled rows are written there once and read back, so the raw rows are
    cleaned and numbered once instead of once per count table; without it
    the plan stays lazy and recomputes them.
    """
    clean = clean_reviews(raw)
    ided = dense_ids(clean, REVIEW_KEY, "review_id")
    labelled = (with_sentiment(ided).where(F.col("sentiment").isNotNull())
                .select("review_id", "sentiment", "label_id", F.col("review_text").alias("review_body")))
    if work_dir is not None:
        labelled.write.mode("overwrite").parquet(f"{work_dir}/labelled")
        labelled = raw.sparkSession.read.parquet(f"{work_dir}/labelled")
    return balanced_split(labelled, "sentiment", ["review_id"], seed=seed, train=train, test=test,
                          n_classes_bound=N_SENTIMENTS)


def prepare_reviews(raw: DataFrame, seed: int = 42, max_len: int = 128, train=0.9, test=0.05,
                    tokenizer_path: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Plan: review_id, sentiment, label_id, split, review_body, input_ids.

    Only balanced rows reach the tokenizer. ``work_dir`` as in :func:`split_reviews`.
    """
    split = split_reviews(raw, seed, train, test, work_dir)
    tokens = tokenize_corpus(split, "review_body", "_raw_ids", tokenizer_path)
    framed = frame_sequences(tokens, "_raw_ids", max_len=max_len, start_id=BPE_START_ID,
                             end_id=BPE_END_ID, pad_id=BPE_PAD_ID)
    return framed.select("review_id", "sentiment", "label_id", "split", "review_body", "input_ids")


def feature_records(prepared: DataFrame, at: dt.datetime) -> DataFrame:
    """Feature-table records: every column as text, one event time, tagged by split."""
    stamp = at.strftime("%Y-%m-%dT%H:%M:%SZ")
    return prepared.select(
        F.col("review_id").cast("string").alias("review_id"),
        F.lit(stamp).alias("date"),
        F.col("sentiment").cast("string").alias("sentiment"),
        F.col("label_id").cast("string").alias("label_id"),
        ids_as_text("input_ids").alias("input_ids"),
        F.col("review_body"),
        F.col("split").alias("split_type"),
    )


def run_review_preparation(spark: SparkSession, raw: DataFrame, out_dir: str, seed: int = 42,
                           at: dt.datetime | None = None, max_len: int = 128,
                           feature_table_path: str | None = None) -> dict[str, str]:
    """Run the whole preparation job and write its sinks under ``out_dir``.

    1. the prepared rows, once, as Parquet (every sink reads this copy, so
       tokenizing and ranking run once and lineage is cut);
    2. one header TSV folder per split;
    3. an append to the feature table keyed by review_id with event time date;
    4. the per split and sentiment counts, logged.
    """
    at = at or utc_now_seconds()
    paths = {"prepared": f"{out_dir}/prepared", "splits": f"{out_dir}/splits",
             "features": feature_table_path or f"{out_dir}/feature_table"}
    prepare_reviews(raw, seed=seed, max_len=max_len, work_dir=out_dir).write.mode("overwrite").parquet(
        paths["prepared"])
    prepared = spark.read.parquet(paths["prepared"])
    stamp = at.strftime("%Y-%m-%dT%H:%M:%SZ")
    tsv = prepared.select("review_id", "sentiment", "label_id", ids_as_text("input_ids").alias("input_ids"),
                          "review_body", F.lit(stamp).alias("date"), "split")
    write_splits(tsv, paths["splits"], fmt="tsv")
    table = create_feature_table(spark, paths["features"], FEATURE_SCHEMA, "review_id", "date",
                                 partition_by=["split_type"])
    ingest_features(table, feature_records(prepared, at))
    for row in prepared.groupBy("split", "sentiment").count().orderBy("split", "sentiment").collect():
        log.info("prepared reviews: split=%s sentiment=%s rows=%s", row["split"], row["sentiment"], row["count"])
    return paths


def prepare_review_dataset(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Run the preparation job on ``review_rows`` and return the prepared rows."""
    out = new_run_folder(spark, "prepare-reviews")
    paths = run_review_preparation(spark, _raw(spark, root), out, seed=seed)
    return spark.read.parquet(paths["prepared"])


def review_feature_records(spark: SparkSession, root: str, seed: int = 42,
                           at: dt.datetime | None = None) -> DataFrame:
    """Run the preparation job and read back the feature-table records it appended."""
    out = new_run_folder(spark, "review-features")
    paths = run_review_preparation(spark, _raw(spark, root), out, seed=seed, at=at)
    table = create_feature_table(spark, paths["features"], partition_by=["split_type"])
    return read_features(spark, table, latest=False)


def latest_feature_records(spark: SparkSession, table_path: str, split: str | None = None) -> DataFrame:
    """The newest record per review id of a review feature table, optionally only ids whose newest is in ``split``.

    Preparation reruns append the same ids with a later event time; this is
    the read a training job makes of such a table.
    """
    table = create_feature_table(spark, table_path, partition_by=["split_type"])
    return read_features(spark, table, split=split, split_col="split_type")


def prepared_split_roundtrip(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Write the prepared splits as TSV folders and read every shard back."""
    out = new_run_folder(spark, "split-roundtrip")
    paths = run_review_preparation(spark, _raw(spark, root), out, seed=seed)
    back = read_delimited(spark, paths["splits"], PREPARED_TSV_SCHEMA.add("split", T.StringType()), sep="\t")
    return back.select("split", "review_id", "sentiment", "label_id", "input_ids", "review_body", "date")


def parse_prepared_ids(df: DataFrame, col: str = "input_ids") -> DataFrame:
    """Turn the '[a, b, c]' text of a read-back split into array<int>."""
    return df.withColumn(col, parse_token_ids(col))


# ---- reference SQL (DuckDB, tables as views) -----------------------------------------------------

_CLEAN = """
    SELECT DISTINCT source_file, row_index, product_id, department, review_text, rating
    FROM review_rows
    WHERE source_file IS NOT NULL AND row_index IS NOT NULL AND product_id IS NOT NULL
      AND department IS NOT NULL AND review_text IS NOT NULL AND rating IS NOT NULL
      AND review_text NOT IN ('', 'NA')
"""

CLEAN_REVIEWS_SQL = _CLEAN

REVIEW_SENTIMENTS_SQL = """
WITH one AS (SELECT DISTINCT source_file, row_index, rating FROM review_rows)
SELECT source_file, row_index, rating,
       CASE WHEN rating IN (1, 2) THEN -1 WHEN rating = 3 THEN 0 WHEN rating IN (4, 5) THEN 1 END AS sentiment,
       CASE WHEN rating IN (1, 2) THEN 0 WHEN rating = 3 THEN 1 WHEN rating IN (4, 5) THEN 2 END AS label_id,
       coalesce(rating NOT IN (1, 2, 3, 4, 5), true) AS rejected
FROM one
"""

_LABELLED = f"""
    SELECT *, CASE WHEN rating IN (1, 2) THEN -1 WHEN rating = 3 THEN 0 ELSE 1 END AS sentiment
    FROM ({_CLEAN}) c WHERE rating IN (1, 2, 3, 4, 5)
"""

REVIEW_CLASS_DISTRIBUTION_SQL = f"""
SELECT sentiment, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM ({_LABELLED}) l GROUP BY sentiment
"""

REVIEW_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY source_file, row_index) - 1 AS review_id, source_file, row_index
FROM ({_CLEAN}) c
"""


def _balanced_split_sql(group: str) -> str:
    """Per group of ``group`` (a column list or a constant), balanced 90/5/5 quotas per sentiment."""
    return f"""
WITH lab AS ({_LABELLED}),
counts AS (SELECT {group} AS g, sentiment, count(*) AS n FROM lab GROUP BY ALL),
bal AS (SELECT g, sentiment, min(n) OVER (PARTITION BY g) AS n FROM counts),
tot AS (SELECT *, sum(n) OVER (PARTITION BY g) AS big_n FROM bal),
h AS (SELECT *, (big_n + 9) // 10 AS hold_total FROM tot),
h2 AS (SELECT *, (hold_total * n) // big_n AS base, (hold_total * n) % big_n AS rem FROM h),
h3 AS (SELECT *, base + CASE WHEN row_number() OVER (PARTITION BY g ORDER BY rem DESC, sentiment)
                              <= hold_total - sum(base) OVER (PARTITION BY g) THEN 1 ELSE 0 END AS hold FROM h2),
t AS (SELECT *, (hold_total + 1) // 2 AS test_total FROM h3),
t2 AS (SELECT *, CASE WHEN hold_total = 0 THEN 0 ELSE (test_total * hold) // hold_total END AS tbase,
              CASE WHEN hold_total = 0 THEN 0 ELSE (test_total * hold) % hold_total END AS trem FROM t),
t3 AS (SELECT *, tbase + CASE WHEN row_number() OVER (PARTITION BY g ORDER BY trem DESC, sentiment)
                               <= test_total - sum(tbase) OVER (PARTITION BY g) THEN 1 ELSE 0 END AS test FROM t2),
q AS (SELECT g, sentiment, n - hold AS train, hold - test AS validation, test FROM t3)
SELECT * FROM (
    SELECT g, 'train' AS split, sentiment, train AS n_rows FROM q
    UNION ALL SELECT g, 'validation', sentiment, validation FROM q
    UNION ALL SELECT g, 'test', sentiment, test FROM q) WHERE n_rows > 0
"""


BALANCED_SPLIT_COUNTS_SQL = f"SELECT split, sentiment, n_rows FROM ({_balanced_split_sql('0')}) s"

PER_FILE_SPLIT_COUNTS_SQL = (f"SELECT g AS source_file, split, sentiment, n_rows "
                             f"FROM ({_balanced_split_sql('source_file')}) s")

PROFILE_REVIEW_ROWS_SQL = """
SELECT * FROM (VALUES
    (0, 'source_file', 'string', (SELECT count(*) FROM review_rows), (SELECT count(source_file) FROM review_rows)),
    (1, 'row_index', 'bigint', (SELECT count(*) FROM review_rows), (SELECT count(row_index) FROM review_rows)),
    (2, 'product_id', 'bigint', (SELECT count(*) FROM review_rows), (SELECT count(product_id) FROM review_rows)),
    (3, 'department', 'string', (SELECT count(*) FROM review_rows), (SELECT count(department) FROM review_rows)),
    (4, 'review_text', 'string', (SELECT count(*) FROM review_rows), (SELECT count(review_text) FROM review_rows)),
    (5, 'rating', 'int', (SELECT count(*) FROM review_rows), (SELECT count(rating) FROM review_rows))
) AS t(position, "column", type, n_rows, n_non_null)
"""


def review_split_leakage(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Review texts that occur in more than one split of the balanced dataset.

    Re-posted reviews with the same text under different ids can put the same
    example in training and test. One row per such text (trimmed) with its
    splits and number of reviews.
    """
    split = split_reviews(_raw(spark, root), seed, work_dir=new_run_folder(spark, "review-leakage"))
    per_text = split.groupBy(F.trim("review_body").alias("text")).agg(
        F.sort_array(F.collect_set("split")).alias("splits"), F.count(F.lit(1)).alias("n_reviews"))
    return per_text.where(F.size("splits") > 1)
