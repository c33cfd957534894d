"""The review preparation job, its sinks and the text classifier on the sf0.01 tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from labelwork.plans import reviews
from labelwork.session import new_run_folder
from tests.oracle import assert_same, duck


def test_prepare_review_dataset(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = reviews.prepare_review_dataset(spark, root)
    counts = out.groupBy("split", "sentiment").agg(F.count("*").alias("n_rows"))
    assert_same(counts, duck(root), reviews.BALANCED_SPLIT_COUNTS_SQL)
    assert out.select("review_id").distinct().count() == out.count()
    ids = spark.createDataFrame(duck(root).sql(reviews.REVIEW_IDS_SQL).df())
    clean = reviews.clean_review_rows(spark, root).select("source_file", "row_index", "review_text")
    joined = out.join(ids, "review_id").join(clean, ["source_file", "row_index"])
    assert joined.where(F.col("review_body") != F.col("review_text")).count() == 0
    assert joined.count() == out.count()
    rows = out.select("input_ids").collect()
    assert all(len(r[0]) == 128 and r[0][0] == 0 for r in rows)


def test_roundtrip_keeps_every_text(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    back = reviews.prepared_split_roundtrip(spark, root)
    prepared = reviews.prepare_reviews(spark.read.parquet(f"{root}/review_rows.parquet"))
    want = prepared.select("split", "review_id", "sentiment", "label_id", "review_body")
    assert back.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(back.select(*want.columns)).count() == 0


def test_latest_feature_records_after_a_rerun(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    raw = spark.read.parquet(f"{root}/review_rows.parquet")
    out = new_run_folder(spark, "latest-test")
    table = f"{out}/table"
    t1 = dt.datetime(2024, 1, 1, 12, 0, 0)
    reviews.run_review_preparation(spark, raw, f"{out}/a", seed=42, at=t1, feature_table_path=table)
    reviews.run_review_preparation(spark, raw, f"{out}/b", seed=7, at=t1 + dt.timedelta(hours=1),
                                   feature_table_path=table)
    latest = reviews.latest_feature_records(spark, table)
    second = spark.read.parquet(f"{out}/b/prepared")
    assert latest.count() == latest.select("review_id").distinct().count() > 0
    # an id kept by the rerun carries the rerun's time and split
    rerun = latest.join(second.select(F.col("review_id").cast("string").alias("review_id"), "split"), "review_id")
    assert rerun.count() == second.count()
    assert rerun.where((F.col("date") != "2024-01-01T13:00:00Z") | (F.col("split_type") != F.col("split"))).count() == 0
    train = reviews.latest_feature_records(spark, table, split="train")
    assert train.where(F.col("split_type") != "train").count() == 0 and train.count() > 0
