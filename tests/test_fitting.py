"""Whole training jobs: rules of their reports, held-out accuracy, and models of the caller."""

import os

import numpy as np
from pyspark.sql import functions as F

from labelwork.operators import selection
from labelwork.plans import fitting


def test_review_model_keeps_its_rules(spark, data_dir):
    got = fitting.train_review_model(spark, os.path.join(data_dir, "sf0.01")).withColumn("run_id", F.lit(0)).persist()
    rows = {(r.split, r.epoch): r for r in got.collect()}
    epochs = [e for s, e in rows if s == "validation"]
    assert epochs == [e for s, e in rows if s == "train"] == list(range(len(epochs))) and len(epochs) <= 20
    stop = selection.early_stop_on_accuracy(got).first().stop_epoch
    assert epochs[-1] == (19 if stop is None else stop)
    best = selection.best_checkpoint(got).first().best_epoch
    assert {k for k, r in rows.items() if r.restored} == {(s, best) for s in ("train", "validation", "test")}
    assert rows["test", best].accuracy > 0.6 and rows["train", epochs[-1]].loss < rows["train", 0].loss


def test_search_keeps_its_rules(spark, data_dir):
    rows = fitting.choose_and_tune_model(spark, os.path.join(data_dir, "sf0.01"), epochs=6).collect()
    stage = {s: sorted((r for r in rows if r.stage == s), key=lambda r: r.fit_no) for s in ("candidate", "trial", "final")}
    assert [len(v) for v in stage.values()] == [2, 5, 1] and all(sum(r.chosen for r in v) == 1 for v in stage.values())
    a, b = stage["candidate"]
    close = abs(a.validation_accuracy - b.validation_accuracy) <= 0.02
    better = b.test_accuracy > a.test_accuracy if close else b.validation_accuracy > a.validation_accuracy
    assert b.chosen == better and a.model != b.model
    chosen = next(r for r in stage["trial"] if r.chosen)
    assert chosen.validation_accuracy == max(r.validation_accuracy for r in stage["trial"])
    assert len({r.validation_accuracy for r in stage["trial"]}) > 1 and all(r.test_accuracy is None for r in stage["trial"])
    assert stage["final"][0].hyperparameters == chosen.hyperparameters and stage["final"][0].test_accuracy > 0.6


def test_mislabelled_reviews_are_judged_by_models_that_never_saw_them(spark, data_dir, tmp_path):
    # Made up for the test: clean reviews whose text tells the sentiment, re-posted ones, and a few with a wrong rating.
    words = {1: "awful itchy torn", 3: "okay average plain", 5: "lovely soft perfect"}
    rows = [("a.csv", i, 7, "Tops", f"{words[r]} item{i % 40} seen{i % 7}", r) for i in range(900) for r in [(1, 3, 5, 5)[i % 4]]]
    wrong = [("b.csv", i, 7, "Tops", f"{words[5]} other{i}", 1) for i in range(5)]
    spark.createDataFrame(rows + wrong + wrong, "source_file string, row_index long, product_id long, department string, "
                          "review_text string, rating int").write.parquet(f"{tmp_path}/review_rows.parquet")
    got = {(r.source_file, r.row_index): r for r in fitting.find_mislabelled_reviews(spark, str(tmp_path), epochs=12).collect()}
    assert len(got) == 905 and {k for k, r in got.items() if r.suspect} == {("b.csv", i) for i in range(5)}
    folds = {}
    for r in rows:
        folds.setdefault(r[4], set()).add(got[r[0], r[1]].fold)
    assert all(len(f) == 1 for f in folds.values()) and {f for fs in folds.values() for f in fs} == set(range(5))
    real = fitting.find_mislabelled_reviews(spark, os.path.join(data_dir, "sf0.01")).groupBy("sentiment").agg(
        F.avg((F.col("predicted") == F.col("sentiment")).cast("int")).alias("right")).collect()
    assert sum(r.right for r in real) / 3 > 0.7
