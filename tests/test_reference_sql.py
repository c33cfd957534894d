"""Every query with reference SQL equals it on the sf0.01 tables and on the odd tables."""

import importlib
import os

import pytest

from labelwork.reference_sql import REFERENCE_SQL
from tests.oracle import assert_same, duck

QUERY_FUNCTIONS = {
    "clean_reviews": "reviews.clean_review_rows",
    "rating_to_sentiment": "reviews.review_sentiments",
    "review_class_distribution": "reviews.review_class_distribution",
    "assign_review_ids": "reviews.review_ids",
    "balanced_review_split_counts": "reviews.balanced_split_counts",
    "per_file_review_split_counts": "reviews.per_file_split_counts",
    "profile_table": "reviews.profile_review_rows",
    "read_label_manifest": "images.label_manifest_pairs",
    "rewrite_manifest_paths": "images.manifest_object_keys",
    "index_image_classes": "images.image_class_index",
    "attach_image_objects": "images.attach_image_objects",
    "image_split_counts": "images.image_split_counts",
    "encode_image_payloads": "images.image_payloads",
    "prediction_accuracy": "evaluation.prediction_accuracy",
    "confusion_matrix": "evaluation.prediction_confusion_matrix",
    "top_confused_pairs": "evaluation.prediction_top_confusions",
    "prediction_cross_entropy": "evaluation.prediction_cross_entropy",
    "batch_metric_rollup": "evaluation.batch_metric_rollup",
    "binary_metrics": "evaluation.two_class_metrics",
    "weighted_metrics": "evaluation.prediction_weighted_metrics",
    "classification_report": "evaluation.prediction_classification_report",
    "pooled_error_metrics": "evaluation.prediction_pooled_metrics",
    "per_class_accuracy": "evaluation.prediction_per_class_accuracy",
    "softmax_top_class": "evaluation.softmax_top_class",
    "normalize_epoch_history": "history.normalize_epoch_history",
    "checkpoint_epochs": "history.checkpoint_epochs",
    "best_checkpoint": "history.best_checkpoint",
    "early_stop_accuracy": "history.early_stop_accuracy",
    "early_stop_loss": "history.early_stop_loss",
    "learning_curves": "history.learning_curves",
    "best_trials": "history.best_trials",
    "select_model": "history.select_model",
    "run_status_overview": "history.run_status_overview",
    "run_history_gaps": "history.run_history_gaps",
    "overfitting_report": "history.overfitting_report",
    "encode_with_given_model": "encoded.encode_with_given_model",
    "serving_load_stream": "streaming.load_stream.serving_load_stream",
}


def _function(path: str):
    module, name = path.rsplit(".", 1)
    return getattr(importlib.import_module(f"labelwork.{module if '.' in module else f'plans.{module}'}"), name)


def test_every_reference_has_a_query():
    assert set(QUERY_FUNCTIONS) == set(REFERENCE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = _function(QUERY_FUNCTIONS[name])(spark, root)
    assert_same(df, duck(root), REFERENCE_SQL[name])
