"""Reference SQL of the queries whose result plain SQL can state, keyed by query name.

Each statement runs in DuckDB over the input tables registered as views
under their table names; tests compare the Spark jobs with them.
"""

from __future__ import annotations

from labelwork.plans import encoded, evaluation, history, images, reviews
from labelwork.streaming import load_stream

REFERENCE_SQL = {
    "clean_reviews": reviews.CLEAN_REVIEWS_SQL,
    "rating_to_sentiment": reviews.REVIEW_SENTIMENTS_SQL,
    "review_class_distribution": reviews.REVIEW_CLASS_DISTRIBUTION_SQL,
    "assign_review_ids": reviews.REVIEW_IDS_SQL,
    "balanced_review_split_counts": reviews.BALANCED_SPLIT_COUNTS_SQL,
    "per_file_review_split_counts": reviews.PER_FILE_SPLIT_COUNTS_SQL,
    "profile_table": reviews.PROFILE_REVIEW_ROWS_SQL,
    "read_label_manifest": images.LABEL_MANIFEST_PAIRS_SQL,
    "rewrite_manifest_paths": images.MANIFEST_OBJECT_KEYS_SQL,
    "index_image_classes": images.IMAGE_CLASS_INDEX_SQL,
    "attach_image_objects": images.ATTACH_IMAGE_OBJECTS_SQL,
    "image_split_counts": images.IMAGE_SPLIT_COUNTS_SQL,
    "encode_image_payloads": images.IMAGE_PAYLOADS_SQL,
    "prediction_accuracy": evaluation.PREDICTION_ACCURACY_SQL,
    "confusion_matrix": evaluation.PREDICTION_CONFUSION_SQL,
    "top_confused_pairs": evaluation.TOP_CONFUSIONS_SQL,
    "prediction_cross_entropy": evaluation.PREDICTION_CROSS_ENTROPY_SQL,
    "batch_metric_rollup": evaluation.BATCH_METRIC_ROLLUP_SQL,
    "binary_metrics": evaluation.TWO_CLASS_METRICS_SQL,
    "weighted_metrics": evaluation.PREDICTION_WEIGHTED_METRICS_SQL,
    "classification_report": evaluation.PREDICTION_CLASSIFICATION_REPORT_SQL,
    "pooled_error_metrics": evaluation.PREDICTION_POOLED_METRICS_SQL,
    "per_class_accuracy": evaluation.PREDICTION_PER_CLASS_ACCURACY_SQL,
    "softmax_top_class": evaluation.SOFTMAX_TOP_CLASS_SQL,
    "normalize_epoch_history": history.NORMALIZE_EPOCH_HISTORY_SQL,
    "checkpoint_epochs": history.CHECKPOINT_EPOCHS_SQL,
    "best_checkpoint": history.BEST_CHECKPOINT_SQL,
    "early_stop_accuracy": history.EARLY_STOP_ACCURACY_SQL,
    "early_stop_loss": history.EARLY_STOP_LOSS_SQL,
    "learning_curves": history.LEARNING_CURVES_SQL,
    "best_trials": history.BEST_TRIALS_SQL,
    "select_model": history.SELECT_MODEL_SQL,
    "run_history_gaps": history.HISTORY_GAPS_SQL,
    "run_status_overview": history.RUN_STATUS_OVERVIEW_SQL,
    "overfitting_report": history.OVERFITTING_SQL,
    "encode_with_given_model": encoded.ENCODED_FEATURES_SQL,
    "serving_load_stream": load_stream.SERVING_LOAD_SQL,
}
