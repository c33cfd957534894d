"""Evaluation jobs over the prediction table, per run and split (and epoch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.functions.scores import softmax, top_class
from labelwork.operators import metrics as M
from labelwork.operators.requests import CONFIDENCE_THRESHOLD
from labelwork.session import new_run_folder
from labelwork.sources.sinks import write_evaluation_report, write_predictions
from labelwork.tables import read_table

GROUP = ("run_id", "split")


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "predictions")


def _n_classes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "training_runs").select("run_id", "n_classes")


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Rows, correct rows and accuracy per run and split."""
    return M.accuracy(_predictions(spark, root).select(*GROUP, M.LABEL, M.PRED), GROUP)


def prediction_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy per run and split from stored logits."""
    return M.cross_entropy_loss(_predictions(spark, root), GROUP)


def batch_metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch means rolled up to exact per-split loss and accuracy."""
    batches = M.batch_metrics(_predictions(spark, root), GROUP)
    return M.rollup_batch_metrics(batches, GROUP)


def prediction_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells per run and split."""
    return M.confusion_matrix(_predictions(spark, root).select(*GROUP, M.LABEL, M.PRED), GROUP)


def prediction_top_confusions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most frequent wrong (true, predicted) pairs per run and split, and their share of the true class."""
    cells = M.confusion_matrix(_predictions(spark, root).select(*GROUP, M.LABEL, M.PRED), GROUP)
    return M.top_confused_pairs(cells, GROUP, k)


def two_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the two-class runs, class 1 positive."""
    two = _n_classes(spark, root).where(F.col("n_classes") == 2).select("run_id")
    preds = _predictions(spark, root).select(*GROUP, M.LABEL, M.PRED).join(two, "run_id", "left_semi")
    return M.binary_metrics(preds, GROUP)


def prediction_weighted_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Support-weighted precision, recall and F1 per run and split."""
    return M.weighted_metrics(_predictions(spark, root).select(*GROUP, M.LABEL, M.PRED), GROUP).select(
        *GROUP, "precision", "recall", "f1")


def prediction_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class report rows with macro and weighted averages per run and split."""
    return M.classification_report(_predictions(spark, root).select(*GROUP, M.LABEL, M.PRED), GROUP)


def prediction_per_class_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Recall and errors per true class, train beside valid, per run."""
    return M.per_class_accuracy(_predictions(spark, root), ["run_id"]).select(
        "run_id", "true_label", "train_n", "train_errors", "train_recall", "valid_n", "valid_errors", "valid_recall")


def prediction_pooled_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The pooled-error precision, recall and F1 per run and split."""
    return M.pooled_error_metrics(_predictions(spark, root).select(*GROUP, M.LABEL, M.PRED), GROUP)


def epoch_history_from_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The training loop's history rows, recomputed from stored predictions."""
    return M.epoch_history(_predictions(spark, root), _n_classes(spark, root), ("run_id", "split", "epoch"))


def softmax_top_class(spark: SparkSession, root: str, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Probabilities, top class and gate result for every prediction with logits."""
    p = _predictions(spark, root).where(F.col("logits").isNotNull())
    probs = softmax("logits")
    top = top_class("logits")
    return p.select("run_id", "example_id", probs.alias("probs"), top.alias("top_index")).select(
        "run_id", "example_id", "probs", "top_index", F.get("probs", F.col("top_index")).alias("top_prob")
    ).withColumn("passed", F.coalesce(F.col("top_prob") >= F.lit(threshold), F.lit(False)))


def evaluate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out metrics per run and split, written as one JSON report per group.

    The metrics are computed once and written as Parquet; the reports and
    the split-partitioned label table are written from there.
    """
    out = new_run_folder(spark, "evaluate")
    preds = _predictions(spark, root)
    summary = M.evaluation_summary(preds, GROUP).select(*GROUP, "n_rows", "accuracy", "loss", "precision",
                                                        "recall", "f1")
    summary.write.mode("overwrite").parquet(f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    write_evaluation_report(metrics, f"{out}/reports", GROUP, ("accuracy",))
    write_predictions(preds, f"{out}/labels")
    return metrics


# ---- reference SQL (DuckDB, tables as views) -----------------------------------------------------

PREDICTION_ACCURACY_SQL = """
SELECT run_id, split, count(*) AS n_rows, count_if(pred_label = true_label) AS n_correct,
       count_if(pred_label = true_label) / count(*) AS accuracy
FROM predictions GROUP BY run_id, split
"""

PREDICTION_CONFUSION_SQL = """
SELECT run_id, split, true_label, pred_label, count(*) AS n FROM predictions GROUP BY ALL
"""

TOP_CONFUSIONS_SQL = """
WITH cells AS (SELECT run_id, split, true_label, pred_label, count(*) AS n FROM predictions GROUP BY ALL),
support AS (SELECT run_id, split, true_label, sum(n) AS support FROM cells GROUP BY ALL),
ranked AS (
    SELECT c.run_id, c.split, row_number() OVER (PARTITION BY c.run_id, c.split
                                                 ORDER BY c.n DESC, c.true_label, c.pred_label) AS rank,
           c.true_label, c.pred_label, c.n, s.support, c.n / s.support AS share_of_true
    FROM cells c JOIN support s USING (run_id, split, true_label)
    WHERE c.true_label <> c.pred_label
)
SELECT * FROM ranked WHERE rank <= 5
"""

_USABLE = """(logits IS NOT NULL AND len(logits) > 0 AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x)))
              AND true_label >= 0 AND true_label < len(logits))"""

_CE = f"""CASE WHEN {_USABLE} THEN list_max(logits)
              + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))) - logits[true_label + 1] END"""

PREDICTION_CROSS_ENTROPY_SQL = f"""
SELECT run_id, split, count(ce) AS n_used, count(*) - count(ce) AS n_skipped, avg(ce) AS loss
FROM (SELECT run_id, split, {_CE} AS ce FROM predictions) p GROUP BY run_id, split
"""

BATCH_METRIC_ROLLUP_SQL = f"""
SELECT run_id, split, count(*) AS n_rows, avg(ce) AS loss, count_if(pred_label = true_label) / count(*) AS accuracy
FROM (SELECT *, {_CE} AS ce FROM predictions) p GROUP BY run_id, split
"""

TWO_CLASS_METRICS_SQL = """
WITH c AS (
    SELECT p.run_id, split,
           count_if(true_label <> 1 AND pred_label <> 1) AS tn, count_if(true_label <> 1 AND pred_label = 1) AS fp,
           count_if(true_label = 1 AND pred_label <> 1) AS fn, count_if(true_label = 1 AND pred_label = 1) AS tp
    FROM predictions p JOIN training_runs r ON r.run_id = p.run_id AND r.n_classes = 2 GROUP BY p.run_id, split),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""

_PER_CLASS = """
WITH roles AS (
    SELECT run_id, split, true_label AS label, 1 AS support, CASE WHEN true_label = pred_label THEN 1 ELSE 0 END AS tp,
           0 AS predicted FROM predictions
    UNION ALL SELECT run_id, split, pred_label, 0, 0, 1 FROM predictions),
c AS (SELECT run_id, split, label, sum(support) AS support, sum(tp) AS tp, sum(predicted) AS predicted
      FROM roles GROUP BY ALL),
m AS (SELECT *, CASE WHEN predicted = 0 THEN 0 ELSE tp / predicted END AS precision,
                CASE WHEN support = 0 THEN 0 ELSE tp / support END AS recall FROM c),
pc AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
       FROM m)
"""

PREDICTION_WEIGHTED_METRICS_SQL = _PER_CLASS + """
SELECT run_id, split, sum(precision * support) / sum(support) AS precision,
       sum(recall * support) / sum(support) AS recall, sum(f1 * support) / sum(support) AS f1
FROM pc GROUP BY run_id, split
"""

PREDICTION_CLASSIFICATION_REPORT_SQL = _PER_CLASS + """
SELECT run_id, split, CAST(label AS VARCHAR) AS class_name, precision, recall, f1, support FROM pc
UNION ALL
SELECT run_id, split, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM pc GROUP BY run_id, split
UNION ALL
SELECT run_id, split, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM pc GROUP BY run_id, split
"""

PREDICTION_POOLED_METRICS_SQL = _PER_CLASS + """,
pool AS (SELECT *, support - tp AS fn, sum(support - tp) OVER (PARTITION BY run_id, split) AS fn_total FROM pc),
pm AS (SELECT run_id, split,
              sum(support * CASE WHEN tp + fn_total - fn = 0 THEN 0 ELSE tp / (tp + fn_total - fn) END)
                  / sum(support) AS precision,
              sum(support * recall) / sum(support) AS recall
       FROM pool GROUP BY run_id, split)
SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pm
"""

PREDICTION_PER_CLASS_ACCURACY_SQL = """
SELECT run_id, true_label,
       count_if(split = 'train') AS train_n, count_if(split = 'train' AND pred_label <> true_label) AS train_errors,
       CASE WHEN count_if(split = 'train') > 0 THEN
            (count_if(split = 'train') - count_if(split = 'train' AND pred_label <> true_label))
            / count_if(split = 'train') END AS train_recall,
       count_if(split = 'valid') AS valid_n, count_if(split = 'valid' AND pred_label <> true_label) AS valid_errors,
       CASE WHEN count_if(split = 'valid') > 0 THEN
            (count_if(split = 'valid') - count_if(split = 'valid' AND pred_label <> true_label))
            / count_if(split = 'valid') END AS valid_recall
FROM predictions WHERE split IN ('train', 'valid') GROUP BY run_id, true_label
"""

SOFTMAX_TOP_CLASS_SQL = """
WITH p AS (
    SELECT run_id, example_id, logits,
           (len(logits) > 0 AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x)))) AS ok
    FROM predictions WHERE logits IS NOT NULL),
s AS (SELECT run_id, example_id,
             CASE WHEN ok THEN list_transform(logits, lambda x: exp(x - list_max(logits))
                  / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) END AS probs,
             CASE WHEN ok THEN CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END AS top_index
      FROM p)
SELECT run_id, example_id, probs, top_index, probs[top_index + 1] AS top_prob,
       coalesce(probs[top_index + 1] >= 0.8, false) AS passed
FROM s
"""
