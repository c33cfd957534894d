"""History jobs over logged epoch metrics and the training-run table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.functions.times import seconds_between
from labelwork.operators import selection as S
from labelwork.session import new_run_folder
from labelwork.sources.sinks import write_history
from labelwork.tables import read_table


def _history(spark: SparkSession, root: str) -> DataFrame:
    return S.normalize_history(read_table(spark, root, "epoch_metrics"))


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "training_runs")


def normalize_epoch_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge restart copies into one history row per run, split and epoch; write it per split."""
    out = new_run_folder(spark, "history")
    hist = _history(spark, root).select("run_id", "split", "epoch", *S.METRICS)
    hist.write.mode("overwrite").parquet(f"{out}/history")
    merged = spark.read.parquet(f"{out}/history")
    write_history(merged, f"{out}/history_csv")
    return merged


def run_history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per run and split: epochs missing from the logged history, restart copies and disagreeing copies."""
    return S.history_gaps(read_table(spark, root, "epoch_metrics"))


def checkpoint_epochs(spark: SparkSession, root: str, threshold: float = 0.85) -> DataFrame:
    """Validation epochs at which a run saves a checkpoint: accuracy at the threshold, above all earlier epochs."""
    return S.checkpoint_epochs(_history(spark, root), threshold)


def best_checkpoint(spark: SparkSession, root: str, threshold: float = 0.85) -> DataFrame:
    """Each run's restored epoch: its last checkpoint epoch, or its final epoch when none qualifies."""
    return S.best_checkpoint(_history(spark, root), threshold)


def early_stop_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Epoch at which each run stops because validation accuracy has not risen for four epochs."""
    return S.early_stop_on_accuracy(_history(spark, root))


def early_stop_loss(spark: SparkSession, root: str) -> DataFrame:
    """Epoch at which each run stops because validation loss failed to improve on its best so far."""
    return S.early_stop_on_loss(_history(spark, root))


def learning_curves(spark: SparkSession, root: str) -> DataFrame:
    """Training and validation values of five metrics side by side, per run and epoch."""
    return S.learning_curves(_history(spark, root))


def best_trials(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The top runs of each study by best validation accuracy."""
    return S.best_trials(S.run_scores(_history(spark, root)), _runs(spark, root), k)


def select_model(spark: SparkSession, root: str, tolerance: float = 0.02) -> DataFrame:
    """Each study's chosen run: best validation accuracy, then best test accuracy among close runs."""
    return S.select_model(S.run_scores(_history(spark, root)), _runs(spark, root), tolerance)


def run_status_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per study and status: runs, mean hours of finished runs, runs with logged history."""
    runs = _runs(spark, root)
    logged = read_table(spark, root, "epoch_metrics").select("run_id").distinct().withColumn("_logged", F.lit(1))
    hours = seconds_between("started_at", "ended_at") / F.lit(3600.0)
    return (runs.join(logged, "run_id", "left")
            .groupBy("study", "status")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.avg(hours).alias("mean_hours"),
                 F.count("_logged").alias("n_with_history")))


def overfitting_report(spark: SparkSession, root: str) -> DataFrame:
    """Which training runs overfit: validation loss above its best while training loss kept falling."""
    return S.overfitting(_history(spark, root))


# ---- reference SQL (DuckDB, tables as views) -----------------------------------------------------

_MERGED = """
    SELECT run_id, CASE WHEN split IN ('valid', 'validation') THEN 'validation' ELSE split END AS split, epoch,
           max(loss) AS loss, max(accuracy) AS accuracy, max(f1) AS f1, max(precision) AS precision,
           max(recall) AS recall
    FROM epoch_metrics GROUP BY ALL
"""

NORMALIZE_EPOCH_HISTORY_SQL = _MERGED

_FLAGS = f"""
    SELECT *, accuracy >= 0.85 AND (max(accuracy) OVER (PARTITION BY run_id ORDER BY epoch
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                                    OR accuracy > max(accuracy) OVER (PARTITION BY run_id ORDER BY epoch
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS flagged
    FROM ({_MERGED}) m WHERE split = 'validation'
"""

CHECKPOINT_EPOCHS_SQL = f"SELECT run_id, epoch, accuracy FROM ({_FLAGS}) f WHERE flagged"

BEST_CHECKPOINT_SQL = f"""
WITH f AS ({_FLAGS}),
pick AS (SELECT run_id, max(epoch) FILTER (WHERE flagged) AS last_flag, max(epoch) AS final FROM f GROUP BY run_id)
SELECT f.run_id, f.epoch AS best_epoch, f.accuracy, f.loss, p.last_flag IS NULL AS fallback
FROM f JOIN pick p ON p.run_id = f.run_id AND f.epoch = coalesce(p.last_flag, p.final)
"""

EARLY_STOP_ACCURACY_SQL = f"""
WITH v AS (SELECT run_id, epoch, accuracy AS a,
                  lag(accuracy, 1) OVER w AS a1, lag(accuracy, 2) OVER w AS a2, lag(accuracy, 3) OVER w AS a3,
                  lag(epoch, 3) OVER w AS e3
           FROM ({_MERGED}) m WHERE split = 'validation' WINDOW w AS (PARTITION BY run_id ORDER BY epoch))
SELECT run_id, CAST(min(epoch) FILTER (WHERE epoch >= 10 AND e3 = epoch - 3 AND a <= a1 AND a1 <= a2 AND a2 <= a3)
                    AS INTEGER) AS stop_epoch
FROM v GROUP BY run_id
"""

EARLY_STOP_LOSS_SQL = f"""
WITH v AS (SELECT run_id, epoch, loss,
                  min(loss) OVER (PARTITION BY run_id ORDER BY epoch
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
           FROM ({_MERGED}) m WHERE split = 'validation'),
s AS (SELECT *, CAST(coalesce(loss IS NOT NULL AND best_before IS NOT NULL AND loss >= best_before, false)
                     AS INTEGER) AS strike FROM v),
c AS (SELECT *, sum(strike) OVER (PARTITION BY run_id ORDER BY epoch
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM s)
SELECT run_id, CAST(min(epoch) FILTER (WHERE strike = 1 AND cnt >= 1) AS INTEGER) AS stop_epoch,
       sum(strike) AS n_strikes
FROM c GROUP BY run_id
"""

LEARNING_CURVES_SQL = f"""
WITH m AS ({_MERGED}),
long AS (UNPIVOT (SELECT * FROM m WHERE split IN ('train', 'validation'))
         ON loss, accuracy, f1, precision, recall INTO NAME metric VALUE value),
keys AS (SELECT DISTINCT run_id, epoch FROM m WHERE split IN ('train', 'validation')),
metrics AS (SELECT * FROM (VALUES ('loss'), ('accuracy'), ('f1'), ('precision'), ('recall')) t(metric))
SELECT k.run_id, k.epoch, x.metric,
       (SELECT max(value) FROM long l WHERE l.run_id = k.run_id AND l.epoch = k.epoch AND l.metric = x.metric
                                      AND l.split = 'train') AS train_value,
       (SELECT max(value) FROM long l WHERE l.run_id = k.run_id AND l.epoch = k.epoch AND l.metric = x.metric
                                      AND l.split = 'validation') AS validation_value
FROM keys k, metrics x
"""

_SCORES = f"""
    SELECT v.run_id, v.valid_accuracy, t.test_accuracy
    FROM (SELECT run_id, max(accuracy) AS valid_accuracy FROM ({_MERGED}) m WHERE split = 'validation'
          GROUP BY run_id) v
    LEFT JOIN (SELECT run_id, arg_max(accuracy, epoch) AS test_accuracy FROM ({_MERGED}) m WHERE split = 'test'
               GROUP BY run_id) t ON t.run_id = v.run_id
"""

BEST_TRIALS_SQL = f"""
SELECT * FROM (
    SELECT r.study, CAST(row_number() OVER (PARTITION BY r.study ORDER BY s.valid_accuracy DESC, s.run_id)
                         AS INTEGER) AS rank,
           s.run_id, r.arch, r.learning_rate, s.valid_accuracy AS score
    FROM ({_SCORES}) s JOIN training_runs r ON r.run_id = s.run_id) x
WHERE rank <= 1
"""

SELECT_MODEL_SQL = f"""
WITH j AS (SELECT r.study, s.* FROM ({_SCORES}) s JOIN training_runs r ON r.run_id = s.run_id),
c AS (SELECT *, max(valid_accuracy) OVER (PARTITION BY study) AS best FROM j),
close AS (SELECT *, count(*) OVER (PARTITION BY study) AS n_close FROM c WHERE valid_accuracy >= best - 0.02),
ranked AS (SELECT *, row_number() OVER (PARTITION BY study ORDER BY test_accuracy IS NULL,
                                        coalesce(test_accuracy, valid_accuracy) DESC, run_id) AS r FROM close)
SELECT study, run_id, valid_accuracy, test_accuracy, n_close FROM ranked WHERE r = 1
"""

RUN_STATUS_OVERVIEW_SQL = """
SELECT study, status, count(*) AS n_runs,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 3600000000.0 AS mean_hours,
       count(l.run_id) AS n_with_history
FROM training_runs r LEFT JOIN (SELECT DISTINCT run_id FROM epoch_metrics) l ON l.run_id = r.run_id
GROUP BY study, status
"""

HISTORY_GAPS_SQL = """
WITH logs AS (
    SELECT run_id, CASE WHEN split IN ('valid', 'validation') THEN 'validation' ELSE split END AS split,
           epoch, loss, accuracy, f1, precision, recall
    FROM epoch_metrics
),
per_epoch AS (
    SELECT run_id, split, epoch, count(*) AS copies,
           coalesce(max(loss) <> min(loss), false) OR coalesce(max(accuracy) <> min(accuracy), false)
           OR coalesce(max(f1) <> min(f1), false) OR coalesce(max(precision) <> min(precision), false)
           OR coalesce(max(recall) <> min(recall), false) AS conflict
    FROM logs GROUP BY ALL
),
gaps AS (
    SELECT *, CASE WHEN lag(epoch) OVER w IS NULL AND epoch > 0 THEN 0
                   WHEN epoch - lag(epoch) OVER w > 1 THEN lag(epoch) OVER w + 1 END AS gap_start
    FROM per_epoch WINDOW w AS (PARTITION BY run_id, split ORDER BY epoch)
)
SELECT run_id, split, sum(copies) AS n_rows, count(*) AS n_epochs, max(epoch) AS last_epoch,
       max(epoch) + 1 - count(*) AS missing_epochs, min(gap_start) AS first_missing_epoch,
       count_if(copies > 1) AS repeated_epochs, count_if(conflict) AS conflicting_epochs
FROM gaps GROUP BY run_id, split
"""

OVERFITTING_SQL = f"""
WITH both_losses AS (
    SELECT t.run_id, t.epoch, t.loss AS train, v.loss AS valid
    FROM ({_MERGED}) t JOIN ({_MERGED}) v ON t.run_id = v.run_id AND t.epoch = v.epoch
    WHERE t.split = 'train' AND v.split = 'validation' AND NOT isnan(t.loss) AND NOT isnan(v.loss)),
ends AS (
    SELECT run_id, first(epoch ORDER BY valid, epoch) AS best_epoch, max(epoch) AS last_epoch, min(valid) AS best_validation_loss,
           first(valid ORDER BY epoch DESC) AS last_validation_loss,
           first(train ORDER BY epoch DESC) - first(train ORDER BY valid, epoch) AS train_change
    FROM both_losses GROUP BY run_id)
SELECT *, last_validation_loss > best_validation_loss AND train_change < 0 AS overfits FROM ends
"""
