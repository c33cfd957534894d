"""Training histories: merging restart copies, checkpoints, early stopping, model selection.

Windows here are partitioned by run, and a run has one row per epoch, so
every window partition is small however many runs there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("loss", "accuracy", "f1", "precision", "recall")
VALIDATION = "validation"


def normalize_history(raw: DataFrame, split_col: str = "split") -> DataFrame:
    """One row per (run_id, split, epoch); 'valid' and 'validation' are one split.

    Restart copies agree except that a copy may lack a value, so each metric
    takes the non-null value among copies (null when all lack it).
    """
    split = F.when(F.col(split_col).isin("valid", "validation"), F.lit(VALIDATION)).otherwise(F.col(split_col))
    return (raw.withColumn(split_col, split)
            .groupBy("run_id", split_col, "epoch")
            .agg(*[F.max(m).alias(m) for m in METRICS]))


def history_gaps(raw: DataFrame, split_col: str = "split") -> DataFrame:
    """Audit of a raw metric log per (run_id, split): gaps, restart copies and copies that disagree.

    Epochs are zero-based, so a run logged up to epoch L should hold L + 1
    epochs. Per group: rows logged, distinct epochs, last epoch, epochs
    missing below the last, the first missing epoch (null when none),
    epochs logged more than once, and epochs whose copies hold two different
    values of one metric (a copy lacking a value does not count). Groups are
    the epochs of one run, so every window here is small.
    """
    split = F.when(F.col(split_col).isin("valid", "validation"), F.lit(VALIDATION)).otherwise(F.col(split_col))
    differs = [F.coalesce(F.max(m) != F.min(m), F.lit(False)) for m in METRICS]
    conflict = differs[0]
    for d in differs[1:]:
        conflict = conflict | d
    per_epoch = (raw.withColumn(split_col, split).groupBy("run_id", split_col, "epoch")
                 .agg(F.count(F.lit(1)).alias("_copies"), conflict.alias("_conflict")))
    order = Window.partitionBy("run_id", split_col).orderBy("epoch")
    prev = F.lag("epoch").over(order)
    gap_start = F.when(prev.isNull() & (F.col("epoch") > 0), F.lit(0)).when(F.col("epoch") - prev > 1, prev + 1)
    per_epoch = per_epoch.withColumn("_gap_start", gap_start)
    return (per_epoch.groupBy("run_id", split_col).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_epochs"),
        F.max("epoch").alias("last_epoch"), F.min("_gap_start").alias("first_missing_epoch"),
        F.count_if(F.col("_copies") > 1).alias("repeated_epochs"),
        F.count_if("_conflict").alias("conflicting_epochs"))
        .withColumn("missing_epochs", (F.col("last_epoch") + 1 - F.col("n_epochs")).cast("long"))
        .select("run_id", split_col, "n_rows", "n_epochs", "last_epoch", "missing_epochs", "first_missing_epoch",
                "repeated_epochs", "conflicting_epochs"))


def validation_history(history: DataFrame) -> DataFrame:
    return history.where(F.col("split") == VALIDATION)


def _by_epoch(frame=None):
    w = Window.partitionBy("run_id").orderBy("epoch")
    return w if frame is None else w.rowsBetween(*frame)


def checkpoint_flags(history: DataFrame, threshold: float = 0.85, metric: str = "accuracy") -> DataFrame:
    """Add ``flagged``: metric >= threshold and strictly above every earlier epoch of the run."""
    earlier = F.max(metric).over(_by_epoch((Window.unboundedPreceding, -1)))
    flagged = (F.col(metric) >= F.lit(threshold)) & (earlier.isNull() | (F.col(metric) > earlier))
    return history.withColumn("flagged", F.coalesce(flagged, F.lit(False)))


def checkpoint_epochs(history: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Validation epochs at which a run saves a checkpoint."""
    return checkpoint_flags(validation_history(history), threshold).where("flagged").select(
        "run_id", "epoch", "accuracy")


def best_checkpoint(history: DataFrame, threshold: float = 0.85, fallback_last: bool = True) -> DataFrame:
    """The restored epoch per run: the last checkpoint epoch, else the final epoch (fallback)."""
    flagged = checkpoint_flags(validation_history(history), threshold)
    whole = _by_epoch((Window.unboundedPreceding, Window.unboundedFollowing))
    last_flag = F.max(F.when(F.col("flagged"), F.col("epoch"))).over(whole)
    final = F.max("epoch").over(whole)
    marked = flagged.withColumn("_last_flag", last_flag).withColumn("_final", final)
    best = F.coalesce(F.col("_last_flag"), F.col("_final")) if fallback_last else F.col("_last_flag")
    return marked.where(F.col("epoch") == best).select(
        "run_id", F.col("epoch").alias("best_epoch"), "accuracy", "loss",
        F.col("_last_flag").isNull().alias("fallback"))


def early_stop_on_accuracy(history: DataFrame, patience: int = 4, min_epoch: int = 10,
                           metric: str = "accuracy") -> DataFrame:
    """First epoch e >= min_epoch whose last ``patience`` values never rise, per run.

    patience 4 means a[e] <= a[e-1] <= a[e-2] <= a[e-3] over consecutive epochs.
    """
    v = validation_history(history)
    w = _by_epoch()
    cond = F.lit(True)
    for k in range(patience - 1):
        cur = F.col(metric) if k == 0 else F.lag(metric, k).over(w)
        cond = cond & (cur <= F.lag(metric, k + 1).over(w))
    consecutive = F.lag("epoch", patience - 1).over(w) == F.col("epoch") - (patience - 1)
    hit = (F.col("epoch") >= min_epoch) & consecutive & cond
    return (v.withColumn("_hit", F.coalesce(hit, F.lit(False)))
            .groupBy("run_id").agg(F.min(F.when(F.col("_hit"), F.col("epoch"))).cast("int").alias("stop_epoch")))


def early_stop_on_loss(history: DataFrame, strikes: int = 1, metric: str = "loss") -> DataFrame:
    """Epoch at which non-improving epochs reach ``strikes`` (never reset), and all strikes.

    An epoch strikes when its loss is not strictly below the lowest loss of
    all earlier epochs; epochs with a null loss are skipped.
    """
    v = validation_history(history)
    best_before = F.min(metric).over(_by_epoch((Window.unboundedPreceding, -1)))
    strike = F.col(metric).isNotNull() & best_before.isNotNull() & (F.col(metric) >= best_before)
    s = v.withColumn("_strike", F.coalesce(strike, F.lit(False)).cast("int"))
    s = s.withColumn("_count", F.sum("_strike").over(_by_epoch((Window.unboundedPreceding, 0))))
    return s.groupBy("run_id").agg(
        F.min(F.when((F.col("_strike") == 1) & (F.col("_count") >= strikes), F.col("epoch"))).cast("int")
        .alias("stop_epoch"),
        F.sum("_strike").cast("long").alias("n_strikes"))


def learning_curves(history: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Train and validation value of each metric side by side, per run and epoch.

    One aggregate with conditional columns, then an unpivot: no join.
    """
    rows = history.where(F.col("split").isin("train", VALIDATION))
    aggs = []
    for m in metrics:
        aggs += [F.max(F.when(F.col("split") == "train", F.col(m))).alias(f"t_{m}"),
                 F.max(F.when(F.col("split") == VALIDATION, F.col(m))).alias(f"v_{m}")]
    wide = rows.groupBy("run_id", "epoch").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"t_{m}").alias("train_value"),
                               F.col(f"v_{m}").alias("validation_value")) for m in metrics])
    return wide.select("run_id", "epoch", F.inline(pairs))


def run_scores(history: DataFrame) -> DataFrame:
    """Per run: best validation accuracy and the accuracy of its (latest) test row."""
    v = history.where(F.col("split") == VALIDATION).groupBy("run_id").agg(F.max("accuracy").alias("valid_accuracy"))
    t = (history.where(F.col("split") == "test").groupBy("run_id")
         .agg(F.max_by("accuracy", "epoch").alias("test_accuracy")))
    return v.join(t, "run_id", "left")


def best_trials(scores: DataFrame, runs: DataFrame, k: int = 1, by: Sequence[str] = ("study",),
                buckets: int = 64) -> DataFrame:
    """Top ``k`` runs per study by best validation accuracy; ties to the lower run_id.

    Two-stage top-k: the top ``k`` of each (study, run hash bucket) first,
    then the top ``k`` of those at most ``k x buckets`` candidates per study,
    so a study holding most runs is ranked by many tasks.
    """
    joined = scores.join(runs.select("run_id", *by, "arch", "learning_rate"), "run_id")
    order = (F.col("valid_accuracy").desc(), F.col("run_id").asc())
    bucket = F.pmod(F.xxhash64("run_id"), F.lit(buckets))
    local = Window.partitionBy(*by, "_bucket").orderBy(*order)
    candidates = (joined.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(local))
                  .where(F.col("_r") <= k).drop("_bucket", "_r"))
    w = Window.partitionBy(*by).orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*by, F.col("rank").cast("int").alias("rank"), "run_id", "arch", "learning_rate",
                    F.col("valid_accuracy").alias("score")))


def select_model(scores: DataFrame, runs: DataFrame, tolerance: float = 0.02,
                 by: Sequence[str] = ("study",)) -> DataFrame:
    """Best validation accuracy; among runs within ``tolerance`` of it, the best test accuracy.

    With no close run tested, the best validation accuracy wins. Ties go to
    the lower run_id. Only grouped aggregates (partial before the shuffle):
    the best value per study, then one pick per study as the minimum of a
    sort-key struct.
    """
    joined = scores.join(runs.select("run_id", *by), "run_id")
    best = joined.groupBy(*by).agg(F.max("valid_accuracy").alias("_best"))
    close = joined.join(best, list(by)).where(F.col("valid_accuracy") >= F.col("_best") - F.lit(tolerance))
    key = F.struct(F.col("test_accuracy").isNull().alias("untested"),
                   (-F.coalesce(F.col("test_accuracy"), F.col("valid_accuracy"))).alias("neg_score"),
                   F.col("run_id").alias("run_id"), F.col("valid_accuracy").alias("valid_accuracy"),
                   F.col("test_accuracy").alias("test_accuracy"))
    picked = close.groupBy(*by).agg(F.min(key).alias("_pick"), F.count(F.lit(1)).alias("n_close"))
    return picked.select(*by, F.col("_pick.run_id").alias("run_id"),
                         F.col("_pick.valid_accuracy").alias("valid_accuracy"),
                         F.col("_pick.test_accuracy").alias("test_accuracy"), "n_close")


def overfitting(history: DataFrame) -> DataFrame:
    """Whether each run's validation loss has risen since its best epoch while its training loss fell.

    Only epochs with both losses count; of equal ones the earlier epoch is the best. A run without such an epoch has no row.
    """
    loss = lambda split: F.max(F.when(F.col("split") == split, F.nanvl("loss", F.lit(None)))).alias(split)
    both = history.groupBy("run_id", "epoch").agg(loss("train"), loss(VALIDATION)).where(f"train is not null and {VALIDATION} is not null")
    ends = both.groupBy("run_id").agg(F.min(F.struct(VALIDATION, "epoch", "train")).alias("best"),
                                      F.max(F.struct("epoch", VALIDATION, "train")).alias("last"))
    change = F.col("last.train") - F.col("best.train")
    return ends.select("run_id", F.col("best.epoch").alias("best_epoch"), F.col("last.epoch").alias("last_epoch"),
                       F.col(f"best.{VALIDATION}").alias("best_validation_loss"), F.col(f"last.{VALIDATION}").alias("last_validation_loss"),
                       change.alias("train_change"), ((F.col(f"last.{VALIDATION}") > F.col(f"best.{VALIDATION}")) & (change < 0)).alias("overfits"))
