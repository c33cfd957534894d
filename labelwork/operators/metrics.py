"""Evaluation metrics over prediction tables, grouped by any columns.

Every class-based metric derives from one small table: confusion cells
(group, true, predicted, n), aggregated with a map-side partial step. The
per-class table (support, true positives, predicted count) and all
precision, recall and F1 variants are second aggregates over it, so a
prediction table of any size is scanned once per metric family.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwork.functions.scores import cross_entropy

LABEL, PRED = "true_label", "pred_label"


def _ratio0(num, den):
    """num / den, or 0 when den is 0 (the convention of per-class report metrics)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _harmonic0(p, r):
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def confusion_matrix(df: DataFrame, by: Sequence[str] = (), label: str = LABEL, pred: str = PRED) -> DataFrame:
    """Counts by true and predicted class; only cells with rows are listed (rows are the true class)."""
    return df.groupBy(*by, F.col(label).alias("true_label"), F.col(pred).alias("pred_label")).agg(
        F.count(F.lit(1)).alias("n"))


def top_confused_pairs(cells: DataFrame, by: Sequence[str] = (), k: int = 5) -> DataFrame:
    """The ``k`` largest off-diagonal confusion cells per group, with the share of their true class.

    Reads the confusion cells (at most classes x classes rows per group),
    never the predictions, so the ranking window is small whatever the
    prediction volume. Ties rank by true then predicted label.
    """
    support = cells.groupBy(*by, "true_label").agg(F.sum("n").alias("support"))
    off = cells.where(F.col("true_label") != F.col("pred_label")).join(support, [*by, "true_label"])
    order = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("true_label"), F.col("pred_label"))
    return (off.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*by, "rank", "true_label", "pred_label", "n", "support",
                    (F.col("n") / F.col("support")).alias("share_of_true")))


def per_class_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class of the class set (true or predicted labels): support, tp, predicted."""
    roles = F.array(
        F.struct(F.col("true_label").alias("label"), F.col("n").alias("support"),
                 F.when(F.col("true_label") == F.col("pred_label"), F.col("n")).otherwise(F.lit(0)).alias("tp"),
                 F.lit(0).cast("long").alias("predicted")),
        F.struct(F.col("pred_label").alias("label"), F.lit(0).cast("long").alias("support"),
                 F.lit(0).cast("long").alias("tp"), F.col("n").alias("predicted")))
    exploded = cells.select(*by, F.inline(roles))
    return exploded.groupBy(*by, "label").agg(
        F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"))


def per_class_metrics(classes: DataFrame) -> DataFrame:
    """Add precision tp/predicted, recall tp/support and their F1; zero denominators give 0."""
    p = _ratio0(F.col("tp"), F.col("predicted"))
    r = _ratio0(F.col("tp"), F.col("support"))
    return (classes.withColumn("precision", p).withColumn("recall", r)
            .withColumn("f1", _harmonic0(F.col("precision"), F.col("recall"))))


def _weighted(classes: DataFrame, by: Sequence[str]) -> DataFrame:
    n = F.sum("support")
    return classes.groupBy(*by).agg(
        n.alias("n_rows"), F.sum("tp").alias("n_correct"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"))


def weighted_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Support-weighted precision, recall and F1 per group (weighted recall equals accuracy)."""
    classes = per_class_metrics(per_class_counts(confusion_matrix(df, by), by))
    return _weighted(classes, by)


def accuracy(df: DataFrame, by: Sequence[str] = (), label: str = LABEL, pred: str = PRED) -> DataFrame:
    """Rows, correct rows and their ratio per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == F.col(pred)).alias("n_correct")
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def cross_entropy_loss(df: DataFrame, by: Sequence[str] = (), logits: str = "logits",
                       label: str = LABEL) -> DataFrame:
    """Mean of logsumexp(z) - z[label] over usable rows; counts of used and skipped rows.

    A row is usable when its logits are non-null, non-empty, free of NaN and
    have a position ``label``.
    """
    ce = cross_entropy(logits, label)
    return df.withColumn("_ce", ce).groupBy(*by).agg(
        F.count("_ce").alias("n_used"), F.count_if(F.col("_ce").isNull()).alias("n_skipped"),
        F.avg("_ce").alias("loss"))


def binary_metrics(df: DataFrame, by: Sequence[str] = (), positive: int = 1,
                   label: str = LABEL, pred: str = PRED) -> DataFrame:
    """TN, FP, FN, TP with the positive class; precision, recall and F1 are null on a zero denominator."""
    t, p = F.col(label) == positive, F.col(pred) == positive
    out = df.groupBy(*by).agg(
        F.count_if(~t & ~p).alias("tn"), F.count_if(~t & p).alias("fp"),
        F.count_if(t & ~p).alias("fn"), F.count_if(t & p).alias("tp"))
    prec = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    rec = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    out = out.withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def classification_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus 'macro avg' and 'weighted avg' rows."""
    classes = per_class_metrics(per_class_counts(confusion_matrix(df, by), by))
    rows = classes.select(*by, F.col("label").cast("string").alias("class_name"), "precision", "recall", "f1",
                          "support")
    n = F.sum("support")
    macro = classes.groupBy(*by).agg(
        F.lit("macro avg").alias("class_name"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), n.alias("support"))
    weighted = classes.groupBy(*by).agg(
        F.lit("weighted avg").alias("class_name"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"), n.alias("support"))
    return rows.unionByName(macro).unionByName(weighted)


def pooled_error_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Precision that charges each class with every other class's misses.

    precision_i = TP_i / (TP_i + sum of FN_j over j != i), recall_i the
    usual one; both support-weighted, F1 the harmonic mean of the two means.
    """
    classes = per_class_counts(confusion_matrix(df, by), by).withColumn("fn", F.col("support") - F.col("tp"))
    g = Window.partitionBy(*by)
    classes = classes.withColumn("_fn_total", F.sum("fn").over(g))
    p = _ratio0(F.col("tp"), F.col("tp") + F.col("_fn_total") - F.col("fn"))
    r = _ratio0(F.col("tp"), F.col("support"))
    classes = classes.withColumn("precision", p).withColumn("recall", r)
    n = F.sum("support")
    out = classes.groupBy(*by).agg((F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
                                   (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"))
    return out.withColumn("f1", _harmonic0(F.col("precision"), F.col("recall")))


def per_class_accuracy(df: DataFrame, by: Sequence[str] = ("run_id",), splits: Sequence[str] = ("train", "valid"),
                       split_col: str = "split", label: str = LABEL, pred: str = PRED) -> DataFrame:
    """Recall and error count per true class, one column group per split side by side."""
    rows = df.where(F.col(split_col).isin(*splits))
    aggs = []
    for s in splits:
        in_s = F.col(split_col) == s
        aggs += [F.count_if(in_s).alias(f"{s}_n"), F.count_if(in_s & (F.col(pred) != F.col(label))).alias(f"{s}_errors")]
    out = rows.groupBy(*by, F.col(label).alias("true_label")).agg(*aggs)
    for s in splits:
        out = out.withColumn(f"{s}_recall", F.try_divide((F.col(f"{s}_n") - F.col(f"{s}_errors")).cast("double"),
                                                         F.col(f"{s}_n").cast("double")))
    return out


def rollup_batch_metrics(batches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact group figures from per-batch means: sum(loss x used) / used and correct / rows."""
    return batches.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.try_divide(F.sum(F.col("batch_loss") * F.col("n_used")), F.sum("n_used").cast("double")).alias("loss"),
        (F.sum("n_correct") / F.sum("n_rows")).alias("accuracy"))


def batch_metrics(df: DataFrame, by: Sequence[str] = (), batch_col: str = "batch_id") -> DataFrame:
    """Per batch: mean loss over usable rows, usable rows, correct rows, rows."""
    ce = cross_entropy("logits", LABEL)
    return df.withColumn("_ce", ce).groupBy(*by, batch_col).agg(
        F.avg("_ce").alias("batch_loss"), F.count("_ce").alias("n_used"),
        F.count_if(F.col(LABEL) == F.col(PRED)).alias("n_correct"), F.count(F.lit(1)).alias("n_rows"))


def prediction_cells(df: DataFrame, by: Sequence[str] = (), logits: str = "logits",
                     label: str = LABEL, pred: str = PRED) -> DataFrame:
    """Confusion cells that also carry the cross-entropy sum and usable-row count.

    One aggregate pass over the predictions from which accuracy, loss, the
    binary and the weighted metrics all follow.
    """
    ce = cross_entropy(logits, label)
    return df.withColumn("_ce", ce).groupBy(*by, F.col(label).alias("true_label"),
                                             F.col(pred).alias("pred_label")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_ce").alias("ce_sum"), F.count("_ce").alias("ce_n"))


def evaluation_summary(df: DataFrame, by: Sequence[str] = (), positive: int = 1) -> DataFrame:
    """Per group: n_rows, n_correct, accuracy, loss, weighted and class-``positive`` metrics.

    The predictions are read once: their confusion cells (with loss sums)
    become one per-class table, and every figure of the group is a second
    small aggregate over it. The class-``positive`` counts are that class's
    row (tp; fp = predicted - tp; fn = support - tp).
    """
    if not by:
        return evaluation_summary(df.withColumn("_all", F.lit(0)), ["_all"], positive).drop("_all")
    cells = prediction_cells(df, by)
    roles = F.array(
        F.struct(F.col("true_label").alias("label"), F.col("n").alias("support"),
                 F.when(F.col("true_label") == F.col("pred_label"), F.col("n")).otherwise(F.lit(0)).alias("tp"),
                 F.lit(0).cast("long").alias("predicted"),
                 F.coalesce(F.col("ce_sum"), F.lit(0.0)).alias("ce_sum"), F.col("ce_n").alias("ce_n")),
        F.struct(F.col("pred_label").alias("label"), F.lit(0).cast("long").alias("support"),
                 F.lit(0).cast("long").alias("tp"), F.col("n").alias("predicted"),
                 F.lit(0.0).alias("ce_sum"), F.lit(0).cast("long").alias("ce_n")))
    classes = per_class_metrics(cells.select(*by, F.inline(roles)).groupBy(*by, "label").agg(
        F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"),
        F.sum("ce_sum").alias("ce_sum"), F.sum("ce_n").alias("ce_n")))
    n = F.sum("support")
    is_pos = F.col("label") == positive
    out = classes.groupBy(*by).agg(
        n.alias("n_rows"), F.sum("tp").alias("n_correct"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"),
        F.try_divide(F.sum("ce_sum"), F.sum("ce_n").cast("double")).alias("_loss"),
        F.sum("ce_n").alias("_ce_n"),
        F.coalesce(F.sum(F.when(is_pos, F.col("tp"))), F.lit(0)).alias("tp"),
        F.coalesce(F.sum(F.when(is_pos, F.col("predicted") - F.col("tp"))), F.lit(0)).alias("fp"),
        F.coalesce(F.sum(F.when(is_pos, F.col("support") - F.col("tp"))), F.lit(0)).alias("fn"))
    out = out.withColumn("loss", F.when(F.col("_ce_n") > 0, F.col("_loss"))).drop("_loss", "_ce_n")
    b_p = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    b_r = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    out = out.withColumn("b_precision", b_p).withColumn("b_recall", b_r).withColumn(
        "b_f1", F.try_divide(2 * F.col("b_precision") * F.col("b_recall"), F.col("b_precision") + F.col("b_recall")))
    return out.withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def epoch_history(df: DataFrame, n_classes: DataFrame | None = None,
                  by: Sequence[str] = ("run_id", "split", "epoch")) -> DataFrame:
    """Loss, accuracy, F1, precision and recall per group, as a training loop logs them.

    Groups of runs with more than two classes (or not in ``n_classes``) get
    the support-weighted values; two-class runs get the class-1 values.
    """
    out = evaluation_summary(df, by)
    if n_classes is not None:
        out = out.join(n_classes.select("run_id", "n_classes"), "run_id", "left")
        two = F.coalesce(F.col("n_classes") <= 2, F.lit(False))
    else:
        two = F.lit(False)
    return out.select(
        *by, "loss", "accuracy",
        F.when(two, F.col("b_f1")).otherwise(F.col("f1")).alias("f1"),
        F.when(two, F.col("b_precision")).otherwise(F.col("precision")).alias("precision"),
        F.when(two, F.col("b_recall")).otherwise(F.col("recall")).alias("recall"))
