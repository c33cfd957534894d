"""Exact, seeded class balancing, stratified splits, class indexes and batches.

``sampleBy`` and ``randomSplit`` only hit sizes on average. These operators
hit them exactly: class counts give quotas (largest remainder), a bucketed
hash rank orders every class, and a row's rank against its class quota
decides whether it is kept and where it goes. Only the small count tables
are aggregated across groups; the rows themselves shuffle once, spread over
hash buckets, so a class holding a third of all rows does not land on one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwork.functions.hashing import stable_hash
from labelwork.operators.broadcasting import broadcast_if_bounded
from labelwork.operators.ranking import dense_ids, hash_bucket_counts, hash_rank, rank_in_buckets, with_hash_bucket


def _fraction(x) -> Fraction:
    return x if isinstance(x, Fraction) else Fraction(str(x))


def _ceil_times(n, share: Fraction):
    """ceil(n x share) in exact integer arithmetic on a long column."""
    return F.floor((n * F.lit(share.numerator) + F.lit(share.denominator - 1)) / F.lit(share.denominator)).cast("long")


def largest_remainder(df: DataFrame, group_cols: Sequence[str], class_col: str,
                      weight_col: str, total_col: str, out_col: str) -> DataFrame:
    """Share ``total_col`` among the classes of each group in proportion to weight.

    Each class gets floor(total x w / W); the rest goes one by one to the
    largest remainders, ties to the lower class. Integer arithmetic only.
    """
    g = Window.partitionBy(*group_cols)
    w, total = F.col(weight_col).cast("long"), F.col(total_col).cast("long")
    out = (df.withColumn("_W", F.sum(w).over(g))
           .withColumn("_num", total.cast("decimal(19,0)") * w.cast("decimal(19,0)"))
           .withColumn("_base", F.when(F.col("_W") > 0, F.expr("_num div _W")).otherwise(F.lit(0)).cast("long"))
           .withColumn("_rem", F.when(F.col("_W") > 0, F.col("_num") % F.col("_W")).otherwise(F.lit(0)))
           .withColumn("_deficit", total - F.sum("_base").over(g)))
    order = Window.partitionBy(*group_cols).orderBy(F.col("_rem").desc(), F.col(class_col).asc())
    return (out.withColumn(out_col, F.col("_base") + F.when(F.row_number().over(order) <= F.col("_deficit"), 1).otherwise(0))
            .drop("_W", "_num", "_base", "_rem", "_deficit"))


def split_quotas(class_counts: DataFrame, group_cols: Sequence[str], class_col: str,
                 n_col: str, holdout, test_share) -> DataFrame:
    """Per class: n_holdout, n_test, n_valid and n_train.

    Per group of N rows, holdout = ceil(N x holdout) and test =
    ceil(holdout x test_share), each shared among classes by largest
    remainder (test over the class holdouts); validation is the rest of the
    holdout and train the rest of the class.
    """
    h, t = _fraction(holdout), _fraction(test_share)
    g = Window.partitionBy(*group_cols)
    q = class_counts.withColumn("_N", F.sum(n_col).over(g))
    q = q.withColumn("_H", _ceil_times(F.col("_N"), h))
    q = largest_remainder(q, group_cols, class_col, n_col, "_H", "n_holdout")
    q = q.withColumn("_T", _ceil_times(F.col("_H"), t))
    q = largest_remainder(q, group_cols, class_col, "n_holdout", "_T", "n_test")
    return (q.withColumn("n_valid", F.col("n_holdout") - F.col("n_test"))
            .withColumn("n_train", F.col(n_col) - F.col("n_holdout"))
            .drop("_N", "_H", "_T"))


def class_counts(df: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by, label_col).agg(F.count(F.lit(1)).alias("n"))


def _assign(df: DataFrame, label_col: str, key_cols: Sequence[str], seed, purpose: str,
            by: Sequence[str], make_quotas, n_classes_bound: int | None,
            names: Sequence[str], split_col: str) -> DataFrame:
    """Rank every class by a seeded hash and cut it by its quotas.

    The rows are counted once per (class, hash bucket); class sizes are sums
    of those counts, so the input is read twice in all: once to count and
    once to rank, and the count table is small. Buckets beyond a class's quota
    are dropped before the sort.
    """
    train_name, valid_name, test_name = names
    groups = [*by, label_col]
    hashed = with_hash_bucket(df.withColumn("_h", stable_hash(seed, purpose, *key_cols)), "_h")
    counts = hash_bucket_counts(hashed, groups)
    quotas = make_quotas(counts.groupBy(*groups).agg(F.sum("_n").alias("n")))
    ranked = rank_in_buckets(hashed, counts, groups, "_h", key_cols, "_rank", n_groups_bound=n_classes_bound,
                             limits=quotas.select(*groups, "n_keep"))
    joined = ranked.join(broadcast_if_bounded(quotas, n_classes_bound), on=groups)
    r = F.col("_rank")
    split = (F.when(r < F.col("n_test"), F.lit(test_name))
             .when(r < F.col("n_test") + F.col("n_valid"), F.lit(valid_name))
             .when(r < F.col("n_keep"), F.lit(train_name)))
    return (joined.withColumn(split_col, split).where(F.col(split_col).isNotNull())
            .drop("_h", "_rank", "n", "n_keep", "n_holdout", "n_test", "n_valid", "n_train"))


def balanced_split(df: DataFrame, label_col: str, key_cols: Sequence[str], seed: int = 42,
                   train=0.9, test=0.05, by: Sequence[str] = (), split_col: str = "split",
                   names: Sequence[str] = ("train", "validation", "test"),
                   n_classes_bound: int | None = None) -> DataFrame:
    """Balance every class down to the smallest (per ``by`` group), then split.

    Keeps exactly m rows of each class, m being the smallest class of the
    group, sampled without replacement by a seeded hash of the key; then
    splits the kept rows ``train`` / validation / ``test`` as
    :func:`stratified_split` does. Rows not kept are dropped.
    """
    h = 1 - _fraction(train)

    def quotas(counts: DataFrame) -> DataFrame:
        balanced = counts.withColumn("n", F.min("n").over(Window.partitionBy(*by)))
        return split_quotas(balanced, by, label_col, "n", h, _fraction(test) / h).withColumn("n_keep", F.col("n"))

    return _assign(df, label_col, key_cols, seed, "balance-split", by, quotas, n_classes_bound, names, split_col)


def stratified_split(df: DataFrame, label_col: str, key_cols: Sequence[str], seed: int = 42,
                     train=0.9, test=0.05, by: Sequence[str] = (), split_col: str = "split",
                     names: Sequence[str] = ("train", "validation", "test"),
                     n_classes_bound: int | None = None) -> DataFrame:
    """Three-way stratified split from shares of the whole (validation is the rest)."""
    h = 1 - _fraction(train)
    return holdout_split(df, label_col, key_cols, seed, h, _fraction(test) / h, by, split_col, names,
                         n_classes_bound)


def holdout_split(df: DataFrame, label_col: str, key_cols: Sequence[str], seed: int = 42,
                  holdout=0.1, test_share=0.5, by: Sequence[str] = (), split_col: str = "split",
                  names: Sequence[str] = ("train", "valid", "test"),
                  n_classes_bound: int | None = None) -> DataFrame:
    """Cut a stratified holdout, then cut test from the holdout; tag every row.

    With N rows: holdout = ceil(N x holdout), test = ceil(holdout x
    test_share), validation the rest; class shares by largest remainder.
    Within a class the lowest hash ranks go to test, then validation, then train.
    """
    def quotas(counts: DataFrame) -> DataFrame:
        return split_quotas(counts, by, label_col, "n", holdout, test_share).withColumn("n_keep", F.col("n"))

    return _assign(df, label_col, key_cols, seed, "split", by, quotas, n_classes_bound, names, split_col)


def balance_classes(df: DataFrame, label_col: str, key_cols: Sequence[str], seed: int = 42,
                    by: Sequence[str] = (), n_classes_bound: int | None = None) -> DataFrame:
    """Sample every class, without replacement, down to the smallest class."""
    def quotas(counts: DataFrame) -> DataFrame:
        return (counts.withColumn("n_keep", F.min("n").over(Window.partitionBy(*by)))
                .withColumn("n_test", F.lit(0)).withColumn("n_valid", F.lit(0))
                .withColumn("n_holdout", F.lit(0)).withColumn("n_train", F.col("n_keep")))

    return _assign(df, label_col, key_cols, seed, "balance", by, quotas, n_classes_bound,
                   ("_kept", "_unused", "_unused"), "_kept").drop("_kept")


def union_tagged(frames: dict[str, DataFrame], tag_col: str = "split") -> DataFrame:
    """Tag each frame with its name and union them by column name, keeping duplicates."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def index_classes(df: DataFrame, class_col: str, index_col: str = "class_index") -> DataFrame:
    """The distinct classes numbered from zero in ascending order, one row each.

    The dictionary is built once over all splits; join it back (it has one
    row per class) to label rows.
    """
    distinct = df.where(F.col(class_col).isNotNull()).groupBy(class_col).agg(F.count(F.lit(1)).alias("n"))
    return distinct.withColumn(index_col, (F.row_number().over(Window.orderBy(class_col)) - 1).cast("int"))


def plan_batches(df: DataFrame, key_col: str, batch_size: int = 32, epochs: int = 1,
                 shuffle: bool = True, drop_last: bool = False, max_steps: int | None = None,
                 seed: int = 42) -> DataFrame:
    """Lay out mini-batches: every epoch holds every row once in its own order.

    Rows are ranked per epoch by a seeded hash of (epoch, key) with the
    bucketed rank; ``batch_id = rank div batch_size``. ``drop_last`` drops a
    short final batch; ``max_steps`` keeps the first steps of each epoch.
    Output: epoch, batch_id and the input columns.
    """
    epoch_list = F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    if shuffle:
        hashed = (df.withColumn("epoch", epoch_list)
                  .withColumn("_h", stable_hash(seed, "shuffle", F.col("epoch"), F.col(key_col))))
        ranked = hash_rank(hashed, ["epoch"], "_h", [key_col], "_rank", n_groups_bound=epochs)
    else:
        ranked = dense_ids(df, [key_col], "_rank").withColumn("epoch", epoch_list)
    out = ranked.withColumn("batch_id", F.floor(F.col("_rank") / F.lit(batch_size)).cast("int"))
    if drop_last:
        sizes = df.agg(F.count(F.lit(1)).alias("_n"))
        full = sizes.select(F.floor(F.col("_n") / F.lit(batch_size)).cast("int").alias("_full"))
        out = (out.join(F.broadcast(full), F.col("batch_id") < F.col("_full"), "left_semi"))
    if max_steps is not None:
        out = out.where(F.col("batch_id") < F.lit(max_steps))
    return out.withColumn("epoch", F.col("epoch").cast("int")).drop("_h", "_rank")
