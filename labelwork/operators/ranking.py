"""Exact ranks and dense ids without single-task windows.

A window partitioned only by a label with three values runs on three tasks,
and an unpartitioned window on one. Both operators here cut the rows into
many small buckets that follow the sort order, count each bucket, prefix-sum
the small count table and add a ``row_number`` inside each bucket. The result
equals the plain window, while the heavy sort runs on many tasks and every
bucket stays bounded however skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelwork.operators.broadcasting import broadcast_if_bounded


def with_hash_bucket(df: DataFrame, hash_col: str, bits: int = 12) -> DataFrame:
    """Add ``_bucket``: the top ``bits`` bits of the 64-bit hash read unsigned."""
    return df.withColumn("_bucket", F.shiftrightunsigned(F.col(hash_col), 64 - bits).cast("int"))


def hash_bucket_counts(bucketed: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows per (group, bucket): a partial aggregate, small whatever the groups' sizes.

    Summing ``_n`` per group gives the group sizes, so callers that need both
    read the rows once for counting.
    """
    return bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))


def rank_in_buckets(bucketed: DataFrame, counts: DataFrame, group_cols: Sequence[str], hash_col: str,
                    tie_cols: Sequence[str], rank_col: str = "rank", bits: int = 12,
                    n_groups_bound: int | None = None, limits: DataFrame | None = None) -> DataFrame:
    """Rank rows of :func:`with_hash_bucket` output from their bucket counts.

    ``limits`` (the group columns and ``n_keep``) leaves out the buckets that start beyond a group's first
    ``n_keep`` rows, before anything is shuffled or sorted.
    """
    group_cols = list(group_cols)
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if limits is not None:
        offsets = offsets.join(limits, group_cols).where(F.col("_offset") < F.col("n_keep")).drop("n_keep")
    bound = None if n_groups_bound is None else n_groups_bound * (1 << bits)
    joined = bucketed.join(broadcast_if_bounded(offsets, bound), on=[*group_cols, "_bucket"])
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(hash_col, *tie_cols)
    return (joined.withColumn(rank_col, F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_bucket", "_offset"))


def hash_rank(df: DataFrame, group_cols: Sequence[str], hash_col: str,
              tie_cols: Sequence[str], rank_col: str = "rank", bits: int = 12,
              n_groups_bound: int | None = None) -> DataFrame:
    """Zero-based rank inside each group, ordered by the 64-bit hash then ties.

    Buckets are the top ``bits`` bits of the hash read unsigned, so the order
    is that of the unsigned hash. ``n_groups_bound`` (when the caller knows
    how many groups there can be) lets the count table be broadcast.
    """
    b = with_hash_bucket(df, hash_col, bits)
    counts = hash_bucket_counts(b, group_cols)
    return rank_in_buckets(b, counts, group_cols, hash_col, tie_cols, rank_col, bits, n_groups_bound)


def dense_ids(df: DataFrame, order_cols: Sequence[str], id_col: str = "id",
              width: int = 1 << 16) -> DataFrame:
    """Ids 0..n-1 in the order of ``order_cols``; the last one must be integral.

    Rows are bucketed by the leading columns and ``floor(last / width)``.
    Offsets come in two levels: one small window over the distinct leading
    values, and one per leading value over its buckets, so a leading value
    holding a third of all rows still spreads over many tasks. Keys must be
    non-null; rows that tie on every order column get distinct ids in an
    arbitrary order.
    """
    *prefix, last = list(order_cols)
    b = df.withColumn("_rb", F.floor(F.col(last) / F.lit(width)).cast("long"))
    counts = b.groupBy(*prefix, "_rb").agg(F.count(F.lit(1)).alias("_n"))
    if prefix:
        totals = counts.groupBy(*prefix).agg(F.sum("_n").alias("_t"))
        earlier = Window.orderBy(*prefix).rowsBetween(Window.unboundedPreceding, -1)
        prefix_off = totals.select(*prefix, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_po"))
        in_prefix = Window.partitionBy(*prefix).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
        offsets = (counts.withColumn("_bo", F.coalesce(F.sum("_n").over(in_prefix), F.lit(0)))
                   .join(prefix_off, on=prefix)
                   .select(*prefix, "_rb", (F.col("_po") + F.col("_bo")).alias("_off")))
    else:
        earlier = Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select("_rb", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    joined = b.join(offsets, on=[*prefix, "_rb"])
    within = Window.partitionBy(*prefix, "_rb").orderBy(last)
    return (joined.withColumn(id_col, (F.col("_off") + F.row_number().over(within) - 1).cast("long"))
            .drop("_rb", "_off"))


def sorted_ids(df: DataFrame, order_cols: Sequence[str], id_col: str = "id",
               n_parts: int | None = None) -> DataFrame:
    """Ids 0..n-1 in the order of any sortable key columns.

    A range repartition sorts the rows across tasks, and each task writes
    its sorted range as one Parquet file under a new folder of the shared
    checkpoint folder (one computation; lineage ends there). A file's part
    number gives its place in the order and Parquet's row index a row's
    place in its file, however the files are split on reading. Rows per
    file are counted and prefix-summed on a table with one row per file
    (so its broadcast is bounded by the partition count). The rows shuffle
    once and no task sees more than its range. Rank narrow key rows and
    join wide columns back afterwards.
    """
    from labelwork.session import new_run_folder
    spark = df.sparkSession
    n = n_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_run_folder(spark, "sorted-ids")
    df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).write.option("maxRecordsPerFile", 0).parquet(folder)
    rows = spark.read.parquet(folder)
    tagged = rows.select("*", F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1)
                         .cast("int").alias("_part"), F.col("_metadata.row_index").alias("_pos"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (tagged.join(broadcast_if_bounded(offsets, n), on="_part")
            .withColumn(id_col, (F.col("_off") + F.col("_pos")).cast("long"))
            .drop("_part", "_pos", "_off"))
