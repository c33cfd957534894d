"""Table profiles and class distributions, as logged before preparation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def profile_table(df: DataFrame) -> DataFrame:
    """Row count and, per column in schema order, its type and non-null count.

    One aggregate pass computes every count; the single result row is then
    unpivoted into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(i).cast("int").alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("type"),
                 F.col("_rows").cast("long").alias("n_rows"), F.col(f"_c{i}").cast("long").alias("n_non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def class_distribution(df: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows and share per class (per ``by`` group); shares of a group sum to 1."""
    counts = df.groupBy(*by, label_col).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("n_rows") / total)
