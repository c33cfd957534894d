"""Label manifest files: JSON objects ``{label: [metadata paths]}``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.operators.manifest import BIN_COUNT_LABELS, manifest_pairs


def read_manifest_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per (file, label): label_key and its list of paths.

    A manifest is one JSON object, which cannot be split inside, so each file
    is read whole by one task and many files are read in parallel.
    """
    files = spark.read.text(path, wholetext=True)
    entries = F.explode(F.from_json("value", "map<string,array<string>>"))
    return files.select(entries.alias("label_key", "paths"))


def read_label_manifest(spark: SparkSession, path: str, labels: Sequence[str] = BIN_COUNT_LABELS) -> DataFrame:
    """(label int, path) rows of every manifest file under ``path``."""
    return manifest_pairs(read_manifest_rows(spark, path), labels).withColumn("label", F.col("label").cast("int"))
