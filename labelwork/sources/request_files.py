"""Scoring requests as JSON Lines files, read as a batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.operators.requests import request_fields


def _shape(lines: DataFrame) -> DataFrame:
    body = F.col("value")
    return lines.select(
        F.col("_metadata.file_path").alias("source_file"),
        body.alias("body"),
        request_fields(body)["text"].alias("text"),
    )


def read_requests(spark: SparkSession, path: str, streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per request line: source_file, body and text.

    ``text`` is the first element of the body's ``features`` list (other
    elements are ignored), null for lines without one and for those that are not
    JSON as a whole. Lines are read as text so a malformed line stays visible as its
    body instead of vanishing.
    """
    if streaming:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return _shape(reader.text(path))
    return _shape(spark.read.text(path))
