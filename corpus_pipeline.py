"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of the
input tables, and returns the documents that it keeps, in the columns of
``docs``; the last returns packed pieces. :func:`run` stores each result in the
session's shared folder and reads it back for the next stage, so a lost executor
costs no earlier stage.

Stages accept nulls in any column, repeated rows, empty tables and further
columns, which they hand on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.llm import decontamination, language_id, line_dedup, ngram_join, packing
from labelwork.llm.tokenizing import tokenizer_file
from labelwork.session import new_run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text or letters; give the predicted language to those that name none.

    If no document names a language, there is none to predict, and ``lang`` stays null.
    """
    model = language_id.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_id.label_languages(F.col("text"), model)["lang"])
    known = found.where(F.col("_found") != language_id.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "_found")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all similar lines; documents that lose all their text go."""
    kept = line_dedup.drop_repeated_lines(docs, dropped="_dropped")
    emptied = (F.size("_dropped") > 0) & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")
    return kept.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows with the same id and text count as copies; rows without an id or without
    words all stay.
    """
    groups = ngram_join.group_similar_documents(docs)
    copies = groups.where("n_shingles > 0 and doc_id != component_id").select("doc_id").distinct()
    with_words = F.coalesce(F.trim(F.regexp_replace("text", r"\s+", " ")) != "", F.lit(False))
    single = docs.where(F.col("doc_id").isNotNull() & with_words).join(copies, "doc_id", "left_anti")
    rest = docs.where(~(F.col("doc_id").isNotNull() & with_words))
    return single.dropDuplicates(["doc_id", "text"]).select(docs.columns).unionByName(rest)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs, benchmark, name="_found")
    return found.where(~decontamination.is_contaminated(F.col("_found"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        folder = new_run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
