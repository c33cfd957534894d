"""Exact nearest vectors by inner product, pruned a block of dimensions at a time.

Queries and candidates meet in cells of bounded size. In a cell the candidates
lie dimension by dimension. After each block of dimensions the mass that query
and candidate still have bounds what the rest can add; candidates that cannot
reach the best scores any more are dropped and the others moved together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 20
SCALE = 64.0
DIMENSION_BLOCK = 16
CELL_CANDIDATES, CELL_QUERIES = 16_384, 1_024
QUERY_STEP = 20


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, filled up with zeros to ``width``."""
    vectors = vectors.combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = vectors.flatten().to_numpy()
    return np.floor(SCALE * out)


def best_candidates(queries: np.ndarray, candidates: np.ndarray, k: int,
                    block: int = DIMENSION_BLOCK) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, places and scores of all candidates that reach its ``k``-th best score."""
    order = np.argsort(-np.square(candidates).sum(axis=0), kind="stable")
    queries, columns = queries[:, order], np.ascontiguousarray(candidates[:, order].T)
    starts = range(0, len(columns), block)
    left = [np.sqrt(np.square(columns[s + block:]).sum(axis=0)) for s in starts]
    found = []
    for query in queries:
        alive, score = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
        for s, candidate_left in zip(starts, left):
            part = columns[s:s + block]
            score = score + query[s:s + block] @ (part if len(alive) == part.shape[1] else part[:, alive])
            reach = candidate_left[alive] * np.sqrt(np.square(query[s + block:]).sum()) * (1 + 1e-9)
            if len(alive) > k:
                worst = np.partition(score - reach, len(alive) - k)[len(alive) - k]
                keep = score + reach >= worst
                alive, score = alive[keep], score[keep]
        found.append((alive, score))
    return found


def top_k_inner_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` highest scores of each query over all other vectors.

    Both sides need ``vec_id`` and ``embedding``. Components are scaled by 64 and
    rounded down; the score is their inner product, exact up to 2**53. Ties go to
    the smaller ``vec_id``. A null id, and a vector that is null or holds a null or
    non-finite component, takes no part; a repeated id counts once, with its
    smallest vector; a shorter vector counts as filled up with zeros. A query with
    fewer than ``k`` other vectors gets them all.
    """
    def valid(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
        rows = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
            F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
        return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    vectors, queries = valid(vectors), valid(queries)
    n_candidates, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    slices = n_candidates // CELL_CANDIDATES + 1
    blocks = queries.count() // CELL_QUERIES + 1
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    candidates = vectors.select("*", place(slices).alias("slice"),
                                F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select("*", place(blocks).alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        query_ids, ids = own["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        rows: list[list[np.ndarray]] = [[], [], []]
        if len(query_ids) and len(ids):
            found = best_candidates(_matrix(own["embedding"], width), _matrix(others["embedding"], width), k + 1)
            for query_id, (at, score) in zip(query_ids, found):
                at, score = at[ids[at] != query_id], score[ids[at] != query_id]
                best = np.lexsort((ids[at], -score))[:k]
                for column, values in zip(rows, (np.full(len(best), query_id), ids[at][best], score[best])):
                    column.append(values)
        columns = [np.concatenate(c) if c else np.zeros(0) for c in rows]
        return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    cells = asked.groupBy("slice", "block").cogroup(candidates.groupBy("slice", "block"))
    found = cells.applyInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``, searched over all rows."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_k_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
