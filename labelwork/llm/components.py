"""Connected components of a graph of any size, by distributed union-find.

Each task first joins the edges it holds into trees. Then every node is linked
to its smallest neighbour, and larger neighbours to that, until all nodes of a
component hang on its smallest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwork.session import new_run_folder


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges ``(a, b)`` that are not the smallest of their tree, and the smallest."""
    nodes, places = np.unique(np.r_[a, b], return_inverse=True)
    root = np.arange(len(nodes))
    a, b = places[:len(a)], places[len(a):]
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    own = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[own], nodes[root[own]]


def connected_components(edges: DataFrame, rounds: int | None = None) -> DataFrame:
    """``(node, component)`` for every node of ``edges``, which holds two long columns.

    A component is named by its smallest node. Repeated edges, loops and both
    directions of an edge are fine; edges with a null end are ignored. With
    ``rounds`` the search ends after so many: nodes of one name are still
    connected, but a component with long chains may have several names.
    """
    spark = edges.sparkSession
    edges = edges.toDF("a", "b").where("a is not null and b is not null")

    def join_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, root = union_find(*(c.to_numpy() for c in batch.columns))
            yield pa.RecordBatch.from_pydict({"a": node, "b": root})

    folder = new_run_folder(spark, "edges")
    edges.write.parquet(folder)
    edges = spark.read.parquet(folder)
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = edges.mapInArrow(join_own, "a long, b long")
    state = None
    for done in count(1):
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        folder = new_run_folder(spark, "links")
        small.select("e.*").where("a != b").distinct().write.parquet(folder)
        links = spark.read.parquet(folder)
        if done == rounds:
            links = links.groupBy("a").agg(F.min("b"))
            break
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(links.toDF("node", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
