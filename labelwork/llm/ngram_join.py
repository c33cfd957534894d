"""Documents that share most of their word sequences, linked exactly.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is 0.75 or more. Equal sets are one set from the start. Shingles are
ordered from rare to common; sets that link share one of their rarest, so only
those prefixes are joined. Lengths, places in that order and a small summary of each
set rule out most pairs before the sets themselves are compared, once for each
pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.llm.components import connected_components
from labelwork.llm.exchange import Arrays, count_few_parts, deal, exchange, may_be_in
from labelwork.llm.word_hashes import hash_windows, hash_words, mix
from labelwork.session import new_run_folder

SHINGLE = 5
PERCENT = 75
# Longs that summarize a set: one bit for each of their places, on where an odd number of its shingles fall.
PARITY_LONGS = 8
# Enough to tell the shingles of two documents apart; a chance match elsewhere only costs a comparison.
KEPT_BITS = 48


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; of all words together if there are fewer than ``size``."""
    words = hash_words((text or "").encode("utf-8", "replace").lower().split())
    return np.unique(hash_windows(words, min(size, len(words)))) if len(words) else words


def _set_id(shingles: np.ndarray) -> np.int64:
    return mix(np.array([shingles.sum()]) + np.uint64(len(shingles))).view(np.int64)[0]


def describe_sets(text: Column, size: int = SHINGLE) -> Column:
    """``n_shingles`` of each text and a ``set_id`` that texts with equal sets share (null without words)."""
    @F.arrow_udf("struct<n_shingles: long, set_id: long>")
    def describe(column: pa.Array) -> pa.Array:
        rows = []
        for i in range(0, len(column), 1000):
            for t in column.slice(i, 1000).cast(pa.string()).to_pylist():
                own = shingle_set(t, size)
                rows.append({"n_shingles": len(own), "set_id": _set_id(own) if len(own) else None})
        return pa.array(rows, pa.struct([("n_shingles", pa.int64()), ("set_id", pa.int64())]))

    return describe(text)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Bits that say where an odd number of the shingles fall; each shingle that only one of two sets has changes one bit."""
    odd = np.bincount((shingles % np.uint64(64 * PARITY_LONGS)).astype(np.int64), minlength=64 * PARITY_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _needed(n: np.ndarray | int, percent: int):
    """Shingles that a set of ``n`` must share with any set it links to."""
    return -(-percent * n // 100)


def rare_first_sets(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Distinct sets that may have a link, with the shingles they share with any other set, rarest first.

    A set is left out when too few of its shingles occur elsewhere.
    """
    n_parts = count_few_parts(docs.sparkSession)

    def send(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i in range(0, batch.num_rows, 1000):
            sets = {_set_id(s): s for t in batch.column(0).slice(i, 1000).to_pylist() if len(s := shingle_set(t, size))}
            if sets:
                n = np.array([len(s) for s in sets.values()], np.int32)
                shingles = np.concatenate(list(sets.values()))
                yield deal(shingles, n_parts, {"shingle": shingles & np.uint64((1 << KEPT_BITS) - 1),
                                               "set_id": np.repeat(np.array(list(sets)), n), "n": np.repeat(n, n)})

    def keep_shared(got: Arrays) -> Iterator[pa.RecordBatch]:
        order = np.argsort(got["shingle"])
        shingle = got["shingle"][order]
        same = shingle[1:] == shingle[:-1]
        order = order[np.r_[same, False] | np.r_[False, same]]
        shingle, set_id, n = (got[c][order] for c in ("shingle", "set_id", "n"))
        order = np.lexsort((set_id, shingle))
        shingle, set_id, n = shingle[order], set_id[order], n[order]
        new = np.r_[True, (shingle[1:] != shingle[:-1]) | (set_id[1:] != set_id[:-1])][:len(shingle)]
        shingle, set_id, n = shingle[new], set_id[new], n[new]
        _, place, sets = np.unique(shingle, return_inverse=True, return_counts=True)
        shared = sets[place] > 1
        yield deal(mix(set_id[shared].view(np.uint64)), n_parts, {
            "shingle": shingle[shared], "set_id": set_id[shared], "n": n[shared], "sets": sets[place][shared].astype(np.int32)})

    def order_sets(got: Arrays) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((got["shingle"], got["sets"], got["set_id"]))
        shingle, set_id, n = (got[c][order] for c in ("shingle", "set_id", "n"))
        start = np.flatnonzero(np.r_[True, set_id[1:] != set_id[:-1]][:len(set_id)])
        stop = np.r_[start[1:], len(set_id)]
        may_link = stop - start >= _needed(n[start].astype(np.int64), percent)
        start, stop = start[may_link], stop[may_link]
        own = [shingle[a:b] for a, b in zip(start, stop)]
        sets = np.r_[0, np.cumsum(got["sets"][order], dtype=np.int64)]
        common = (sets[stop] - sets[start]) / n[start]
        yield pa.RecordBatch.from_arrays(
            [pa.array(set_id[start]), pa.array(n[start]), pa.array(common), pa.array([s.tobytes() for s in own], pa.binary()),
             pa.array((stop - start).astype(np.int32)), pa.array([parity(s) for s in own], pa.list_(pa.int64()))],
            names=["set_id", "n", "common", "shingles", "shared", "parity"])

    types = {"shingle": np.uint64, "set_id": np.int64, "n": np.int32}
    counted = exchange(docs.select(F.col("text").cast("string")), send, types, n_parts, keep_shared,
                       "part int, shingle binary, set_id binary, n binary, sets binary")
    return exchange(counted, lambda batch: iter([batch]), types | {"sets": np.int32}, n_parts, order_sets,
                    "set_id long, n int, common double, shingles binary, shared int, parity array<long>")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, one of which any linked set has too, with their place in the order."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_id, n = batch.column("set_id").to_numpy(), batch.column("n").to_numpy().astype(np.int64)
            shingles = [np.frombuffer(s, np.int64) for s in batch.column("shingles").to_pylist()]
            alone = n - np.array([len(s) for s in shingles], np.int64)
            size = n - _needed(n, percent) + 1 - alone
            size = np.minimum(size, n - alone)
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(alone, size)
            yield pa.RecordBatch.from_pydict({
                "shingle": np.concatenate([s[:k] for s, k in zip(shingles, size)] or [np.zeros(0, np.int64)]),
                "set_id": np.repeat(set_id, size), "n": np.repeat(n, size).astype(np.int32), "place": place.astype(np.int32),
                "common": np.repeat(batch.column("common").to_numpy(), size)})

    return sets.mapInArrow(cut, "shingle long, set_id long, n int, place int, common double")


def _may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` of these sizes can be similar enough, judged by the places of a shingle they share."""
    after = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (after >= _needed_of_both(percent))


def _needed_of_both(percent: int) -> Column:
    return F.ceil(F.lit(percent) * (F.col("n_a") + F.col("n_b")) / (100 + percent)).cast("int")


def may_share(needed: Column) -> Column:
    """False if the summaries show that ``a`` and ``b`` share fewer than ``needed`` shingles."""
    different = [F.bit_count(F.get("parity_a", i).bitwiseXOR(F.get("parity_b", i))) for i in range(PARITY_LONGS)]
    return F.col("shared_a") + F.col("shared_b") - sum(different[1:], different[0]) >= 2 * needed


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b, n_a, n_b, place_a, place_b)`` whose sets are similar enough, each compared once."""
    pairs = (pairs.where("a != b").where(_may_link(percent)).groupBy("a", "b")
             .agg(F.first(_needed_of_both(percent)).alias("needed")))
    summaries = sets.select("set_id", "shared", "parity")
    for end in "ab":
        pairs = pairs.join(summaries.toDF(end, f"shared_{end}", f"parity_{end}"), end)
    pairs = _stored(pairs.where(may_share(F.col("needed"))).select("a", "b", "needed"), "pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [len(np.intersect1d(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64), assume_unique=True)) >= n
                    for x, y, n in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "needed")))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    own = sets.select("set_id", "shingles").where(may_be_in(F.col("set_id"), ends))
    return (pairs.join(own.toDF("a", "x"), "a").join(own.toDF("b", "y"), "b").select("a", "b", "needed", "x", "y")
            .mapInArrow(compare, "a long, b long"))


def _with_components(prefixes: DataFrame, links: DataFrame) -> DataFrame:
    """Prefixes that sets of several components share, each with its set's component, as far as two rounds find them."""
    found = connected_components(links, rounds=2).toDF("set_id", "component")
    placed = prefixes.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    several = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(several.where("low < high").select("shingle"), "shingle")


def _pairs_with_center(prefixes: DataFrame, center: Column) -> DataFrame:
    """Each set with the one that has the highest ``center`` among those that share a prefix shingle."""
    best = prefixes.groupBy("shingle").agg(F.max_by(F.struct("set_id", "n", "place"), center).alias("c"),
                                           F.count("*").alias("sets")).where("sets > 1")
    return prefixes.join(best, "shingle").select(
        F.col("c.set_id").alias("a"), F.col("set_id").alias("b"), F.col("c.n").alias("n_a"), F.col("n").alias("n_b"),
        F.col("c.place").alias("place_a"), F.col("place").alias("place_b"))


def similar_set_components(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(node, component)`` of the sets that have links.

    Sets with a common rare shingle are first compared with the one among them
    whose shingles are the most common, which copies of one text have as their
    middle, then with another. What is then connected needs no more comparing; all
    other pairs with a common rare shingle are compared too, so no link between
    components is missed.
    """
    sets = _stored(sets, "sets")
    prefixes = _stored(_prefixes(sets, percent), "prefixes")
    links = _stored(_links(_pairs_with_center(prefixes, F.struct("common", "set_id")), sets, percent), "links")
    left = _stored(_with_components(prefixes, links), "open-prefixes")
    links = links.union(_stored(_links(_pairs_with_center(left, F.xxhash64("set_id")), sets, percent), "links"))
    left = _stored(_with_components(left.drop("component"), links), "open-prefixes")
    left = left.join(sets.select("set_id", "shared", "parity"), "set_id")
    x, y = (left.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in left.columns if c != "shingle")) for s in "ab")
    rest = (x.join(y, "shingle").where("component_a < component_b").where(_may_link(percent))
            .where(may_share(_needed_of_both(percent)))
            .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"), "n_a", "n_b", "place_a", "place_b"))
    return connected_components(links.union(_stored(_links(rest, sets, percent), "links")))


def group_similar_documents(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included. Words are separated by ASCII white space and compared with A-Z in
    lower case. A text that is null or has no word has no shingles and no links. A
    null ``doc_id`` is a document of its own and never names a component that has
    other ids. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    folder = new_run_folder(spark, "documents-sets")
    docs.select("doc_id", describe_sets(F.col("text"), size).alias("s")).select("doc_id", "s.*").write.parquet(folder)
    described = spark.read.parquet(folder)
    joined = similar_set_components(rare_first_sets(docs, size, percent), percent)
    placed = described.join(joined.toDF("set_id", "component"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select("doc_id", "n_shingles",
                                                             F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document."""
    return group_similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
