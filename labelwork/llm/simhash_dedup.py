"""Near copies among documents, by fingerprints that differ in a few bits.

Similar texts get similar 64-bit fingerprints. Two fingerprints that differ in
two bits meet half way: each has a variant, one bit away, that the other has too.
For three bits, a third of the fingerprint is left out in turn; for one of the
thirds, what is left differs in two bits at most. So every fingerprint emits few
variants, Spark shuffles them, and fingerprints that share one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from labelwork.llm.components import connected_components, union_find
from labelwork.session import new_run_folder

BITS = 64
SHINGLE = 3
SEED = 42
RADIUS = 3
# Parts left out in turn when the radius is odd. With three, 43 bits are left, enough for tens of billions of documents.
PARTS = 3
MAX_LINKS = 1 << 20
# A fingerprint with more than this share of all rows is joined by broadcast; there are at most its inverse.
HOT_SHARE = 0.001


def text_fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """Each bit is the one that most shingles' hashes have there, repeats counted; zero without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, stops[:-1] + 1].tolist()
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops[min(size, len(words)) - 1:].tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, size: int = SHINGLE) -> Column:
    """The fingerprint of each text, as a long with the same bits."""
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = np.array([text_fingerprint(t.as_py(), size) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return compute(text.cast("string"))


def variant_masks(radius: int) -> list[tuple[np.uint64, np.ndarray]]:
    """Which bits to keep, and all changes of up to half the radius among them.

    An odd radius leaves out one part of the bits at a time.
    """
    parts = np.array_split(np.arange(BITS), PARTS) if radius % 2 else [np.zeros(0, np.int64)]
    masks = []
    for part in parts:
        kept = np.setdiff1d(np.arange(BITS), part)
        changes = [sum(1 << int(b) for b in flipped) for n in range(radius // 2 + 1) for flipped in combinations(kept, n)]
        masks.append((np.uint64(sum(1 << int(b) for b in kept)), np.array(changes, np.uint64)))
    return masks


def _variants(prints: DataFrame, radius: int) -> DataFrame:
    masks = variant_masks(radius)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            for kept, changes in masks:
                variants = ((own & kept)[:, None] ^ changes).ravel()
                yield pa.RecordBatch.from_pydict({"variant": variants.view(np.int64), "fingerprint": np.repeat(own, len(changes)).view(np.int64),
                                                  "doc_id": np.repeat(batch.column("doc_id").to_numpy(), len(changes))})

    return prints.select("fingerprint", "doc_id").mapInArrow(emit, "variant long, fingerprint long, doc_id long")


def _compare(variant: np.ndarray, prints: np.ndarray, docs: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A tree of links for each set of rows that a variant connects; rows are sorted by variant."""
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, step = np.arange(len(variant)), 1
    while len(at := at[at + step < len(variant)]) and len(at := at[variant[at] == variant[at + step]]):
        close = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= radius]
        a, b = np.r_[a, docs[close]], np.r_[b, docs[close + step]]
        if len(a) > MAX_LINKS:
            a, b = union_find(a, b)
        step += 1
    return union_find(a, b)


def linked_documents(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links between the distinct fingerprints of ``prints`` (``fingerprint``, ``doc_id``), which connect all that are close.

    Not every close pair has a row of its own: a chain of rows is enough.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [np.r_[old, new.to_numpy()] for old, new in zip(rest, batch.columns)]
            whole = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            rest = [c[whole:] for c in rows]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _compare(*(c[:whole] for c in rows), radius)], names=["a", "b"])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _compare(*rest, radius)], names=["a", "b"])

    return _variants(prints, radius).repartition("variant").sortWithinPartitions("variant").mapInArrow(link, "a long, b long")


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def group_by_fingerprint(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in ``radius`` bits at most;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included. Words are separated by ASCII white space and compared with A-Z in
    lower case. A text that is null or has no word has fingerprint zero and links like any other. A row without ``doc_id``
    joins the component of equal fingerprints (null if there is none) and connects no others. Other columns are ignored.
    """
    found = _stored(docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text")).alias("fingerprint")), "fingerprints")
    prints = _stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")), "distinct")
    links = linked_documents(prints.where("doc_id is not null"), radius)
    components = connected_components(links).toDF("doc_id", "component")
    placed = _stored(prints.join(components, "doc_id", "left").select(
        "fingerprint", "rows", F.coalesce("component", "doc_id").alias("component_id")), "components")
    hot = placed.where(F.col("rows") > HOT_SHARE * found.count()).drop("rows")
    usual = found.join(F.broadcast(hot), "fingerprint", "left_anti").join(placed.drop("rows"), "fingerprint")
    return (found.join(F.broadcast(hot), "fingerprint").unionByName(usual)
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and the group of those close to it."""
    return group_by_fingerprint(spark.read.parquet(f"{root}/documents.parquet"))
