"""Keeping one of all lines that are equal or nearly so.

MinHash signatures over character shingles are cut into bands; lines that agree
in a band are candidates, and all their shingles are then compared, by 54-bit hashes.
Where many lines agree, each is first compared with two of them; then all pairs
that this left unconnected are compared too. Lines too short for a shingle are linked
when they are equal. Linked lines form components across the whole corpus, of
which the line in the smallest document stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from labelwork.llm.components import connected_components
from labelwork.llm.exchange import Arrays, count_parts, deal, exchange, may_be_in
from labelwork.llm.ngram_join import may_share, parity
from labelwork.llm.word_hashes import mix
from labelwork.session import new_run_folder

SHINGLE = 5
SIMILARITY = 0.8
MIN_CHARS = 1  # only blank lines are left alone
BANDS, ROWS = 20, 6  # finds 99.8 % of pairs at a similarity of 0.8, and next to none below 0.3
CHUNK_CHARS = 50_000
PLACE_BIT = np.uint64(54)  # the bits below tell a line's shingles apart
MOST_PAIRS = 1 << 10  # places that fit above
BLOCK_LINES = 2_000  # of one band value, that a task compares with as many others


def _long_lines(text: str | None, min_chars: int) -> Iterator[tuple[int, str]]:
    """Number and wording of each line to compare: lower case, with single spaces."""
    for number, line in enumerate((text or "").split("\n")):
        if len(line) >= min_chars and len(own := " ".join(line.lower().split())) >= min_chars:
            yield number, own


def _line_id(line: str) -> int:
    return xxh3_64_intdigest(line.encode("utf-8", "replace")) - (1 << 63)


def _shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all lines, one line after the other, and how many each line has."""
    points = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    value = np.zeros(len(points) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        value = value * np.uint64(0x9E3779B97F4A7C15) + points[i:len(value) + i]
    inside = np.ones(len(value), bool)
    for i in range(1, SHINGLE):  # shingles that would run into the next line
        inside[np.cumsum(length)[:-1] - i] = False
    return mix(value[inside]), length - SHINGLE + 1


def _chunks(sizes: list[int], most: int) -> Iterator[slice]:
    """Ranges of neighbours whose sizes, or numbers, add up to about ``CHUNK_CHARS``, or ``most``, at most."""
    at = 0
    while at < len(sizes):
        size, end = 0, at
        while end < len(sizes) and end - at < most and (end == at or size < CHUNK_CHARS):
            size, end = size + sizes[end], end + 1
        yield slice(at, end)
        at = end


def band_hashes(lines: list[str]) -> np.ndarray:
    """A row of ``BANDS`` hashes for each line; lines need ``SHINGLE`` characters at least."""
    rng = np.random.default_rng(1)
    factors = rng.integers(1, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
    out = np.zeros((len(lines), BANDS), np.uint64)
    for chunk in _chunks([len(line) for line in lines], len(lines)):
        value, n = _shingle_hashes(lines[chunk])
        value, start = (value >> np.uint64(32)).astype(np.uint32), np.cumsum(n) - n
        for band in range(BANDS):
            own = np.zeros(len(n), np.uint64)
            for factor in factors[band * ROWS:(band + 1) * ROWS]:
                own = own * np.uint64(0xC2B2AE3D27D4EB4F) + np.minimum.reduceat(value * factor, start)
            out[chunk, band] = mix(own + np.uint64(band))
    return out


def candidate_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Ids of different lines that agree in a band, as rows ``(band, a, b)``.

    Rows without a ``band`` are pairs: all lines of a band's value are tied to the
    first and to their neighbour. That leaves pairs out where four or more lines
    share a value; each of those lines also has a row with the value as ``band``,
    its id as ``a`` and no ``b``. Lines without a shingle have no band.
    """
    min_chars = max(min_chars, SHINGLE)
    n_parts = count_parts(docs.sparkSession)

    def send(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i in range(0, batch.num_rows, 1000):
            lines = {_line_id(line): line for text in batch.column(0).slice(i, 1000).to_pylist()
                     for _, line in _long_lines(text, min_chars)}
            if lines:
                bands = band_hashes(list(lines.values())).ravel()
                yield deal(bands, n_parts, {"band": bands, "line": np.repeat(np.array(list(lines), np.int64), BANDS)})

    def pair(got: Arrays) -> Iterator[pa.RecordBatch]:
        order = np.argsort(got["band"])
        band = got["band"][order]
        same = band[1:] == band[:-1]
        order = order[np.r_[same, False] | np.r_[False, same]]
        band, line = got["band"][order], got["line"][order]
        order = np.lexsort((line, band))
        band, line = band[order], line[order]
        new = np.r_[True, (band[1:] != band[:-1]) | (line[1:] != line[:-1])][:len(band)]
        band, line = band[new], line[new]
        first = np.flatnonzero(np.r_[True, band[1:] != band[:-1]][:len(band)])
        n = np.diff(np.r_[first, len(band)])
        crowded = np.repeat(n > 3, n)
        first = np.repeat(first, n)
        later = np.flatnonzero(np.arange(len(band)) > first)
        pairs = np.unique(np.c_[np.r_[line[first[later]], line[later - 1]], np.r_[line[later], line[later]]], axis=0)
        yield pa.RecordBatch.from_pydict({"band": pa.nulls(len(pairs), pa.int64()), "a": pairs[:, 0], "b": pairs[:, 1]})
        band, line = band[crowded].view(np.int64), line[crowded]
        yield pa.RecordBatch.from_pydict({"band": band, "a": line, "b": pa.nulls(len(line), pa.int64())})

    return exchange(docs.select(F.col("text").cast("string")), send, {"band": np.uint64, "line": np.int64}, n_parts,
                    pair, "band long, a long, b long").distinct()


def _distinct_shingles(lines: list[str]) -> np.ndarray:
    """Sorted numbers, one for each different shingle of each line, with the line's place in the bits from ``PLACE_BIT`` on."""
    value, n = _shingle_hashes(lines)
    keys = np.repeat(np.arange(len(lines), dtype=np.uint64) << PLACE_BIT, n) | (value >> np.uint64(64) - PLACE_BIT)
    keys.sort()
    return keys[np.r_[True, keys[1:] != keys[:-1]]]


def are_similar(x: list[str], y: list[str], similarity: float = SIMILARITY) -> np.ndarray:
    """Whether the shingle sets of each line in ``x`` and its partner in ``y`` are as similar as asked."""
    out = np.zeros(len(x), bool)
    for chunk in _chunks([len(a) + len(b) for a, b in zip(x, y)], MOST_PAIRS):
        a, b = _distinct_shingles(x[chunk]), _distinct_shingles(y[chunk])
        both = np.concatenate([a, b])
        both.sort()
        size, common = (np.bincount((keys >> PLACE_BIT).astype(np.int64), minlength=chunk.stop - chunk.start)
                        for keys in (both, both[1:][both[1:] == both[:-1]]))
        out[chunk] = common >= similarity * (size - common)
    return out


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def line_wordings(docs: DataFrame, wanted: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(line, wording)`` of at least the lines whose ids are ``wanted``, which have a shingle."""
    min_chars = max(min_chars, SHINGLE)

    def wordings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                lines = {_line_id(line): line for text in batch.column(0).slice(i, 1000).to_pylist()
                         for _, line in _long_lines(text, min_chars)}
                yield pa.RecordBatch.from_arrays([pa.array(list(lines), pa.int64()), pa.array(list(lines.values()), pa.string())],
                                                 names=["line", "wording"])

    lines = docs.select(F.col("text").cast("string")).mapInArrow(wordings, "line long, wording string")
    return lines.where(may_be_in(F.col("line"), wanted)).groupBy("line").agg(F.first("wording").alias("wording"))


def similar_lines(lines: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those of the pairs whose ``lines`` are as similar as asked, compared in full."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = are_similar(batch.column("x").to_pylist(), batch.column("y").to_pylist(), similarity)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(lines.toDF("a", "x"), "a").join(lines.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(compare, "a long, b long"))


def _summaries(lines: DataFrame) -> DataFrame:
    """Size of each line's shingle set, and bits that rule out most lines that differ too much from it."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for line in batch.column("wording").to_pylist():
                points = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
                value = np.zeros(len(points) - SHINGLE + 1, np.uint64)
                for i in range(SHINGLE):
                    value = value * np.uint64(0x9E3779B97F4A7C15) + points[i:len(value) + i]
                sets.append(np.unique(mix(value)))
            yield pa.RecordBatch.from_arrays([batch.column("line"), pa.array([len(s) for s in sets], pa.int32()),
                                              pa.array([parity(s) for s in sets], pa.list_(pa.int64()))],
                                             names=["line", "shared", "parity"])

    return lines.select("line", "wording").mapInArrow(summarize, "line long, shared int, parity array<long>")


def unconnected_pairs(crowded: DataFrame, links: DataFrame, lines: DataFrame, similarity: float = SIMILARITY,
                      block_lines: int = BLOCK_LINES) -> DataFrame:
    """Pairs that agree in a band of ``crowded``, are not connected by ``links`` and may be similar enough.

    The lines of a band's value are dealt out to blocks, and each task compares two
    blocks, however many lines share the value. Lines that agree in several bands
    meet in each, but make a pair in one only.
    """
    found = connected_components(links, rounds=2).toDF("line", "component")
    placed = crowded.join(found, "line", "left").withColumn("component", F.coalesce("component", "line"))
    several = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.ceil(F.count("*") / block_lines).cast("int").alias("blocks"))
               .where("low < high").select("band", "blocks"))
    left = _stored(placed.join(several, "band"), "open-bands")
    bands = left.groupBy("line").agg(F.collect_set("band").alias("bands"))
    summaries = _summaries(lines.join(bands.select("line"), "line", "left_semi"))
    left = _stored(left.join(summaries, "line").join(bands, "line"), "open-lines")
    own, each = F.pmod(F.xxhash64("line"), "blocks").cast("int"), F.explode(F.expr("sequence(0, blocks - 1)"))
    columns = ["line", "component", "shared", "parity", "bands"]
    x = left.select("band", own.alias("i"), each.alias("j"), *(F.col(c).alias(f"{c}_a") for c in columns))
    y = left.select("band", each.alias("i"), own.alias("j"), *(F.col(c).alias(f"{c}_b") for c in columns))
    sizes = F.col("shared_a") + F.col("shared_b")
    needed = F.ceil(sizes * (similarity / (1 + similarity)) - 1e-6)
    return (x.join(y, ["band", "i", "j"]).where("component_a < component_b")
            .where(F.least("shared_a", "shared_b") >= F.greatest("shared_a", "shared_b") * similarity - 1e-6)
            .where(may_share(needed)).where(F.col("band") == F.array_min(F.array_intersect("bands_a", "bands_b")))
            .select(F.col("line_a").alias("a"), F.col("line_b").alias("b")))


def _repeated_lines(docs: DataFrame, key: Column, similarity: float, min_chars: int) -> DataFrame:
    """``(doc, dropped)``: the numbers of the lines that go from each document."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, doc_id, n, _line_id(line)) for doc, doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                    for n, line in _long_lines(text, min_chars)]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)],
                                             names=["doc", "doc_id", "number", "line"])

    lines = _stored(docs.select(key.alias("doc"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .mapInArrow(number, "doc long, doc_id long, number int, line long"), "lines")
    found = _stored(candidate_lines(docs, min_chars), "candidates")
    pairs = found.where("band is null").select("a", "b")
    wordings = _stored(line_wordings(docs, pairs.select(F.explode(F.array("a", "b"))), min_chars), "wordings")
    links = _stored(similar_lines(wordings, pairs, similarity), "similar-lines")
    crowded = found.where("band is not null").select("band", F.col("a").alias("line"))
    rest = _stored(unconnected_pairs(crowded, links, wordings, similarity), "unconnected")
    groups = connected_components(links.union(similar_lines(wordings, rest, similarity))).toDF("line", "group")
    grouped = lines.join(groups, "line", "left").withColumn("group", F.coalesce("group", "line"))
    first = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "doc", "number")).alias("first"), F.count("*").alias("n"))
    later = (grouped.join(first.where("n > 1"), "group")
             .where(~F.struct("doc_id", "doc", "number").eqNullSafe(F.col("first"))))
    return _stored(later.groupBy("doc").agg(F.collect_set("number").alias("dropped")), "dropped-lines")


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, min_chars: int = MIN_CHARS,
                        dropped: str = "dropped_lines") -> DataFrame:
    """``docs`` without the lines that another line equals or nearly equals.

    Two lines are linked when their sets of five-character shingles, in lower case
    and with single spaces, have a Jaccard similarity of ``similarity`` or more;
    lines of fewer than five characters are linked when equal. Of all that links
    connect, the line with the smallest ``doc_id``, then the first in its text,
    stays. Blank lines and those of fewer than ``min_chars`` characters always stay. The
    column ``dropped`` holds the numbers of the lines that went, from 0. All rows and
    other columns stay as they are; null and empty texts have nothing to drop. Rows
    with equal ``doc_id`` and text are the same document and keep the same lines.
    """
    key = F.xxhash64("doc_id", F.col("text").cast("string"))
    gone = _repeated_lines(docs, key, similarity, min_chars)
    flagged = docs.withColumn("_doc", key).withColumn("_touched", may_be_in(F.col("_doc"), gone.select("doc")))
    none = F.array().cast("array<int>")
    whole = flagged.where("not _touched").withColumn(dropped, none)
    part = (flagged.where("_touched").join(gone.toDF("_doc", "_gone"), "_doc", "left")
            .withColumn(dropped, F.coalesce(F.array_sort("_gone"), none)).drop("_gone"))
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains(dropped, i))
    part = part.withColumn("text", F.when(F.size(dropped) > 0, F.array_join(kept, "\n")).otherwise(F.col("text")))
    return whole.unionByName(part).drop("_doc", "_touched")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with one of each group of similar lines left in the whole table."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", F.size("dropped_lines").alias("n_dropped"), "dropped_lines", "text")
