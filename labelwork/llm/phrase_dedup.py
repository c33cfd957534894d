"""Removing passages that an earlier document already has.

Hashes of all 13-word windows are brought together to find those that recur,
and in which document each first stands. Neighbouring windows join into
passages, whose words are taken from that first document. The passages are
compiled into Aho-Corasick automata, one or more for each shard of documents
that they concern, and the shard's documents are streamed through them. Only
words that an automaton finds are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.llm.exchange import Arrays, count_few_parts, count_parts, deal, exchange, may_be_in, part_of
from labelwork.llm.word_hashes import hash_windows, hash_words, mix
from labelwork.session import new_run_folder

WINDOW = 13
AUTOMATON_CHARS = 1_000_000  # characters of passages compiled at a time (about 70 MB)
STRETCH_WORDS, STRETCH_SHARDS = 1_000, 256  # passages cut from one copy of a text start in so many words, for so many shards
BATCH_CHARS = 4_000_000  # of passages that a task hands on at a time
CLEANED = "struct<n_words: long, n_removed: long, kept_text: string>"


def _shard_of(doc_id: np.ndarray, n_parts: int) -> np.ndarray:
    return part_of(mix(doc_id.view(np.uint64)), n_parts)


def recurring_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, shard, source, start, n_words)``: passages of ``doc_id`` that a smaller ``source`` has at ``start``."""
    n_parts, few_parts = count_parts(docs.sparkSession), count_few_parts(docs.sparkSession)

    def send(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i in range(0, batch.num_rows, 1000):
            rows = batch.slice(i, 1000)
            windows = [hash_windows(hash_words(t.encode("utf-8", "replace").split()), window)
                       for t in rows.column(1).to_pylist()]
            n = np.array([len(w) for w in windows])
            hashes = np.concatenate(windows)
            if len(hashes):
                place = np.arange(len(hashes)) - np.repeat(np.cumsum(n) - n, n)
                yield deal(hashes, n_parts, {"hash": hashes, "doc_id": np.repeat(rows.column(0).to_numpy(), n),
                                             "place": place.astype(np.int32)})

    def keep_later(got: Arrays) -> Iterator[pa.RecordBatch]:
        order = np.argsort(got["hash"])
        hashes = got["hash"][order]
        same = hashes[1:] == hashes[:-1]
        order = order[np.r_[same, False] | np.r_[False, same]]
        hashes, doc_id, place = (got[c][order] for c in ("hash", "doc_id", "place"))
        order = np.lexsort((place, doc_id, hashes))
        hashes, doc_id, place = hashes[order], doc_id[order], place[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
        first = np.repeat(first, np.diff(np.r_[first, len(hashes)]))
        later = doc_id > doc_id[first]
        yield deal(mix(doc_id[later].view(np.uint64)), few_parts, {
            "doc_id": doc_id[later], "place": place[later], "source": doc_id[first][later], "start": place[first][later]})

    def join_windows(got: Arrays) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((got["place"], got["doc_id"]))
        doc_id, place, source, start = (got[c][order] for c in ("doc_id", "place", "source", "start"))
        goes_on = (np.diff(doc_id) == 0) & (np.diff(place) == 1) & (np.diff(source) == 0) & (np.diff(start) == 1)
        cut = np.flatnonzero(np.r_[True, ~goes_on][:len(doc_id)])
        n_words = np.diff(np.r_[cut, len(doc_id)]) + window - 1
        yield pa.RecordBatch.from_pydict({"doc_id": doc_id[cut], "shard": _shard_of(doc_id[cut], n_parts),
                                          "source": source[cut], "start": start[cut], "n_words": n_words.astype(np.int32)})

    types = {"doc_id": np.int64, "place": np.int32}
    later = exchange(docs.where("doc_id is not null and text is not null").select("doc_id", "text"), send,
                     {"hash": np.uint64} | types, n_parts, keep_later,
                     "part int, doc_id binary, place binary, source binary, start binary")
    return exchange(later, lambda batch: iter([batch]), types | {"source": np.int64, "start": np.int32}, few_parts,
                    join_windows, "doc_id long, shard int, source long, start int, n_words int")


def _passage_texts(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``(shard, source, passage)``: the words of each passage as its source has them.

    A source's text is sent once for all passages that start in the same stretch of it, not once for each.
    """
    stretch = [F.expr(f"start div {STRETCH_WORDS}").alias("stretch"), F.expr(f"shard div {STRETCH_SHARDS}").alias("shards")]
    cuts = (passages.select("shard", "source", "start", "n_words").distinct()
            .groupBy("source", *stretch).agg(F.collect_list(F.struct("shard", "start", "n_words")).alias("cuts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, sources, out, size = [], [], [], 0
            for i in range(batch.num_rows):
                source, text, cuts = (batch.column(c)[i].as_py() for c in ("source", "text", "cuts"))
                words = text.encode("utf-8", "replace").split()
                for own in cuts:
                    if own["start"] + own["n_words"] > len(words):
                        continue  # cut from another text with the same id
                    shards.append(own["shard"])
                    sources.append(source)
                    out.append(b" ".join(words[own["start"]:own["start"] + own["n_words"]]).decode())
                    size += len(out[-1])
                    if size > BATCH_CHARS:
                        yield passage_batch(shards, sources, out)
                        shards, sources, out, size = [], [], [], 0
            yield passage_batch(shards, sources, out)

    def passage_batch(shards: list[int], sources: list[int], out: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), pa.array(sources, pa.int64()), pa.array(out, pa.string())],
                                          names=["shard", "source", "passage"])

    sources = docs.where("text is not null").where(may_be_in(F.col("doc_id"), cuts.select("source")))
    return (sources.join(cuts, sources["doc_id"] == cuts["source"]).select("source", "text", "cuts")
            .mapInArrow(cut, "shard int, source long, passage string"))


def find_passages(texts: list[tuple[int, list[str]]], passages: list[tuple[str, int]], window: int = WINDOW,
                  automaton_chars: int = AUTOMATON_CHARS) -> list[np.ndarray]:
    """For each ``(doc_id, words)`` which words lie in a passage of a smaller document."""
    removed = [np.zeros(len(words) + 1, np.int32) for _, words in texts]
    joined = [f" {' '.join(words)} " for _, words in texts]
    starts = [np.cumsum([1, *(len(w) + 1 for w in words)]) for _, words in texts]
    at = 0
    while at < len(passages):
        automaton, size = ahocorasick.Automaton(), 0
        while at < len(passages) and size < automaton_chars:
            passage, source = passages[at]
            key = f" {passage} "
            automaton.add_word(key, (len(key) - 2, min(source, automaton.get(key, (0, source))[1])))
            at, size = at + 1, size + len(key)
        automaton.make_automaton()
        for (doc_id, _), text, start, covered in zip(texts, joined, starts, removed):
            for end, (length, source) in automaton.iter(text):
                if source < doc_id:
                    first, last = np.searchsorted(start, (end - length, end + 1))
                    covered[first] += 1
                    covered[last] -= 1
    return [np.cumsum(covered[:-1]) > 0 for covered in removed]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` for every row of ``docs``.

    A word goes when it lies in ``window`` words in a row that also stand in a
    document with a smaller ``doc_id``; rows with equal ids are not earlier than each
    other. What recurs is judged on the given texts, not on what is left of them.
    Words are separated by ASCII white space and compared as they are; the kept
    ones are joined by one space. A null text has no words. A row with a null
    ``doc_id`` is kept whole and is no one's source. Other columns are ignored.
    """
    spark, n_parts = docs.sparkSession, count_parts(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    folder = new_run_folder(spark, "passages")
    recurring_passages(docs, window).write.parquet(folder)
    passages = spark.read.parquet(folder)
    touched = F.coalesce(may_be_in(F.col("doc_id"), passages.select("doc_id")), F.lit(False))

    @F.arrow_udf("int")
    def shard(doc_id: pa.Array) -> pa.Array:
        return pa.array(_shard_of(doc_id.to_numpy(zero_copy_only=False).astype(np.int64), n_parts), pa.int32())

    @F.arrow_udf(CLEANED)
    def keep_all(column: pa.Array) -> pa.Array:
        words = [(t or "").encode("utf-8", "replace").split() for t in column.to_pylist()]
        n = pa.array([len(w) for w in words], pa.int64())
        return pa.StructArray.from_arrays([n, pa.array([0] * len(words), pa.int64()),
                                           pa.array([b" ".join(w).decode() for w in words], pa.string())],
                                          names=["n_words", "n_removed", "kept_text"])

    def clean(own: pa.Table, known: pa.Table) -> pa.Table:
        texts = [(d, [w.decode() for w in (t or "").encode("utf-8", "replace").split()])
                 for d, t in zip(own["doc_id"].to_pylist(), own["text"].to_pylist())]
        gone = find_passages(texts, list(zip(known["passage"].to_pylist(), known["source"].to_pylist())), window)
        kept = [" ".join(w for w, g in zip(words, out) if not g) for (_, words), out in zip(texts, gone)]
        return pa.table({"doc_id": own["doc_id"], "n_words": pa.array([len(w) for _, w in texts], pa.int64()),
                         "n_removed": pa.array([int(g.sum()) for g in gone], pa.int64()), "kept_text": pa.array(kept, pa.string())})

    flagged = docs.withColumn("_touched", touched)
    whole = flagged.where("not _touched").select("doc_id", keep_all(F.col("text")).alias("c")).select("doc_id", "c.*")
    parts = flagged.where("_touched").select("doc_id", "text", shard(F.col("doc_id")).alias("shard"))
    texts = _passage_texts(docs, passages)
    cleaned = parts.groupBy("shard").cogroup(texts.groupBy("shard")).applyInArrow(
        clean, "doc_id long, n_words long, n_removed long, kept_text string")
    return whole.unionByName(cleaned)


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document earlier documents already have, and a checksum of the rest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
