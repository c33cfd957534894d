"""Language of documents and of the spans inside them.

Words are runs of letters. A word's script leaves only the languages written in
it; character trigrams score those. The best path through a text's words, with
a penalty for each change of language, labels its spans, and the language with
the most letters labels the document.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TRAINING_DOCS = 20_000  # about so many labelled documents are learned from, chosen by a hash
LEAST_DOCS = 2_000  # of each language, or all that it has
SWITCH_PENALTY = 12.0  # in nats: about three or four telling words outweigh it
TRIGRAM_BITS = 16
UNKNOWN = "und"
LABELS = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"

# First code points of script blocks and the script that starts there.
SCRIPT_STARTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
                 (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other indic"), (0x0E00, "thai"),
                 (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
                 (0x1F00, "greek"), (0x2000, "latin"), (0x2E80, "han"), (0x3040, "kana"), (0x3100, "han"),
                 (0xAC00, "hangul"), (0xD7B0, "han"), (0xFB00, "latin"), (0xFB50, "arabic"), (0xFF66, "kana"),
                 (0x10000, "other"), (0x20000, "han")]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: 2 for letters, 1 for marks on letters, else 0; and its script."""
    major = {"L": 2, "M": 1}
    kinds = np.fromiter((major.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)), np.int8, 0x110000)
    starts = [start for start, _ in SCRIPT_STARTS] + [0x110000]
    scripts = np.repeat(np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS], np.int8), np.diff(starts))
    return kinds, scripts


class Words:
    """The words of some texts, with a trigram for each of their letters."""

    def __init__(self, texts: list[str]):
        kinds, scripts = _characters()
        points = np.frombuffer((" " + " ".join(texts) + " ").lower().encode("utf-32-le", "replace"), np.uint32)
        raw = np.fromiter((len(t.lower()) + 1 for t in texts), np.int64, len(texts))
        self.text_start = np.r_[1, 1 + np.cumsum(raw)]
        kind = kinds[points]
        inside = kind > 0
        self.start = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        self.end = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        self.of_text = np.searchsorted(self.start, self.text_start)
        letters = np.flatnonzero(inside)
        values = np.where(inside, points, 0).astype(np.uint64)
        mixed = (values[letters - 1] * np.uint64(0x9E3779B97F4A7C15) + values[letters] * np.uint64(0xC2B2AE3D27D4EB4F)
                 + values[letters + 1] * np.uint64(0x165667B19E3779F9))
        self.trigrams = (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - TRIGRAM_BITS)
        self.first = np.r_[0, np.cumsum(self.end - self.start)][:-1]
        self.script = scripts[points[self.start]]
        n_letters = np.r_[0, np.cumsum(kind == 2)]
        self.has_letter = n_letters[self.text_start[1:] - 1] > n_letters[self.text_start[:-1]]


class LanguageModel:
    """Trigram scores (in nats) and usual scripts of each language."""

    def __init__(self, languages: list[str], trigrams: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        smoothed = trigrams + 0.1
        self.scores = np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)
        self.uses = scripts > 0.01 * scripts.sum(axis=0)

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.start):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.scores[words.trigrams], words.first, axis=0)
        allowed = self.uses[words.script]
        known = allowed.any(axis=1, keepdims=True)
        return np.where(known, np.where(allowed, scores, scores.min(axis=1, keepdims=True) - 50), 0)


def best_paths(scores: np.ndarray, of_text: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on each text's best path; all texts take a step at a time."""
    n_words = np.diff(of_text)
    order = np.argsort(-n_words, kind="stable")
    start, active = of_text[:-1][order], np.searchsorted(-n_words[order], -np.arange(n_words.max(initial=0)))
    came_from = np.zeros(scores.shape, np.int16)
    total = np.zeros((len(order), scores.shape[1]))
    stay = np.arange(scores.shape[1])
    for step, n in enumerate(active):
        at, before = start[:n] + step, total[:n]
        best = before.argmax(axis=1)[:, None]
        switched = np.take_along_axis(before, best, axis=1) - penalty
        came_from[at] = np.where(before >= switched, stay, best)
        total[:n] = np.maximum(before, switched) + scores[at]
    path = np.zeros(len(scores), np.int16)
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        at = start[:active[step]] + step
        path[at] = state[:len(at)]
        state[:len(at)] = came_from[at, state[:len(at)]]
    return path


def _label(texts: list[str | None], model: LanguageModel, penalty: float) -> list[dict]:
    if not model.languages:
        return [{"lang": UNKNOWN, "score": 0.0, "spans": []} for _ in texts]
    words = Words([t or "" for t in texts])
    path = best_paths(model.word_scores(words), words.of_text, penalty)
    length = (words.end - words.start).astype(float)
    rows = []
    for i, (a, b) in enumerate(zip(words.of_text[:-1], words.of_text[1:])):
        if a == b or not words.has_letter[i]:
            rows.append({"lang": UNKNOWN, "score": 0.0, "spans": []})
            continue
        share = np.bincount(path[a:b], length[a:b], minlength=len(model.languages))
        cuts = np.r_[a, a + 1 + np.flatnonzero(np.diff(path[a:b])), b]
        base = words.text_start[i]
        spans = [{"start": int(words.start[x] - base), "end": int(words.end[y - 1] - base),
                  "lang": model.languages[path[x]]} for x, y in zip(cuts[:-1], cuts[1:])]
        rows.append({"lang": model.languages[share.argmax()], "score": float(share.max() / share.sum()),
                     "spans": spans})
    return rows


def learn_languages(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS, least_docs: int = LEAST_DOCS) -> LanguageModel:
    """Learn every ``lang`` of ``labelled`` from its ``text``.

    Rows without a language or a letter teach nothing. About ``max_docs`` rows are
    read, chosen by a hash of ``doc_id`` and ``text``, and more of languages that
    would have fewer than ``least_docs`` among them, so that rare ones are learned
    from a table of any size. The driver gets counts only: at most 65,536 trigrams
    and a few scripts for each language.
    """
    rows = labelled.select(F.col("text").cast("string"), "lang", F.xxhash64("doc_id", "text").alias("hash"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.shiftrightunsigned("hash", 1) / float(1 << 63)  # even from 0 to 1
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min(place).alias("lowest")).collect()
    total = sum(size.n for size in sizes)
    limits = [(size.lang, max(max_docs / total, least_docs / size.n, size.lowest)) for size in sizes]
    limits = labelled.sparkSession.createDataFrame(limits, "lang string, limit double")
    sample = rows.join(F.broadcast(limits), "lang").where(place <= F.col("limit")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                texts = batch.filter(pc.equal(batch.column(0), lang)).column(1).to_pylist()
                for i in range(0, len(texts), 500):
                    words = Words(texts[i:i + 500])
                    for kind, values in ((0, words.trigrams), (1, words.script)):
                        keys, n = np.unique(values.astype(np.int64), return_counts=True)
                        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()),
                                                          "kind": pa.array([kind] * len(keys), pa.int32()),
                                                          "key": keys, "n": n})

    counts = (sample.mapInArrow(count, "lang string, kind int, key long, n long")
              .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    place = counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int)
    tables = []
    for kind, size in ((0, 1 << TRIGRAM_BITS), (1, len(SCRIPTS))):
        table, own = np.zeros((size, len(languages))), (counts["kind"] == kind).to_numpy()
        table[counts["key"].to_numpy(int)[own], place[own]] = counts["n"].to_numpy(float)[own]
        tables.append(table)
    return LanguageModel(languages, *tables)


def label_languages(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """``lang``, ``score`` and ``spans`` of each text.

    ``score`` is the share of the text's letters in spans of ``lang``. Spans hold
    character offsets in the lower-cased text, which has the length of the text
    but for a few letters such as a dotted capital I. A text that is null or has
    no letter gets the language ``und``, a score of 0 and no spans; so does every
    text when no language was learned.
    """
    @F.arrow_udf(LABELS)
    def label(column: pa.Array) -> pa.Array:
        texts, rows, start = column.cast(pa.string()).to_pylist(), [], 0
        while start < len(texts):  # about a million characters at a time
            end, size = start, 0
            while end < len(texts) and (end == start or size < 1_000_000):
                size += len(texts[end] or "")
                end += 1
            rows += _label(texts[start:end], model, penalty)
            start = end
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))]))

    return label(text)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: every fifth by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of those not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    labelled = docs.select("doc_id", label_languages(F.col("text"), model).alias("l"))
    return labelled.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("l.lang").alias("lang_pred"),
                           F.col("l.score").alias("score"))
