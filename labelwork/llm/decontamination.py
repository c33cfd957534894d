"""Benchmark passages in training documents.

Every window of a benchmark item is looked up by its rarest shingle, as judged
by counts over all documents: a document without it cannot hold the window.
Where that shingle occurs, its place in the window fixes where the window would
start; the words there are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.llm.word_hashes import hash_windows, hash_words
from labelwork.session import new_run_folder

WINDOW = 13
SHINGLE = 3
BLOCK_WORDS = 2_000_000  # benchmark words looked up in one pass over the documents (about 250 MB in a task)
MATCH = "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().translate(_WORD_BYTES).split()


class TextWords:
    """Word hashes of several texts in a row, and where each text starts."""

    def __init__(self, texts: list[str | None]):
        words = [split_words(t) for t in texts]
        self.border = np.r_[0, np.cumsum([len(w) for w in words])].astype(np.int64)
        self.hashes = hash_words([w for ws in words for w in ws])


def _lookup(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``values`` that occur in the sorted ``keys``, and their first places there."""
    if not len(keys) or not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits = np.zeros(1 << 22, bool)  # most values are turned down here, without a search
    bits[keys >> np.uint64(42)] = True
    at = np.flatnonzero(bits[values >> np.uint64(42)])
    place = np.minimum(np.searchsorted(keys, values[at]), len(keys) - 1)
    found = keys[place] == values[at]
    return at[found], place[found]


@dataclass
class ItemWindows:
    """Distinct windows of one length, sorted by their rarest shingle."""

    shingle: int
    words: np.ndarray  # one row of word hashes for each window
    key: np.ndarray
    key_place: np.ndarray
    items: list[list[str]]

    def find(self, text: TextWords) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of all occurrences inside single texts, and their windows."""
        at, place = _lookup(self.key, hash_windows(text.hashes, self.shingle))
        n = np.searchsorted(self.key, self.key[place], side="right") - place
        starts, windows = [], []
        for i in range(0, len(at), 100_000):
            some = n[i:i + 100_000]
            window = np.repeat(place[i:i + 100_000], some) + np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
            start = np.repeat(at[i:i + 100_000], some) - self.key_place[window]
            end_of_text = text.border[np.searchsorted(text.border, np.repeat(at[i:i + 100_000], some), side="right")]
            begin_of_text = text.border[np.searchsorted(text.border, np.repeat(at[i:i + 100_000], some), side="right") - 1]
            inside = (start >= begin_of_text) & (start + self.words.shape[1] <= end_of_text)
            start, window = start[inside], window[inside]
            for k in range(self.words.shape[1]):
                same = text.hashes[start + k] == self.words[window, k]
                start, window = start[same], window[same]
            starts.append(start)
            windows.append(window)
        return (np.concatenate(starts), np.concatenate(windows)) if starts else (at, place)


def _item_windows(items: list[tuple[str, str]], window: int) -> dict[int, tuple[np.ndarray, list[list[str]]]]:
    """Distinct windows by length: word hashes and the items that hold them."""
    found: dict[int, dict[bytes, set]] = {}
    for item_id, text in items:
        hashes = hash_words(split_words(text))
        size = min(window, len(hashes))
        for i in range(len(hashes) - size + 1 if size else 0):
            found.setdefault(size, {}).setdefault(hashes[i:i + size].tobytes(), set()).add(str(item_id))
    return {size: (np.frombuffer(b"".join(w), np.uint64).reshape(-1, size), [sorted(s) for s in w.values()])
            for size, w in found.items()}


def _count_shingles(docs: DataFrame, keys: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each of the given shingles occurs in all documents, by shingle size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(k), np.int64) for size, k in keys.items()}
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                text = TextWords(batch.column(0).slice(i, 1000).to_pylist())
                for size, k in keys.items():
                    totals[size] += np.bincount(_lookup(k, hash_windows(text.hashes, size))[1], minlength=len(k))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"size": np.full(len(seen), size, np.int32), "place": seen, "n": total[seen]})

    counts = (docs.select(F.col("text").cast("string")).mapInArrow(count, "size int, place long, n long")
              .groupBy("size", "place").agg(F.sum("n").alias("n")).toPandas())
    out = {size: np.zeros(len(k), np.int64) for size, k in keys.items()}
    for size, rows in counts.groupby("size"):
        out[size][rows["place"].to_numpy()] = rows["n"].to_numpy()
    return out


def index_items(docs: DataFrame, items: list[tuple[str, str]], window: int = WINDOW,
                shingle: int = SHINGLE) -> list[ItemWindows]:
    """Windows of the items, each under the shingle that is rarest in ``docs``."""
    windows = _item_windows(items, window)
    shingles = {size: np.stack([hash_windows(row, min(shingle, size)) for row in words])
                for size, (words, _) in windows.items()}
    keys: dict[int, np.ndarray] = {}
    for size, rows in shingles.items():
        k = min(shingle, size)
        keys[k] = np.unique(np.r_[keys.get(k, np.zeros(0, np.uint64)), rows.ravel()])
    counts = _count_shingles(docs, keys)
    index = []
    for size, (words, of_items) in windows.items():
        k = min(shingle, size)
        place = counts[k][np.searchsorted(keys[k], shingles[size])].argmin(axis=1)
        key = shingles[size][np.arange(len(words)), place]
        order = np.argsort(key, kind="stable")
        index.append(ItemWindows(k, words[order], key[order], place[order], [of_items[i] for i in order]))
    return index


def match_items(text: Column, index: list[ItemWindows]) -> Column:
    """For each text its word count, the words inside any item window, and the items found."""
    @F.arrow_udf(MATCH)
    def match(column: pa.Array) -> pa.Array:
        rows = []
        for i in range(0, len(column), 1000):
            text = TextWords(column.slice(i, 1000).cast(pa.string()).to_pylist())
            covered = np.zeros(len(text.hashes) + 1, np.int32)
            items: dict[int, set] = {}
            for part in index:
                start, window = part.find(text)
                np.add.at(covered, start, 1)
                np.add.at(covered, start + part.words.shape[1], -1)
                for doc, w in set(zip((np.searchsorted(text.border, start, side="right") - 1).tolist(), window.tolist())):
                    items.setdefault(doc, set()).update(part.items[w])
            hit = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
            cuts = np.searchsorted(hit, text.border)
            rows += [{"n_words": int(b - a), "hit_words": hit[x:y] - a, "item_ids": sorted(items.get(d, ()))}
                     for d, (a, b, x, y) in enumerate(zip(text.border, text.border[1:], cuts, cuts[1:]))]
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())),
                                         ("item_ids", pa.list_(pa.string()))]))

    return match(text)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            shingle: int = SHINGLE, name: str = "passages") -> DataFrame:
    """``docs`` with a column ``name``: word count, positions of contaminated words, and items found.

    ``docs`` needs a ``text``, ``benchmark`` an ``item_id`` and a ``text``. An item
    of fewer than ``window`` words is one window; null texts and texts without
    words hold and match nothing. Repeated items are one item, repeated documents
    each get their row. The benchmark is read in blocks of about ``BLOCK_WORDS``
    words, one pass over the documents each, so that no task holds more.
    """
    sized = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"),
                             (F.length("text") / 2 + 1).alias("n")).where("item_id is not null and text is not null")
    n_blocks = int((sized.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS) + 1
    found = docs
    for block in range(n_blocks):
        own = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        index = index_items(docs, [(r.item_id, r.text) for r in own.collect()], window, shingle)
        now = match_items(F.col("text"), index)
        if block == 0:
            found = found.withColumn(name, now)
        else:
            folder = new_run_folder(docs.sparkSession, "benchmark-block")
            found.write.parquet(folder)
            before = docs.sparkSession.read.parquet(folder).withColumn("_now", now)
            found = before.withColumn(name, F.struct(
                F.col(f"{name}.n_words").alias("n_words"),
                F.array_union(f"{name}.hit_words", "_now.hit_words").alias("hit_words"),
                F.array_union(f"{name}.item_ids", "_now.item_ids").alias("item_ids"))).drop("_now")
    return found


def is_contaminated(passages: Column) -> Column:
    """Whether benchmark passages make up a twentieth of the words or more."""
    n_hit = F.size(passages["hit_words"])
    return (n_hit > 0) & (20 * n_hit >= passages["n_words"])


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    p = F.col("passages")
    return found.select("doc_id", p["n_words"].alias("n_words"), F.size(p["hit_words"]).cast("long").alias("n_hit"),
                        F.size(p["item_ids"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(p["item_ids"]), ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated(p).alias("contaminated"))
