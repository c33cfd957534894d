"""Packing documents into training sequences by harmonic classes.

A piece of ``n`` tokens belongs to class ``k`` when ``k`` but not ``k + 1`` such
pieces fit a sequence, and every sequence of class ``k`` takes exactly ``k``
pieces. A piece is first cut to the largest length of which ``k + 1`` fill a
sequence; its rest is classed in the same way. Every task fills its own
sequences, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.llm.tokenizing import byte_bpe, tokenizer_file

CAPACITY = 2048
CLASSES = 16  # pieces shorter than a 16th of a sequence share one class
END_ID = 1
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def cut_lengths(n_tokens: int, capacity: int, classes: int = CLASSES) -> list[int]:
    """Lengths of the pieces of a document, in order."""
    pieces, rest = [capacity] * (n_tokens // capacity), n_tokens % capacity
    while rest:
        k = capacity // rest
        take = rest if k >= classes or rest == capacity // k else capacity // (k + 1)
        pieces.append(take)
        rest -= take
    return pieces


class _Bins:
    """The open sequences of one task: at most ``classes`` of them."""

    def __init__(self, capacity: int, classes: int, first_id: int):
        self.capacity, self.classes, self.next_id = capacity, classes, first_id
        self.open: dict[int, list[tuple]] = {}
        self.small: list[tuple] = []
        self.small_size = 0
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, piece: tuple) -> None:
        k = self.capacity // len(piece[2])
        if k >= self.classes:
            self.add_small(piece)
            return
        pieces = self.open.setdefault(k, [])
        pieces.append(piece)
        if len(pieces) == k:
            self.close(self.open.pop(k))

    def add_small(self, piece: tuple) -> None:
        """Fill one sequence to its end, cutting the piece that crosses it."""
        doc_id, start, ids, doc_tokens = piece
        while len(ids):
            part = ids[:self.capacity - self.small_size]
            self.small.append((doc_id, start, part, doc_tokens))
            self.small_size += len(part)
            start, ids = start + len(part), ids[len(part):]
            if self.small_size == self.capacity:
                self.close(self.small)
                self.small, self.small_size = [], 0

    def finish(self) -> None:
        """Join the sequences still open, so that a task leaves one unfilled sequence at most."""
        for k in sorted(self.open):
            for piece in self.open[k]:
                self.add_small(piece)
        self.open = {}
        if self.small:
            self.close(self.small)

    def take_rows(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, classes: int = CLASSES,
                   end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document's ids end with ``end_id``, and each id lies in exactly one piece.
    ``ids`` holds little-endian unsigned 32-bit ids, ``start`` counts the
    document's ids before the piece, and ``offset`` the sequence's. A null or
    empty text is a document of its end id alone. Repeated rows are packed as
    often as they occur, a null ``doc_id`` stays null, and no documents give no
    rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer_path)
        bins = _Bins(capacity, classes, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = batch.slice(i, 256)
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                    start = 0
                    for length in cut_lengths(len(ids), capacity, classes):
                        bins.add((doc_id, start, ids[start:start + length], len(ids)))
                        start += length
                yield bins.take_rows()
        bins.finish()
        yield bins.take_rows()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of the ``documents`` table goes, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
