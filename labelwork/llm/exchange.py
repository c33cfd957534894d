"""Moving large numeric columns between tasks as arrays, by hash range.

Spark deals out the rows; each row carries the arrays of one batch that belong
to one part, so billions of numbers cost no row each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS_PER_PARTITION = 4
FILTER_BITS = 23
Arrays = dict[str, np.ndarray]


def count_parts(spark: SparkSession) -> int:
    """Parts that an exchange deals out to, in proportion to the session's shuffle partitions."""
    return PARTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_few_parts(spark: SparkSession) -> int:
    """Parts for what a first exchange has left over, which is little: each of its tasks sends a row to each part."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def part_of(hashes: np.ndarray, n_parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int32)


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which the shuffle compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_planes(data: bytes, dtype: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1).T).view(dtype).ravel()


def _to_bytes(values: np.ndarray) -> bytes:
    """The number of runs of equal values, their lengths and their values; all values if runs are short."""
    start = np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1]
    if 2 * len(start) > len(values):
        return (0).to_bytes(8, "little") + _planes(values)
    length = np.diff(np.r_[start, len(values)]).astype(np.uint32)
    return len(start).to_bytes(8, "little") + _planes(length) + _planes(values[start])


def _from_bytes(parts: list[bytes], dtype: np.dtype) -> np.ndarray:
    arrays = []
    for data in parts:
        if runs := int.from_bytes(data[:8], "little"):
            length = _from_planes(data[8:8 + 4 * runs], np.dtype(np.uint32))
            arrays.append(np.repeat(_from_planes(data[8 + 4 * runs:], dtype), length))
        else:
            arrays.append(_from_planes(data[8:], dtype))
    return np.concatenate(arrays) if arrays else np.zeros(0, dtype)


def deal(hashes: np.ndarray, n_parts: int, arrays: Arrays) -> pa.RecordBatch:
    """One row for each part that gets some of the arrays' elements, by the hash of each."""
    part = part_of(hashes, n_parts)
    order = np.argsort(part.astype(np.uint16) if n_parts <= 1 << 16 else part, kind="stable")
    parts, start = np.unique(part[order], return_index=True)
    stop = np.r_[start[1:], len(order)]
    columns = [pa.array(parts, pa.int32())]
    for values in arrays.values():
        values = values[order]
        columns.append(pa.array([_to_bytes(values[a:b]) for a, b in zip(start, stop)], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["part", *arrays])


def exchange(df: DataFrame, send: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], dtypes: dict[str, type],
             n_parts: int, receive: Callable[[Arrays], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``send`` on each batch of ``df`` and ``receive`` on all that was dealt to a part.

    ``send`` yields results of :func:`deal` whose arrays have the given types.
    """
    def send_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from send(batch)

    def receive_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs: dict[str, list[bytes]] = {name: [] for name in dtypes}
        for batch in batches:
            for name, own in blobs.items():
                own += batch.column(name).to_pylist()
        if blobs[next(iter(blobs))]:
            yield from receive({name: _from_bytes(blobs.pop(name), np.dtype(t)) for name, t in dtypes.items()})

    sent = df.mapInArrow(send_all, ", ".join(["part int", *(f"{name} binary" for name in dtypes)]))
    return sent.repartitionById(n_parts, F.col("part")).mapInArrow(receive_all, schema)


def may_be_in(key: Column, keys: DataFrame, bits: int = FILTER_BITS) -> Column:
    """False only where the long ``key`` is surely not in the one column of ``keys``.

    The driver gets a bit table of fixed size (a megabyte) however many keys
    there are. Use it ahead of a join, to shuffle fewer rows; nulls are not in.
    """
    spot = F.shiftrightunsigned(F.xxhash64(keys.columns[0]), 64 - bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 32).cast("int"))
    words = (keys.select(F.shiftright(spot, 5).alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << (bits - 5), np.uint32)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        at = hashes.to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - bits)
        return pa.array((table[at >> np.uint64(5)] >> (at % np.uint64(32)).astype(np.uint32)) & np.uint32(1) == 1)

    return key.isNotNull() & test(F.xxhash64(key))
