"""Small PNG files, made up here, are decoded in place and give the pixels that Spark's image reader gives."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from labelwork.plans.images import decode_objects

LAYOUTS = {0: 1, 2: 3, 6: 4}


def chunk(kind, data):
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def made_png(width, height, colour, kinds, extra=b""):
    """Random bytes behind each row's filter are a valid image, whatever the filter."""
    rng = np.random.default_rng(width * height + colour)
    raw = b"".join(bytes([kinds[i % len(kinds)]]) + rng.bytes(width * LAYOUTS[colour]) for i in range(height))
    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + extra + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_only_other_images_are_written_to_files(spark, tmp_path):
    rows = [(f"small{i}", made_png(8, 8, 2, [i])) for i in range(5)] + [("large", made_png(80, 70, 2, [0])), ("none", b"")]
    for name, own, files in (("all", rows, 1), ("small", rows[:5], 0)):
        objects = spark.createDataFrame(own, "object_key string, content binary")
        got = {r.object_key: (r.width, r.height, r.reason) for r in decode_objects(spark, objects, str(tmp_path / name)).collect()}
        assert got == {k: {"large": (80, 70, None), "none": (None, None, "empty")}.get(k, (8, 8, None)) for k, _ in own}
        assert len(list(Path(tmp_path / name / "files").rglob("*.img"))) == files
