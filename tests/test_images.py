"""PNG checks, payload encoding, manifest paths and image folders on images built here."""

import base64
import struct
import zlib

from pyspark.sql import functions as F
from labelwork.plans.images import decode_objects


def png(width, height, color_type, channels):
    """A tiny valid PNG made up for the test."""
    raw = b"".join(b"\x00" + bytes(range(width * channels)) for _ in range(height))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    ihdr = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw))
            + chunk(b"IEND", b""))


def jpeg(spark, width, height):
    """A black JPEG made up for the test."""
    jvm = spark.sparkContext._jvm
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(jvm.java.awt.image.BufferedImage(width, height, 1), "jpg", out)
    return bytes(out.toByteArray())


def test_decoded_objects(spark, tmp_path):
    good, photo = png(8, 6, 2, 3), jpeg(spark, 40, 30)
    rows = [("rgb.jpg", good), ("grey.png", png(8, 8, 0, 1)), ("alpha", png(8, 8, 6, 4)), ("grey alpha", png(8, 8, 4, 2)),
            ("photo.png", photo), ("cut photo", photo[:-30]), ("start", good[:20]), ("zeroed", good[:41] + bytes(len(good) - 53) + good[-12:]),
            ("null", None), ("cut.jpg", good[:-20]), ("text.jpg", b"not an image: upload"), ("empty.jpg", b"")]
    df = spark.createDataFrame(rows, "object_key string, content binary")
    got = {r["object_key"]: tuple(r)[1:] for r in decode_objects(spark, df, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    assert got["grey alpha"] == (8, 8, 4, True, None)
    assert got["photo.png"] == (40, 30, 3, True, None)
    assert got["cut photo"] == got["start"] == (None, None, None, False, "truncated")
    assert got["zeroed"] == (None, None, None, False, "not_image")
    assert got["null"] == (None, None, None, False, "empty")
    assert got["rgb.jpg"] == (8, 6, 3, True, None)
    assert got["grey.png"] == (8, 8, 1, True, None)
    assert got["alpha"] == (8, 8, 4, True, None)
    assert got["cut.jpg"] == (None, None, None, False, "truncated")
    assert got["text.jpg"] == (None, None, None, False, "not_image")
    assert got["empty.jpg"] == (None, None, None, False, "empty")
