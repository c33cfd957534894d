"""Readers for manifest, tokenized CSV and JSON Lines request files; record shaping helpers."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from labelwork.operators.records import project_records, stamp_event_time, stringify_columns
from labelwork.sources.manifest_files import read_label_manifest
from labelwork.sources.request_files import read_requests


def _folder() -> str:
    return tempfile.mkdtemp(prefix="edges-")


def test_read_label_manifest_two_files(spark):
    # Made-up manifests: an empty list, an unknown label, a path repeated and a path under two labels.
    root = _folder()
    with open(os.path.join(root, "a.json"), "w") as f:
        json.dump({"1": ["metadata/0000001.json", "metadata/0000002.json", "metadata/0000001.json"],
                   "2": [], "6": ["metadata/0000009.json"]}, f)
    with open(os.path.join(root, "b.json"), "w") as f:
        json.dump({"2": ["metadata/0000002.json"], "5": ["./sub/metadata/0000005.JSON"]}, f)
    got = sorted((r["label"], r["path"]) for r in read_label_manifest(spark, root).collect())
    assert got == [(1, "metadata/0000001.json"), (1, "metadata/0000002.json"), (2, "metadata/0000002.json"),
                   (5, "./sub/metadata/0000005.JSON")]


def test_read_requests_takes_no_text_from_invalid_json(spark, tmp_path):
    # Bodies made up for the test: single quotes, text after the value, cut off, and a valid one.
    lines = ["{'features': ['x']}", '{"features": ["x"]} tail', '{"features": ["x"', '{"features": ["x", "y"]}']
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{tmp_path}/in")
    assert {r.body: r.text for r in read_requests(spark, f"{tmp_path}/in").collect()} == dict(zip(lines, [None, None, None, "x"]))


def test_read_requests_batch_and_stream(spark):
    # Made-up requests: two texts, an empty list, a line that is not JSON.
    root = _folder()
    src = os.path.join(root, "in")
    os.makedirs(src)
    lines = ['{"features": ["great fit", "ignored"]}', '{"features": []}', "not json",
             '{"features": ["caf\\u00e9 \\"quoted\\""]}']
    with open(os.path.join(src, "r.jsonl"), "w") as f:
        f.write("\n".join(lines) + "\n")
    got = sorted((r["body"], r["text"]) for r in read_requests(spark, src).collect())
    assert got == sorted([(lines[0], "great fit"), (lines[1], None), (lines[2], None), (lines[3], 'café "quoted"')])
    q = (read_requests(spark, src, streaming=True).writeStream.format("memory").queryName("edge_requests")
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("edge_requests").count() == len(lines)


def test_record_shaping(spark):
    df = spark.createDataFrame([(3, [0, 100, 2], 1.5, None), (4, [], None, "x")],
                               "id long, ids array<int>, score double, note string")
    shaped = project_records(df.withColumn("s", F.struct("id", "score")),
                             {"record_id": "id", "token_ids": "ids", "detail": "s"})
    text = stringify_columns(stamp_event_time(shaped, dt.datetime(2021, 6, 3, 14, 5, 0), "iso", "date"))
    assert text.columns == ["record_id", "token_ids", "detail", "date"]
    assert all(t.dataType.simpleString() == "string" for t in text.schema.fields)
    rows = sorted(text.collect(), key=lambda r: r["record_id"])
    assert rows[0]["token_ids"] == "[0, 100, 2]" and rows[1]["token_ids"] == "[]"
    assert json.loads(rows[0]["detail"]) == {"id": 3, "score": 1.5} and json.loads(rows[1]["detail"]) == {"id": 4}
    assert rows[0]["date"] == "2021-06-03T14:05:00Z"
    epoch = stamp_event_time(df, dt.datetime(2021, 6, 3, 14, 5, 0, tzinfo=dt.timezone.utc), "epoch")
    assert epoch.first()["event_time"] == 1622729100.0
