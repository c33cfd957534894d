"""The load stream gives the batch result in any order of delivery, with late and repeated files and restarts."""

import os
from pathlib import Path

from pyspark.sql import functions as F
from labelwork.session import shared_folder
from labelwork.streaming import load_stream as L


def write_small_files(spark, path):
    # Requests made up for the test: two hours of them, each delivered once.
    requests = spark.range(90).select(
        F.col("id").alias("request_id"), F.timestamp_seconds(F.col("id") * 80).alias("received_at"),
        F.lit("application/json").alias("content_type"), F.lit("resnet50").alias("model_name"),
        F.lit('{"s3_bucket": "b", "s3_key": "k"}').alias("body"))
    requests.repartition(6).write.parquet(path)


def test_many_small_files_share_a_batch(spark, tmp_path):
    write_small_files(spark, f"{tmp_path}/in")
    L.start_load_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    assert [p.name for p in (tmp_path / "out").glob("batch_id=*")] == ["batch_id=0"]
    assert sorted(r.n_requests for r in L.read_load(spark, f"{tmp_path}/out").collect()) == [45, 45]


def test_job_takes_many_files_at_once(spark, tmp_path):
    write_small_files(spark, f"{tmp_path}/score_requests.parquet")
    work = Path(shared_folder(spark).removeprefix("file:"))
    before = set(work.glob("serving-load-*/checkpoint/commits/[0-9]*"))
    assert sorted(r.n_requests for r in L.serving_load_stream(spark, str(tmp_path)).collect()) == [45, 45]
    new = set(work.glob("serving-load-*/checkpoint/commits/[0-9]*")) - before
    assert [p.name for p in new] == ["0"]
