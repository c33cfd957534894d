"""Serving load by model, counted as requests arrive: how many per hour, and in the busiest minute.

The stream counts each request once, in the minute of its own time, however late or often it is
delivered. Spark keeps the ids seen and the counts by minute as state in the checkpoint, and
after each micro-batch the minutes that changed are written with their new counts to that
batch's folder. A batch that is replayed after a failure overwrites its folder. The newest count
of a minute is the right one, so stops and restarts neither lose nor repeat requests.

No watermark is set, as it would drop late requests; the state lives in RocksDB on disk and grows with the requests.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.operators.requests import parse_deliveries, route_to_models
from labelwork.session import new_run_folder
from labelwork.streaming.score_stream import ROCKSDB_PROVIDER, read_request_stream
from labelwork.tables import table_path

COUNT_SCHEMA = "target string, minute timestamp, n_requests bigint"


def served_requests(requests: DataFrame) -> DataFrame:
    """``(request_id, target, received_at)`` of deliveries that a model serves; works on streams and tables."""
    routed = route_to_models(parse_deliveries(requests), keep=["received_at"])
    return routed.where(F.col("reason").isNull()).select("request_id", "target", "received_at")


def start_load_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start counting the requests under ``source``; a restart with the same ``checkpoint`` goes on where it stopped.

    The session's state store is set to RocksDB. Without ``available_now`` the stream runs on, every ten seconds.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    once = served_requests(read_request_stream(spark, source, max_files_per_trigger)).dropDuplicates(["request_id"])
    minutes = once.groupBy("target", F.date_trunc("minute", "received_at").alias("minute")).agg(F.count("*").alias("n_requests"))

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = minutes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_load(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests of each model and hour so far, and those of its busiest minute."""
    try:
        written = spark.read.schema(f"{COUNT_SCHEMA}, batch_id bigint").option("basePath", out_dir).parquet(out_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # nothing has been read yet
            raise
        written = spark.createDataFrame([], f"{COUNT_SCHEMA}, batch_id bigint")
    newest = written.groupBy("target", "minute").agg(F.max_by("n_requests", "batch_id").alias("n_requests"))
    return newest.groupBy("target", F.date_trunc("hour", "minute").alias("hour_start")).agg(
        F.sum("n_requests").alias("n_requests"), F.max("n_requests").alias("peak_minute_requests"))


def serving_load_stream(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Count all of ``score_requests`` as a stream, stop, restart, and return the load by model and hour."""
    out = new_run_folder(spark, "serving-load")
    for _ in range(runs):
        start_load_stream(spark, table_path(root, "score_requests"), f"{out}/minutes", f"{out}/checkpoint").awaitTermination()
    return read_load(spark, f"{out}/minutes")


SERVING_LOAD_SQL = r"""
WITH one AS (
    SELECT request_id, any_value(received_at) AS arrived, any_value(content_type) AS type, any_value(model_name) AS model,
           any_value(CASE WHEN json_valid(body) THEN body END) AS body
    FROM score_requests GROUP BY request_id),
named AS (
    SELECT arrived, coalesce(json_extract_string(body, '$.containerhostname'), model) AS target,
           coalesce(json_type(body, '$.features') = 'ARRAY', false) AS has_features,
           json_array_length(body, '$.features') > 0 AS has_text,
           json_exists(body, '$.s3_bucket') AND json_exists(body, '$.s3_key') AS is_object
    FROM one WHERE type IN ('application/json', 'application/jsonlines') AND body IS NOT NULL),
minutes AS (
    SELECT target, date_trunc('minute', arrived) AS minute, count(*) AS n FROM named
    WHERE (has_features AND has_text AND target = 'bert-sentiment')
       OR (NOT has_features AND is_object AND target IN ('resnet50', 'efficientnet-b0', 'vit-b16'))
    GROUP BY ALL)
SELECT target, date_trunc('hour', minute) AS hour_start, CAST(sum(n) AS BIGINT) AS n_requests, max(n) AS peak_minute_requests
FROM minutes GROUP BY ALL
"""
