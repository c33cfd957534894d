"""Image jobs: manifest to a split image table, stored objects to checks, payloads and tensors."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelwork.functions.paths import base_name
from labelwork.operators.images import (
    describe_images, encode_image_payloads, images_to_tensors, outer_bytes, small_images, tensor_summary, write_tensors,
)
from labelwork.operators.manifest import BIN_COUNT_LABELS, manifest_pairs, with_object_keys, with_target_paths
from labelwork.operators.ranking import sorted_ids
from labelwork.operators.sampling import holdout_split, index_classes
from labelwork.session import new_run_folder
from labelwork.sources.feature_table import create_feature_table, ingest_features, read_features
from labelwork.sources.images import decode_images, read_image_folder, write_image_folder
from labelwork.sources.sinks import write_splits
from labelwork.tables import read_table

log = logging.getLogger(__name__)

IMAGE_SPLIT_NAMES = ("train", "valid", "test")
N_LABELS = len(BIN_COUNT_LABELS)

IMAGE_FEATURE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("event_time", T.DoubleType()),
    T.StructField("s3_path", T.StringType()), T.StructField("label", T.IntegerType()),
    T.StructField("ds_type", T.StringType()), T.StructField("class_index", T.IntegerType()),
    T.StructField("target_path", T.StringType()),
])


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return manifest_pairs(read_table(spark, root, "manifest_lists"))


def _objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_objects")


def label_manifest_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct (label, path) of label keys 1 to 5."""
    return _pairs(spark, root).select("label", "path")


def manifest_object_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each manifest pair with the object key of its image."""
    return with_object_keys(_pairs(spark, root)).select("label", "path", "s3_path")


def image_split_counts(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Images per split and label in the stratified 90/5/5 holdout."""
    split = holdout_split(_pairs(spark, root), "label", ["label", "path"], seed=seed, holdout=0.1,
                          test_share=0.5, split_col="ds_type", names=IMAGE_SPLIT_NAMES, n_classes_bound=N_LABELS)
    return split.groupBy("ds_type", "label").agg(F.count(F.lit(1)).alias("n_rows"))


def image_class_index(spark: SparkSession, root: str) -> DataFrame:
    """The class dictionary: label, class_index and image count."""
    return index_classes(_pairs(spark, root), "label").select(
        "label", "class_index", F.col("n").alias("n_images"))


def prepare_manifest(pairs: DataFrame, seed: int = 42, event_time: float | None = None) -> DataFrame:
    """Lazy-free plan of the manifest job: ids, split, class index, event time, target path.

    Ids rank (label, path) with a range sort (checkpointed once); the class
    dictionary has one row per distinct label, a count the manifest does not
    bound, so adaptive execution broadcasts it after measuring it.
    """
    at = event_time if event_time is not None else dt.datetime.now(dt.timezone.utc).timestamp()
    keyed = with_object_keys(pairs)
    ided = sorted_ids(keyed, ["label", "path"], "id")
    split = holdout_split(ided, "label", ["id"], seed=seed, holdout=0.1, test_share=0.5, split_col="ds_type",
                          names=IMAGE_SPLIT_NAMES, n_classes_bound=N_LABELS)
    classes = index_classes(pairs, "label").select("label", "class_index")
    out = split.join(classes, "label").withColumn("event_time", F.lit(float(at)))
    return with_target_paths(out).select("id", "event_time", "s3_path", "label", "ds_type", "class_index",
                                         "target_path")


def run_manifest_preparation(spark: SparkSession, manifest: DataFrame, out_dir: str, seed: int = 42,
                             event_time: float | None = None) -> dict[str, str]:
    """The whole manifest job: table once as Parquet, CSV split folders, feature-table append, counts."""
    paths = {"prepared": f"{out_dir}/prepared", "splits": f"{out_dir}/splits",
             "features": f"{out_dir}/feature_table"}
    prepare_manifest(manifest_pairs(manifest), seed, event_time).write.mode("overwrite").parquet(paths["prepared"])
    prepared = spark.read.parquet(paths["prepared"])
    write_splits(prepared, paths["splits"], fmt="csv", split_col="ds_type")
    table = create_feature_table(spark, paths["features"], IMAGE_FEATURE_SCHEMA, "id", "event_time",
                                 partition_by=["ds_type"])
    ingest_features(table, prepared)
    for row in prepared.groupBy("label").count().orderBy("label").collect():
        log.info("manifest images: label=%s rows=%s", row["label"], row["count"])
    return paths


def prepare_image_manifest(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Run the manifest job and return the prepared image table."""
    out = new_run_folder(spark, "prepare-manifest")
    paths = run_manifest_preparation(spark, read_table(spark, root, "manifest_lists"), out, seed)
    return spark.read.parquet(paths["prepared"])


def prepared_image_features(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    """Run the manifest job and read its feature table back (newest record per id)."""
    out = new_run_folder(spark, "manifest-features")
    paths = run_manifest_preparation(spark, read_table(spark, root, "manifest_lists"), out)
    table = create_feature_table(spark, paths["features"])
    return read_features(spark, table, split=split, split_col="ds_type")


def attach_image_objects(spark: SparkSession, root: str) -> DataFrame:
    """Each manifest pair with its stored object's bucket and size, or 'missing_object'."""
    pairs = with_object_keys(_pairs(spark, root))
    objects = _objects(spark, root).select(F.col("object_key").alias("s3_path"), "bucket", "size_bytes")
    joined = pairs.join(objects, "s3_path", "left")
    return joined.select("label", "path", "s3_path", "bucket", "size_bytes",
                         F.when(F.col("bucket").isNotNull(), F.lit("ok")).otherwise(F.lit("missing_object"))
                         .alias("status"))


def with_file_names(objects: DataFrame, by: str = "object_key") -> DataFrame:
    """``objects`` with a file name made of a hash of ``by`` and the content as ``target_path``, spread over 256 folders."""
    name = F.sha2(F.concat(F.coalesce(F.col(by), F.lit("")).cast("binary"), F.unhex(F.md5("content"))), 256)
    return objects.withColumn("target_path", F.concat(F.substring(name, 1, 2), F.lit("/"), name, F.lit(".img")))


def write_objects(objects: DataFrame, folder: str, by: str = "object_key") -> DataFrame:
    """Write every object that has bytes to ``folder``, named by :func:`with_file_names`.

    Returns ``objects`` with each file's name as ``target_path``, read in place:
    no content is shuffled.
    """
    named = with_file_names(objects, by)
    (write_image_folder(named.where(F.length("content") > 0), f"{folder}/files")
     .write.parquet(f"{folder}/written"))
    return named


def decode_image_objects(spark: SparkSession, root: str) -> DataFrame:
    """Size and channels of every stored object; broken ones quarantined with a reason."""
    folder = new_run_folder(spark, "decode-images")
    return decode_objects(spark, _objects(spark, root), folder)


def decode_objects(spark: SparkSession, objects: DataFrame, folder: str) -> DataFrame:
    """Decode each object, small images in place and others with Spark's image reader, and describe it."""
    small, others = small_images(objects)
    sizes = "image.width", "image.height", F.col("image.nChannels").alias("channels")
    named = write_objects(others, folder).select("object_key", base_name("target_path").alias("name"), *outer_bytes())
    found = decode_images(spark, f"{folder}/files").select(
        base_name("image.origin").alias("name"), *sizes)
    read = named.join(found.dropDuplicates(["name"]), "name", "left").drop("name")
    return describe_images(small.select("object_key", *outer_bytes(), *sizes).unionByName(read))


def image_payloads(spark: SparkSession, root: str) -> DataFrame:
    """A scoring envelope body for every stored object."""
    return encode_image_payloads(_objects(spark, root))


def materialize_image_folder(spark: SparkSession, root: str, folder: str, seed: int = 42) -> DataFrame:
    """Write every prepared manifest image whose object exists to folder/split/label/file.

    Returns the written (target_path, written_bytes) rows after the write ran.
    """
    prepared = prepare_manifest(manifest_pairs(read_table(spark, root, "manifest_lists")), seed)
    objects = _objects(spark, root).select(F.col("object_key").alias("s3_path"), "content")
    to_write = prepared.join(objects, "s3_path").select("target_path", "content").dropDuplicates(["target_path"])
    written = f"{folder}-written"
    write_image_folder(to_write, folder).write.mode("overwrite").parquet(written)
    return spark.read.parquet(written)


def list_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a split/class/file image tree: split, class_name, file_name, size_bytes."""
    return read_image_folder(spark, folder).select("split", "class_name", "file_name", "size_bytes")


def preprocess_images(spark: SparkSession, root: str, preset: str = "center") -> DataFrame:
    """Evaluation tensors of every stored image by a named preset; null for objects that do not decode.

    Tensors (3x224x224 floats each) are written once as Parquet next to the
    run; the returned table summarizes each written tensor.
    """
    folder = new_run_folder(spark, "preprocess-images")
    write_objects(_objects(spark, root), folder)
    tensors = images_to_tensors(decode_images(spark, f"{folder}/files"), preset, epochs=1)
    write_tensors(tensors, f"{folder}/tensors")
    return tensor_summary(spark.read.parquet(f"{folder}/tensors"))


def augment_images(spark: SparkSession, root: str, preset: str = "advanced", epochs: int = 2,
                   seed: int = 42) -> DataFrame:
    """Training tensors of the manifest's train-split images, one per epoch, by a random preset."""
    out = new_run_folder(spark, "augment-images")
    prepared = prepare_manifest(manifest_pairs(read_table(spark, root, "manifest_lists")), seed)
    train = prepared.where(F.col("ds_type") == "train").select("s3_path", "target_path")
    objects = _objects(spark, root).where(F.length("content") > 0).select(F.col("object_key").alias("s3_path"), "content")
    rows = (train.join(objects, "s3_path")
            .select("target_path", "content").dropDuplicates(["target_path"]))
    folder = f"{out}/images"
    write_image_folder(rows, folder).write.mode("overwrite").parquet(f"{out}/written")
    tensors = images_to_tensors(decode_images(spark, folder), preset, epochs=epochs, seed=seed)
    write_tensors(tensors, f"{out}/tensors")
    return tensor_summary(spark.read.parquet(f"{out}/tensors"))


# ---- reference SQL (DuckDB, tables as views) -----------------------------------------------------

_PAIRS = """
    SELECT DISTINCT CAST(label_key AS INTEGER) AS label, p AS path
    FROM (SELECT label_key, unnest(paths) AS p FROM manifest_lists
          WHERE label_key IN ('1', '2', '3', '4', '5')) x
    WHERE p IS NOT NULL
"""

LABEL_MANIFEST_PAIRS_SQL = _PAIRS

MANIFEST_OBJECT_KEYS_SQL = f"""
SELECT label, path, 'bin-images/' || split_part(string_split(path, '/')[-1], '.', 1) || '.jpg' AS s3_path
FROM ({_PAIRS}) p
"""

IMAGE_CLASS_INDEX_SQL = f"""
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_index, n AS n_images
FROM (SELECT label, count(*) AS n FROM ({_PAIRS}) p GROUP BY label) c
"""

ATTACH_IMAGE_OBJECTS_SQL = f"""
SELECT k.label, k.path, k.s3_path, o.bucket, o.size_bytes,
       CASE WHEN o.object_key IS NULL THEN 'missing_object' ELSE 'ok' END AS status
FROM ({MANIFEST_OBJECT_KEYS_SQL}) k LEFT JOIN image_objects o ON o.object_key = k.s3_path
"""

IMAGE_SPLIT_COUNTS_SQL = f"""
WITH counts AS (SELECT label, count(*) AS n FROM ({_PAIRS}) p GROUP BY label),
tot AS (SELECT *, sum(n) OVER () AS big_n FROM counts),
h AS (SELECT *, (big_n + 9) // 10 AS hold_total FROM tot),
h2 AS (SELECT *, (hold_total * n) // big_n AS base, (hold_total * n) % big_n AS rem FROM h),
h3 AS (SELECT *, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                              <= hold_total - sum(base) OVER () THEN 1 ELSE 0 END AS hold FROM h2),
t AS (SELECT *, (hold_total + 1) // 2 AS test_total FROM h3),
t2 AS (SELECT *, (test_total * hold) // hold_total AS tbase, (test_total * hold) % hold_total AS trem FROM t),
t3 AS (SELECT *, tbase + CASE WHEN row_number() OVER (ORDER BY trem DESC, label)
                               <= test_total - sum(tbase) OVER () THEN 1 ELSE 0 END AS test FROM t2)
SELECT * FROM (
    SELECT 'train' AS ds_type, label, n - hold AS n_rows FROM t3
    UNION ALL SELECT 'valid', label, hold - test FROM t3
    UNION ALL SELECT 'test', label, test FROM t3) WHERE n_rows > 0
"""

IMAGE_PAYLOADS_SQL = """
SELECT bucket AS s3_bucket, object_key AS s3_key, to_base64(content) AS image_data, [] :: DOUBLE[] AS inferences
FROM image_objects
"""


def manifest_split_leakage(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Images whose object key lands in more than one split of the prepared manifest.

    Two metadata path variants, or one path under two labels, name the same
    stored image; when their pairs fall in different splits the image leaks
    from training into evaluation. One row per such object key with its
    splits, labels and pair count.
    """
    prepared = prepare_manifest(manifest_pairs(read_table(spark, root, "manifest_lists")), seed)
    per_key = prepared.groupBy("s3_path").agg(
        F.sort_array(F.collect_set("ds_type")).alias("splits"), F.sort_array(F.collect_set("label")).alias("labels"),
        F.count(F.lit(1)).alias("n_pairs"))
    return per_key.where(F.size("splits") > 1)
