"""Exact quotas, balancing, splits and ids."""

from pyspark.sql import functions as F

from labelwork.functions.hashing import stable_hash
from labelwork.operators.ranking import dense_ids, hash_bucket_counts, rank_in_buckets, sorted_ids, with_hash_bucket
from labelwork.operators.sampling import (
    balance_classes, balanced_split, holdout_split, index_classes, plan_batches,
)


def _labelled(spark, sizes):
    rows = []
    for label, n in sizes.items():
        rows += [(len(rows) + i, label) for i in range(n)]
    return spark.createDataFrame(rows, "key long, label int")


def _counts(df, col="split"):
    return {(r[col], r["label"]): r["n"] for r in df.groupBy(col, "label").agg(F.count("*").alias("n")).collect()}


def test_holdout_quotas_match_published_image_split(spark):
    sizes = {1: 1228, 2: 2299, 3: 2666, 4: 2373, 5: 1875}
    out = holdout_split(_labelled(spark, sizes), "label", ["key"], seed=3)
    c = _counts(out)
    assert [c[("valid", k)] for k in sizes] == [62, 115, 133, 118, 94]
    assert [c[("test", k)] for k in sizes] == [61, 115, 134, 119, 94]
    assert sum(v for (s, _), v in c.items() if s == "train") == 9396
    assert out.count() == 10441 and out.select("key").distinct().count() == 10441


def test_balanced_split_sizes(spark):
    out = balanced_split(_labelled(spark, {-1: 377, 0: 185, 1: 438}), "label", ["key"], seed=11)
    c = _counts(out)
    assert [c[("train", k)] for k in (-1, 0, 1)] == [166, 166, 167]
    assert [c[("validation", k)] for k in (-1, 0, 1)] == [9, 10, 9]
    assert [c[("test", k)] for k in (-1, 0, 1)] == [10, 9, 9]


def test_split_does_not_depend_on_partitioning(spark):
    df = _labelled(spark, {0: 300, 1: 120, 2: 45})
    a = {tuple(r) for r in balanced_split(df, "label", ["key"], seed=5).select("key", "split").collect()}
    b = {tuple(r) for r in balanced_split(df.repartition(7), "label", ["key"], seed=5).select("key", "split").collect()}
    assert a == b
    c = {tuple(r) for r in balanced_split(df, "label", ["key"], seed=6).select("key", "split").collect()}
    assert a != c


def test_rows_beyond_the_quota_are_not_sorted(spark):
    df = with_hash_bucket(_labelled(spark, {0: 50_000, 1: 40}).withColumn("_h", stable_hash(1, "x", "key")), "_h")
    counts = hash_bucket_counts(df, ["label"])
    limits = spark.createDataFrame([(0, 40), (1, 40)], "label int, n_keep long")
    every = rank_in_buckets(df, counts, ["label"], "_h", ["key"]).where("rank < 40")
    few = rank_in_buckets(df, counts, ["label"], "_h", ["key"], limits=limits)
    assert few.count() < 200 and few.where("rank < 40").exceptAll(every).count() == 0 and every.count() == 80


def test_small_and_empty_classes(spark):
    one = balanced_split(_labelled(spark, {0: 1, 1: 50}), "label", ["key"])
    assert _counts(one) == {("test", 0): 1, ("train", 1): 1}
    empty = spark.createDataFrame([], "key long, label int")
    assert balanced_split(empty, "label", ["key"]).count() == 0
    single = balance_classes(_labelled(spark, {4: 10}), "label", ["key"])
    assert single.count() == 10


def test_per_group_balancing(spark):
    rows = [("a", i, i % 2) for i in range(10)] + [("b", i, 0) for i in range(4)] + [("b", 100, 1)]
    df = spark.createDataFrame(rows, "g string, key long, label int")
    kept = balance_classes(df, "label", ["g", "key"], by=["g"])
    got = {(r["g"], r["label"]): r["n"] for r in kept.groupBy("g", "label").agg(F.count("*").alias("n")).collect()}
    assert got == {("a", 0): 5, ("a", 1): 5, ("b", 0): 1, ("b", 1): 1}


def test_dense_ids_follow_key_order(spark):
    rows = [(f"file{f}", i * 37 % 1000) for f in (2, 10, 1) for i in range(300)]
    df = spark.createDataFrame(rows, "f string, i long").distinct().repartition(5)
    got = [(r["f"], r["i"]) for r in dense_ids(df, ["f", "i"], "id", width=64).orderBy("id").collect()]
    assert got == sorted(set(rows))
    ids = [r["id"] for r in dense_ids(df, ["f", "i"], "id", width=64).collect()]
    assert sorted(ids) == list(range(len(set(rows))))


def test_sorted_ids_on_text_keys(spark):
    rows = [(k % 3, f"p/{k:05d}.{k % 7}") for k in range(500)]
    df = spark.createDataFrame(rows, "label int, path string").repartition(4)
    got = [(r["label"], r["path"]) for r in sorted_ids(df, ["label", "path"], "id", n_parts=6).orderBy("id").collect()]
    assert got == sorted(rows)


def test_index_classes_text_and_numbers(spark):
    df = spark.createDataFrame([("10",), ("2",), ("2",), ("3",)], "c string")
    got = [(r["c"], r["class_index"]) for r in index_classes(df, "c").collect()]
    assert sorted(got, key=lambda x: x[1]) == [("10", 0), ("2", 1), ("3", 2)]


def test_plan_batches_layout(spark):
    df = spark.range(70).withColumnRenamed("id", "row_id")
    out = plan_batches(df, "row_id", batch_size=32, epochs=3, seed=1).collect()
    assert len(out) == 210
    for e in range(3):
        rows = [r for r in out if r["epoch"] == e]
        assert sorted(r["row_id"] for r in rows) == list(range(70))
        sizes = sorted(sum(1 for r in rows if r["batch_id"] == b) for b in range(3))
        assert sizes == [6, 32, 32]
    order = {e: [r["row_id"] for r in sorted((r for r in out if r["epoch"] == e), key=lambda r: r["batch_id"])]
             for e in range(3)}
    firsts = [{r["row_id"] for r in out if r["epoch"] == e and r["batch_id"] == 0} for e in range(3)]
    assert firsts[0] != firsts[1]
    dropped = plan_batches(df, "row_id", batch_size=32, epochs=2, drop_last=True).collect()
    assert len(dropped) == 128 and max(r["batch_id"] for r in dropped) == 1
    capped = plan_batches(df, "row_id", batch_size=32, epochs=2, max_steps=1).collect()
    assert len(capped) == 64
