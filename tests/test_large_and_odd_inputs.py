import math

import pytest
from pyspark.sql import functions as F
from labelwork.operators.ranking import sorted_ids
from labelwork.operators.sampling import largest_remainder


def test_quotas_of_a_hundred_billion_rows_a_class(spark):
    n = 100_000_000_000
    df = spark.createDataFrame([(0, c, n, 3 * n // 10 + 1) for c in range(3)], "g int, c int, w long, t long")
    got = [r.q for r in largest_remainder(df, ["g"], "c", "w", "t", "q").orderBy("c").collect()]
    assert sum(got) == 3 * n // 10 + 1 and max(got) - min(got) <= 1


def test_ids_stay_unique_when_the_session_splits_files(spark):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 7)
    try:
        ids = [r.id for r in sorted_ids(spark.range(200).select(F.col("id").alias("k")), ["k"]).orderBy("k").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert ids == list(range(200))
