"""Balanced bucket keys distribute a few expensive rows evenly across an intermediate table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.session import settings
from sluice.storage.scratch import balanced_bucket_key, materialize_bucketed


@pytest.mark.parametrize(
    ("n_tasks", "rows_per_task", "n_buckets", "fullest"),
    [(12, 1, 13, 1), (1, 10, 10, 1), (8, 3, 8, 3), (3, 2, 1, 6)],
)
def test_balanced_key_avoids_bucket_skew(
    spark, n_tasks, rows_per_task, n_buckets, fullest
):
    df = spark.range(0, n_tasks * rows_per_task, 1, n_tasks)
    df = df.withColumn("ordinal", F.col("id") % rows_per_task)
    with settings(spark, {"spark.sql.shuffle.partitions": str(n_buckets)}):
        keyed_df = df.withColumn("key", balanced_bucket_key(spark, "ordinal"))
        bucketed_df = materialize_bucketed(keyed_df, "even", "key")
    bucket_id = F.regexp_extract(F.input_file_name(), r"_(\d+)\.c\d+", 1)
    keys, bucket_ids = zip(*bucketed_df.select("key", bucket_id).collect())
    assert len(set(keys)) == n_tasks * rows_per_task
    assert max(Counter(bucket_ids).values()) == fullest
