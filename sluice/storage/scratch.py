"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count
from math import gcd
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.errors import SluiceError
from sluice.storage.files import locate, read_parquet

# By default Parquet checks row group size only every 100 rows, and readers may buffer a full group.
WIDE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 64 << 20,
}

_MOST_TASKS = 1 << 24
_KEYS_PER_ROW = 1 << 20
_TRIES_PER_BUCKET = 16
# A golden-ratio stride keeps bucket assignments evenly spread for any number of rows.
_INVERSE_GOLDEN_RATIO = 0.618

_temporary: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("temporary")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """The path of a new, unused folder under ``spark.checkpoint.dir``."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/sluice/{app_id}/{label}-{uuid4().hex}"


def temporary_folder(
    spark: SparkSession, label: str, target_path: str | None = None
) -> str:
    """Return a unique folder path registered for cleanup by ``temporary_scratch``.

    It is in scratch space, or a hidden sibling of ``target_path`` so its files can be moved there.
    """
    if target_path is None:
        folder = scratch_folder(spark, label)
    else:
        folder = f"{target_path.rpartition('/')[0]}/.{label}-{uuid4().hex}"
    _temporary.get([]).append((spark, folder))
    return folder


def materialize(df: DataFrame, label: str, has_wide_rows: bool = False) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet on shared storage and reading it back.

    Unlike a cache, the copy survives executor loss. Reads benefit from column pruning, and joins
    against it are planned from its actual size rather than an estimate.
    """
    spark = df.sparkSession
    folder = temporary_folder(spark, label)
    df.write.mode("errorifexists").options(
        **WIDE_ROW_WRITE_OPTIONS if has_wide_rows else {}
    ).parquet(folder)
    materialized_df = read_parquet(spark, folder, df.schema)
    _materialized_paths[materialized_df] = folder
    return materialized_df


def replace_materialized(old_df: DataFrame, new_df: DataFrame, label: str) -> DataFrame:
    """Materialize the next state of an iteration, then delete the previous state's files."""
    materialized_df = materialize(new_df, label)
    if folder := _materialized_paths.pop(old_df, None):
        _delete_folder(old_df.sparkSession, folder)
    return materialized_df


def materialize_bucketed(df: DataFrame, label: str, key: str) -> DataFrame:
    """Like ``materialize``, but bucketed so joins and aggregations on ``key`` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so use a key with few values per task.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, label)
    table = f"sluice_{uuid4().hex}"
    df.write.bucketBy(_bucket_count(spark), key).saveAsTable(
        table, format="parquet", path=folder
    )
    _temporary.get([]).append((spark, folder))
    try:
        return spark.table(table)
    finally:
        # Bucketing needs a catalog table. The plan now has the bucket spec, and DROP keeps the files.
        spark.sql(f"DROP TABLE {table}")


def balanced_bucket_key(spark: SparkSession, ordinal_col: str) -> Column:
    """Build a unique ``materialize_bucketed`` key that balances a few heavy rows across buckets.

    Buckets are assigned by key hash, so with about as many rows as buckets, some get four rows and
    a third stay empty. To avoid this skew, each row gets a disjoint key range derived from its
    partition ID and ``ordinal_col``, and uses the first key that hashes to its round-robin bucket.
    """
    n_buckets = _bucket_count(spark)
    partition_id = F.spark_partition_id()
    row_index = F.col(ordinal_col).cast("long")
    first_key = (row_index * _MOST_TASKS + partition_id) * _KEYS_PER_ROW
    candidate_keys = F.sequence(
        first_key, first_key + min(_TRIES_PER_BUCKET * n_buckets, _KEYS_PER_ROW) - 1
    )
    buckets = F.transform(
        candidate_keys, lambda key: F.pmod(F.hash(key), F.lit(n_buckets))
    )
    stride = next(
        n
        for n in count(round(n_buckets * _INVERSE_GOLDEN_RATIO))
        if gcd(n, n_buckets) == 1
    )
    target_bucket = (partition_id + row_index * stride) % n_buckets
    return first_key + F.greatest(
        F.array_position(buckets, target_bucket.cast("int")) - 1, F.lit(0)
    )


def _bucket_count(spark: SparkSession) -> int:
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(config_key)) for config_key in config_keys)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete only the temporary folders created within this context.

    Use for steps that write out all their results: DataFrames backed by those folders become invalid.
    """
    created_folders: list[tuple[SparkSession, str]] = []
    token = _temporary.set(created_folders)
    try:
        yield
    finally:
        _temporary.reset(token)
        for spark, folder in created_folders:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = locate(spark, folder)
    file_system.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise SluiceError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
    return sc.getCheckpointDir()
