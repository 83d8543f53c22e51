"""SparkSession utilities. Jobs run in any session; this module builds one for the CLI."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_DENSE_SHUFFLE_TASK_BYTES = 16 << 20
_ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_NO_ARROW_BYTE_LIMIT = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site costs several calls into the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Starting a streaming query clones the session. With isolation enabled, each clone would start
    # its own Python workers and recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single load or micro-batch overflows the default cache of 100 classes, preventing reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Store keyed state on disk instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, applying ``overrides`` on top."""
    builder = SparkSession.builder.appName("sluice")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (overrides or {})).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def dense_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the advisory partition size so AQE coalesces fewer partitions per task.

    Spark coalesces shuffle partitions by compressed size. Records with repeated lineage values
    expand to ten times that size in the subsequent sort.
    """
    advisory_size = spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY).strip().lower()
    number, unit = re.match(r"(\d+)([kmgtp]?)", advisory_size).groups()
    exceeds_limit = (
        int(number) << 10 * "bkmgtp".index(unit or "b") > _DENSE_SHUFFLE_TASK_BYTES
    )
    overrides = {_ADVISORY_PARTITION_SIZE_KEY: str(_DENSE_SHUFFLE_TASK_BYTES)}
    with settings(spark, overrides if exceeds_limit else {}):
        yield


@contextmanager
def short_arrow_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable the Arrow batch byte limit if the session has a row limit.

    To enforce a byte limit, Spark measures the batch after every row. For small rows, this costs
    several times as much as the conversion itself.
    """
    has_row_limit = int(spark.conf.get(_ARROW_BATCH_ROWS_KEY)) > 0
    with settings(spark, _NO_ARROW_BYTE_LIMIT if has_row_limit else {}):
        yield


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.range(0).select(F.inline(F.array().cast(ArrayType(schema)))).limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        inherit_job_group = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
