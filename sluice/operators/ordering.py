"""Compute consecutive row numbers and ranks without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import ColumnOrName
from sluice.operators.joins import lookup
from sluice.storage.scratch import materialize

_MAX_BROADCAST_RUNS = 200_000
# Spark pads part-file numbers to five digits, so more files would sort out of order.
_MAX_SORTED_FILES = 100_000


def sort_for_files(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows so that the written output is globally ordered when read in file name order."""
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= _MAX_SORTED_FILES
    ):
        return df.orderBy(*order_by)
    return df.repartitionByRange(_MAX_SORTED_FILES, *order_by).sortWithinPartitions(
        *order_by
    )


def sort_series(df: DataFrame, keys: Sequence[str], timestamp_col: str) -> DataFrame:
    """Order by the keys, with each series' latest row first."""
    return sort_for_files(df, [*keys, F.desc(timestamp_col)])


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers in the given order.

    The rows are range-partitioned and sorted, and each partition is offset by the row count of the
    preceding partitions. Sampling the range bounds runs the last stage of ``df`` a second time.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _number_rows_by_run(
        sorted_df.withColumn("_run", F.spark_partition_id()), n_partitions, output_col
    )


def with_file_row_number(scan: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file path, then position in the file."""
    split_key = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return _number_rows_by_run(
        scan.withColumn("_run", split_key), len(scan._jdf.inputFiles()), output_col
    )


def _number_rows_by_run(df: DataFrame, n_runs: int, output_col: str) -> DataFrame:
    """Add global row numbers. Rows with the same ``_run`` must be contiguous and sorted."""
    # Range bounds are sampled and row ids depend on them, so materialize to keep both stable.
    with_ids = materialize(
        df.withColumn("_id", F.monotonically_increasing_id()), "positions"
    )
    sizes = with_ids.groupBy("_run").agg(
        F.count("*").alias("_size"), F.min("_id").alias("_first")
    )
    # This unpartitioned window processes only one row per run, i.e. per task or file.
    rows_before = F.sum("_size").over(Window.orderBy("_run")) - F.col("_size")
    offsets = sizes.select("_run", (rows_before - F.col("_first") + 1).alias("_shift"))
    if n_runs <= _MAX_BROADCAST_RUNS:
        offsets = F.broadcast(offsets)
    return with_ids.join(offsets, "_run").select(
        (F.col("_id") + F.col("_shift")).alias(output_col), *df.drop("_run").columns
    )


def with_count_rank(
    df: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by descending count. Ties share a rank, as in SQL ``RANK``.

    Only the distinct counts of a group are sorted, and counts that sum to n have fewer than
    sqrt(2n) distinct values. ``df`` is read twice.
    """
    ties = df.groupBy(*keys, count_col).agg(F.count("*").alias("_ties"))
    running_total = F.sum("_ties").over(
        Window.partitionBy(*keys).orderBy(F.desc(count_col))
    )
    ranks = ties.select(
        *keys,
        count_col,
        (running_total - F.col("_ties") + 1).cast("int").alias(output_col),
    )
    return lookup(df, ranks, [*keys, count_col], "inner")
