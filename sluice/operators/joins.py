"""Skew-tolerant joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import alias_columns, with_optimizer_barrier

# Maximum Bloom filter size, as rows and longs per row. At 16 MiB it can always be broadcast.
_FILTER_PAGES, _PAGE_WORDS = 1 << 17, 16
# Estimated size of a row with a few key columns in a broadcast hash table.
_BYTES_PER_KEY = 100


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    There is no broadcast hint: Spark broadcasts the table only if it is small, and otherwise
    splits the skewed partitions of ``df`` (``spark.sql.adaptive.skewJoin``). AQE silently skips
    the split if the table comes from an aggregation on the same keys, or if the next operator
    requires the join's partitioning. Optimizer barriers on the join keys, before and after the
    join, prevent both cases.
    """
    joined = df.join(with_optimizer_barrier(table, on), list(on), how)
    return with_optimizer_barrier(joined, on).select(
        *dict.fromkeys(df.columns + joined.columns)
    )


def sparse_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` against a stored table with a small fraction of the keys, such as rejects.

    The table is broadcast if it fits the session's broadcast threshold, but even a fraction of a
    huge table may not. In that case a fixed-size Bloom filter of its keys is broadcast, and only
    rows that pass the filter are shuffled for the exact join. The join keys must have the same
    types on both sides, and ``df`` may be read twice.
    """
    if _fits_broadcast(table):
        joined = df.join(F.broadcast(table), list(on), how)
        return joined.select(*dict.fromkeys(df.columns + joined.columns))
    candidates, unmatched = split_by_keys(df, table, on)
    joined = lookup(candidates, table, on, how)
    return joined if how in ("inner", "left_semi") else union_all([joined, unmatched])


def split_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that cannot.

    Uses a fixed-size, single-hash Bloom filter. Key comparison is null-safe.
    """
    key_hash = F.xxhash64(*on)
    bit_position = alias_columns(
        _page=F.pmod(F.shiftright(key_hash, 32), F.lit(_FILTER_PAGES)),
        _word=F.pmod(F.shiftright(key_hash, 6), F.lit(_PAGE_WORDS)),
        _bit=key_hash.bitwiseAND(63).cast("int"),
    )
    words_sql = ", ".join(
        f"bit_or(if(_word = {n}, 1L << _bit, 0L))" for n in range(_PAGE_WORDS)
    )
    pages = (
        keys.select(*bit_position)
        .groupBy("_page")
        .agg(F.expr(f"array({words_sql}) AS _words"))
    )
    probed = df.select("*", *bit_position).join(F.broadcast(pages), "_page", "left")
    is_candidate = F.expr("getbit(_words[_word], _bit) <=> 1")
    candidates = probed.filter(is_candidate)
    unmatched = probed.filter(~is_candidate)
    return candidates.select(df.columns), unmatched.select(df.columns)


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether the in-memory size of stored keys fits the session's broadcast threshold.

    The estimate uses the row count. Spark's own estimate uses file size, which is too low because
    sorted keys compress to under a byte each.
    """
    return keys.count() * _BYTES_PER_KEY <= _broadcast_threshold(keys)


def _broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _fits_broadcast(table: DataFrame) -> bool:
    """Whether the files behind a table put it within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _broadcast_threshold(table)
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
