"""Row filters, deduplication and calendar features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sluice.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    first_matching_label,
    hash_prefixed_keys,
    struct_of,
)
from sluice.functions.dates import is_business_day, utc_date


def is_sentinel(values: Mapping[str, object]) -> Column:
    """Check that every column equals its sentinel. Null-safe, so negating it keeps null rows."""
    return all_of(F.col(name).eqNullSafe(value) for name, value in values.items())


def has_null(columns: Sequence[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.isnull(name) for name in columns)


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where the column is null or an empty string."""
    is_string = isinstance(df.schema[column].dataType, StringType)
    return df.filter(F.col(column) != "" if is_string else F.isnotnull(column))


def drop_sentinel(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Drop rows where every given column equals its sentinel value."""
    return df.filter(~is_sentinel(values))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(~has_null(keys))


def conform_columns(
    df: DataFrame, renames: Mapping[str, str], order: Sequence[str] | None = None
) -> DataFrame:
    """Rename columns and, if ``order`` is given, select only those columns in that order."""
    renamed = df.withColumnsRenamed(dict(renames))
    return renamed if order is None else renamed.select(*order)


def dedupe_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in the given order.

    Spark plans this with a partial group limit before the shuffle: each input partition emits one
    row per key, so a hot key does not cause task skew. Unlike ``min_by`` over a struct, it also
    allows unused columns to be pruned from the scan.
    """
    rank = F.row_number().over(
        Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*order)
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def select_upsert_rows(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: str,
) -> DataFrame:
    """Select batch rows to upsert into a table keeping the ``"first"`` or ``"last"`` row per key.

    ``target`` has one row per key. ``replaces`` is true for updates and false for inserts.
    Rows already in the target are excluded, which makes the merge idempotent.
    """
    direction = {"first": F.asc, "last": F.desc}[keep]
    candidates = dedupe_first(batch, keys, [direction(name) for name in order])
    sort_key = F.struct(*order)
    target_sort_key = F.col("_held")
    should_replace = (
        sort_key < target_sort_key if keep == "first" else sort_key > target_sort_key
    )
    return (
        candidates.join(
            target.select(*keys, sort_key.alias("_held")), list(keys), "left"
        )
        .filter(target_sort_key.isNull() | should_replace)
        .withColumn("replaces", target_sort_key.isNotNull())
        .drop("_held")
    )


def calendar_features(
    df: DataFrame, timestamp_col: str, prefix: str = "stats__"
) -> DataFrame:
    """Add the UTC year, month, day, day of week (Monday is 0) and a 0/1 weekend flag."""
    day = utc_date(timestamp_col)
    features = {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "dow": F.weekday(day),
        "is_weekend": (~is_business_day(day)).cast("int"),
    }
    return df.withColumns({prefix + name: value for name, value in features.items()})


def audit_cleaning(
    df: DataFrame, steps: Mapping[str, Column], keys: Sequence[str]
) -> DataFrame:
    """Count input, dropped and output rows for each filter step, then deduplication on ``keys``.

    ``steps`` maps each step name to its drop condition. A row is attributed to the first step that
    drops it. The input is scanned once, and no value columns are shuffled.
    """
    step, row_count = F.col("step"), F.col("count")
    groups = df.groupBy(first_matching_label(steps).alias("step"), *keys).count()
    drop_counts = {name: F.when(step == name, row_count) for name in steps}
    drop_counts["duplicate"] = F.when(step.isNull(), row_count - 1)
    totals = groups.agg(
        F.zeroifnull(F.sum(row_count)).alias("_rows"),
        *(
            F.zeroifnull(F.sum(count)).alias(name)
            for name, count in drop_counts.items()
        ),
    )
    audit_rows, rows_in = [], F.col("_rows")
    for step_no, name in enumerate(drop_counts, start=1):
        rows_out = rows_in - F.col(name)
        audit_rows.append(
            struct_of(
                step_no=F.lit(step_no),
                step=F.lit(name),
                rows_in=rows_in,
                rows_dropped=F.col(name),
                rows_out=rows_out,
            )
        )
        rows_in = rows_out
    return totals.select(F.inline(F.array(*audit_rows)))
