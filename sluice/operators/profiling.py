"""Summary statistics and sketches. All use map-side aggregation, so skewed groups are cheap."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import alias_columns, struct_of
from sluice.operators.joins import lookup
from sluice.operators.series import unpivot_measures
from sluice.storage.scratch import materialize

# 2^14 registers give a standard error of about 0.8%.
_HLL_BITS = 14


def measure_statistics(measures: Sequence[str]) -> Column:
    """Build an aggregate with one struct of null rate, mean, stddev, min and max per measure."""
    row_count = F.count("*")
    return F.array(
        *(
            struct_of(
                measure=F.lit(name),
                null_rate=(row_count - F.count(name)) / row_count,
                mean_value=F.avg(name),
                stddev_value=F.stddev_pop(name),
                min_value=F.min(name).cast("double"),
                max_value=F.max(name).cast("double"),
            )
            for name in measures
        )
    )


def feed_metrics(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], distinct_col: str
) -> DataFrame:
    """Compute row counts, exact distinct counts and measure statistics over a cube of the keys.

    ``level`` is the grouping id. The input is first repartitioned by ``distinct_col``, so the cube
    shuffles partial aggregates instead of a copy of each row per grouping set.
    """
    aggregated = (
        df.repartition(distinct_col)
        .cube(*keys)
        .agg(
            F.grouping_id().alias("level"),
            F.count("*").alias("n_rows"),
            F.count_distinct(distinct_col).alias("n_distinct"),
            measure_statistics(measures).alias("_statistics"),
        )
    )
    return aggregated.select(
        *keys, "level", "n_rows", "n_distinct", F.inline("_statistics")
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per group and measure, within a relative ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = (
        unpivot_measures(df, keys, measures)
        .groupBy(*keys, "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(
                "measure_value", fractions, math.ceil(2 / rank_error)
            ).alias("_at"),
        )
    )
    estimates = F.map_from_arrays(F.lit(list(percentiles)), "_at")
    return sketches.select(
        "*", F.explode(estimates).alias("percentile", "estimate")
    ).select(*keys, "measure", "percentile", "n_values", "estimate")


def approx_trailing_distinct(
    df: DataFrame, keys: Sequence[str], date_col: str, distinct_col: str, days: int
) -> DataFrame:
    """Return the row count and approximate daily and trailing distinct counts per group and date.

    One HyperLogLog sketch is built per day. The count over the trailing ``days`` merges those
    sketches instead of rescanning rows.
    """
    daily = df.groupBy(*keys, date_col).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(distinct_col, _HLL_BITS).alias("_sketch"),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(1 - days, 0)
    )
    return daily.select(
        *keys,
        date_col,
        "n_rows",
        *alias_columns(
            distinct_day=F.hll_sketch_estimate("_sketch"),
            distinct_trailing=F.hll_sketch_estimate(
                F.hll_union_agg("_sketch").over(window)
            ),
        ),
    )


def frequent_values(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    distinct_col: str,
    one_in_n: int = 100,
) -> DataFrame:
    """Find values with a frequency of at least ``1 / one_in_n`` in their group, with exact counts.

    Nearly all measure values are unique, so grouping by value would shuffle the whole input.
    However, a frequent value spans a contiguous range of ranks. A percentile grid spaced at a
    quarter of that range, with a rank error of a twentieth of it, is guaranteed to include the
    value. The first pass finds these candidates and the second counts only the candidates.
    """
    group_keys = [*keys, "measure"]
    # Adding zero normalizes -0.0 to 0.0.
    values = unpivot_measures(df, [*keys, distinct_col], measures).withColumn(
        "measure_value", F.col("measure_value") + 0.0
    )
    steps = 4 * one_in_n
    grid = F.expr(
        f"array({', '.join(f'{step / steps}D' for step in range(steps + 1))})"
    )
    sketches = values.groupBy(*group_keys).agg(
        F.count("*").alias("_total"),
        F.percentile_approx("measure_value", grid, 20 * one_in_n).alias("_grid"),
    )
    candidates = sketches.select(
        *group_keys,
        "_total",
        F.explode(F.array_distinct("_grid")).alias("measure_value"),
    )
    candidates = materialize(candidates, "candidate-values")
    counts = (
        lookup(values, candidates, [*group_keys, "measure_value"], "inner")
        .groupBy(*group_keys, "measure_value", "_total")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(distinct_col).alias("n_distinct"),
        )
    )
    frequent = counts.filter(F.col("n_rows") * one_in_n >= F.col("_total"))
    return frequent.withColumn("share", F.expr("n_rows / _total")).drop("_total")


def with_consensus(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Add each group's non-null value count, ``n_values``, and two exact medians.

    ``consensus`` is the group median and ``peer_median`` is the leave-one-out median. Excluding one
    value shifts the median by at most one position, so both are derived from the group's three
    middle values without collecting the group in memory.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(measure))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_values = F.col("n_values")
    rank = F.col("_place")
    mid = F.shiftright(n_values, 1)
    mid_values = [
        F.max(F.when(rank == mid + i, F.col(measure))).over(full_window)
        for i in range(3)
    ]

    def compute_median(excluded_rank: Column) -> Column:
        size = n_values - (excluded_rank <= n_values).cast("int")
        low, high = (
            F.get(
                "_middle",
                (target + (target >= excluded_rank).cast("int") - mid).cast("int"),
            )
            for target in (F.shiftright(size + 1, 1), F.shiftright(size, 1) + 1)
        )
        return low / 2 + high / 2

    return (
        df.withColumn("n_values", F.count(measure).over(full_window))
        .withColumn("_place", F.row_number().over(rank_window))
        .withColumn("_middle", F.array(*mid_values))
        .withColumns(
            {
                "consensus": compute_median(n_values + 1),
                "peer_median": compute_median(rank),
            }
        )
        .drop("_place", "_middle")
    )
