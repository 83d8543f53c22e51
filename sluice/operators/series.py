"""Operators on daily time series.

Input must be deduplicated to at most one row per series and day. The size of a series is then
bounded by its date range, regardless of duplicates in the raw feed, so it fits in one window
partition.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from sluice.functions.columns import (
    all_of,
    first_matching_label,
    let,
    alias_columns,
    struct_of,
)
from sluice.functions.dates import epoch_day, is_business_day, midnight_utc, utc_date
from sluice.functions.numbers import sorted_median, z_score
from sluice.operators.quality import score_suspect_series
from sluice.schemas import DOUBLE, INT, record

_REMOVALS_SCHEMA = ArrayType(record(index=INT, round_no=INT, z_score=DOUBLE))


def series_window(keys: Sequence[str], time_col: str) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by ascending time."""
    return Window.partitionBy(*keys).orderBy(time_col)


def frame_median(value: Column, frame: WindowSpec) -> Column:
    """Compute the exact median of the non-null values in a small sliding window frame."""
    return let(F.sort_array(F.collect_list(value).over(frame)), sorted_median)


def unpivot_measures(
    df: DataFrame, id_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot non-null values into ``measure`` and ``measure_value``, preserving partitioning."""
    values = [
        struct_of(measure=F.lit(name), measure_value=F.col(name).cast("double"))
        for name in measures
    ]
    return df.select(*id_cols, F.inline(F.array(*values))).where(
        F.isnotnull("measure_value")
    )


def fill_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, measures: Sequence[str]
) -> DataFrame:
    """Insert the missing business days of each series and forward-fill its measures.

    Adds ``is_inserted`` and ``<measure>_age_days``, the days since the last non-null value.
    """
    window = series_window(keys, time_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source_day, day = F.col("_own_day"), F.col("_day")
    forward_filled = df.withColumn("_own_day", utc_date(time_col)).select(
        *keys,
        source_day,
        F.lead(source_day).over(window).alias("_next_day"),
        *(
            F.last(name, ignorenulls=True).over(running_window).alias(name)
            for name in measures
        ),
        *(
            F.max(F.when(F.isnotnull(name), source_day))
            .over(running_window)
            .alias(f"_{name}_day")
            for name in measures
        ),
    )
    expanded = forward_filled.withColumn(
        "_day", F.explode(_date_range("_own_day", "_next_day"))
    )
    return expanded.where((day == source_day) | is_business_day(day)).select(
        *keys,
        midnight_utc(day).alias(time_col),
        *measures,
        (day != source_day).alias("is_inserted"),
        *(
            F.datediff(day, f"_{name}_day").alias(f"{name}_age_days")
            for name in measures
        ),
    )


def check_stale_values(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    min_run: int = 4,
) -> DataFrame:
    """Find runs of at least ``min_run`` consecutive rows with identical, non-null measures."""
    if min_run < 2:
        raise ValueError("A run has at least two rows")
    window = series_window(keys, time_col)
    unchanged = df.select(
        *keys,
        time_col,
        *measures,
        *alias_columns(
            _row=F.row_number().over(window),
            _previous=F.lag(time_col).over(window),
            _repeats=all_of(
                F.col(name) == F.lag(name).over(window) for name in measures
            ),
        ),
    ).where("_repeats")
    # Gaps and islands: the difference between the row numbers is constant within a run.
    runs = unchanged.withColumn("_run", F.col("_row") - F.row_number().over(window))
    return (
        runs.groupBy(*keys, "_run")
        .agg(
            utc_date(F.min("_previous")).alias("first_date"),
            utc_date(F.max(time_col)).alias("last_date"),
            (F.count("*") + 1).alias("n_rows"),
            *(F.min(name).alias(name) for name in measures),
        )
        .where(F.col("n_rows") >= min_run)
        .drop("_run")
    )


def check_chronology(
    df: DataFrame, keys: Sequence[str], time_col: str, arrival_col: str
) -> DataFrame:
    """Find rows that are future-dated on arrival or arrive out of order within their series."""
    lag_days = epoch_day(arrival_col) - epoch_day(time_col)
    later_days_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(time_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_later_arrival = F.min(F.when(lag_days >= 0, F.col(arrival_col))).over(
        later_days_window
    )
    problem = first_matching_label(
        {"future": lag_days < 0, "out_of_order": min_later_arrival < F.col(arrival_col)}
    )
    return df.withColumns({"problem": problem, "lag_days": lag_days}).where(
        F.isnotnull("problem")
    )


def find_rolling_outliers(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    baseline_rows: int = 20,
    z_threshold: float = 5.0,
) -> DataFrame:
    """Find z-score outliers relative to the preceding ``baseline_rows`` non-null values."""
    values = unpivot_measures(df.repartition(*keys), [*keys, time_col], measures)
    window = series_window([*keys, "measure"], time_col)
    baseline_window = window.rowsBetween(-baseline_rows, -1)
    with_stats = values.withColumns(
        {
            "baseline_mean": F.avg("measure_value").over(baseline_window),
            "_deviation": F.stddev_pop("measure_value").over(baseline_window),
            "_row": F.row_number().over(window),
        }
    )
    return (
        with_stats.withColumn(
            "z_score", z_score("measure_value", "baseline_mean", "_deviation")
        )
        .where((F.col("_row") > baseline_rows) & (F.col("z_score") > z_threshold))
        .drop("_deviation", "_row")
    )


def find_sigma_clipped_outliers(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    z_threshold: float = 5.0,
) -> DataFrame:
    """Return the values removed by iterative sigma clipping, with the iteration as ``round_no``.

    Spark first filters to the few series that contain an outlier. Only those reach the clipping
    UDF, which iterates to convergence within a single pass over the data.
    """
    group_keys = [*keys, "measure"]
    quotes = df.select(*keys, time_col, *measures).repartition(*keys)
    candidates = (
        score_suspect_series(quotes, keys, measures, z_threshold, null_policy="omit")
        .where(F.isnotnull("measure_value"))
        .groupBy(*group_keys)
        .agg(F.collect_list(F.struct(time_col, "measure_value")).alias("_points"))
    )
    arrow_return_type = to_arrow_type(_REMOVALS_SCHEMA)

    @F.arrow_udf(_REMOVALS_SCHEMA)
    def sigma_clip(batch: pa.Array) -> pa.Array:
        removals = [
            _sigma_clip(series.values.to_numpy(), z_threshold) for series in batch
        ]
        return pa.array(removals, arrow_return_type)

    outliers = candidates.select("*", F.inline(sigma_clip("_points.measure_value")))
    return outliers.withColumn("_point", F.get("_points", "index")).select(
        *keys,
        f"_point.{time_col}",
        "measure",
        "_point.measure_value",
        "round_no",
        "z_score",
    )


def _sigma_clip(values: np.ndarray, z_threshold: float) -> list[tuple[int, int, float]]:
    """Return each removed value's index, iteration number and z-score in that iteration."""
    removals, indices, round_no = [], np.arange(len(values)), 1
    while len(remaining := values[indices]) and remaining.min() < remaining.max():
        scores = np.abs(remaining - remaining.mean()) / remaining.std()
        is_outlier = scores > z_threshold
        if not is_outlier.any():
            break
        removals += [
            (i, round_no, z) for i, z in zip(indices[is_outlier], scores[is_outlier])
        ]
        indices, round_no = indices[~is_outlier], round_no + 1
    return removals


def find_volume_drops(
    df: DataFrame,
    key: str,
    time_col: str,
    history_days: int = 10,
    min_ratio: float = 0.5,
) -> DataFrame:
    """Find business days on which a key's row count is below ``min_ratio`` times ``usual_rows``.

    ``usual_rows`` is the median count over the preceding ``history_days`` business days, including
    days with no rows.
    """
    counts = df.groupBy(key, utc_date(time_col).alias("_own_day")).count()
    next_day = F.lead("_own_day").over(series_window([key], "_own_day"))
    date_ranges = counts.withColumn("_next_day", next_day)
    daily_counts = (
        date_ranges.withColumn("day", F.explode(_date_range("_own_day", "_next_day")))
        .where(is_business_day("day"))
        .selectExpr(key, "day", "if(day = _own_day, count, 0) AS n_rows")
    )
    baseline_window = series_window([key], "day").rowsBetween(-history_days, -1)
    has_history = F.count("*").over(baseline_window) == history_days
    baseline = F.when(has_history, frame_median(F.col("n_rows"), baseline_window))
    with_baseline = daily_counts.withColumn("usual_rows", baseline)
    return with_baseline.where(F.col("n_rows") < F.col("usual_rows") * min_ratio)


def _date_range(start_col: str, end_col: str) -> Column:
    """Return the dates in ``[start_col, end_col)``, or only the start date if the end is null."""
    return F.sequence(start_col, F.coalesce(F.date_sub(end_col, 1), start_col))
