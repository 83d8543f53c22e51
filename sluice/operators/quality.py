"""Data-quality checks that return typed findings without dropping data or formatting messages.

When ``scope`` is given, a check runs independently on each group of those columns.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.errors import ValidationError
from sluice.functions.columns import (
    concat_matching_labels,
    alias_columns,
    with_optimizer_barrier,
    struct_of,
)
from sluice.functions.dates import epoch_day
from sluice.functions.numbers import z_score
from sluice.operators.cleaning import has_null
from sluice.operators.joins import lookup, union_all

MAX_ERROR_MESSAGES = 100

# Days are stored in bitmaps, one long per nine-week block, starting on Monday 1969-12-29.
_BLOCK_DAYS = 63
_DAYS_FROM_MONDAY_TO_EPOCH = 3
_WEEKDAY_BITS = [bit for bit in range(_BLOCK_DAYS) if bit % 7 < 5]
_WEEKDAY_MASK = sum(1 << bit for bit in _WEEKDAY_BITS)


@dataclass(frozen=True)
class Check:
    """A named check. ``find(df, scope)`` returns the scope columns and an ``error_message``.

    ``compares_rows`` marks a check that needs the rows of a series in the same partition.
    """

    error_type: str
    find: Callable[[DataFrame, Sequence[str]], DataFrame]
    compares_rows: bool = False

    def __call__(self, df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Return the findings, with ``error_type`` and ``error_message`` as the last columns."""
        findings = self.find(df, scope)
        context = [name for name in findings.columns if name != "error_message"]
        return findings.select(
            *context, F.lit(self.error_type).alias("error_type"), "error_message"
        )


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    scope: Sequence[str] = (),
    partitioned_df: DataFrame | None = None,
) -> DataFrame:
    """Run all checks and union their findings, including ``check_no`` and any context columns.

    Each check scans ``df`` separately, so it should be materialized. If ``partitioned_df`` (the
    input partitioned by series) is given, checks that compare rows use it to share one shuffle.
    """
    series_df = df if partitioned_df is None else partitioned_df
    return union_all(
        check(series_df if check.compares_rows else df, scope).withColumn(
            "check_no", F.lit(number)
        )
        for number, check in enumerate(checks, start=1)
    )


def summarize_findings(findings: DataFrame, error_types: Sequence[str]) -> DataFrame:
    """Rank error types by descending finding count, including zeros. Ties keep the given order."""
    counts = [
        struct_of(
            negated=-F.count_if(F.col("error_type") == name),
            listed=F.lit(index),
            error_type=F.lit(name),
        )
        for index, name in enumerate(error_types)
    ]
    sorted_counts = findings.agg(F.sort_array(F.array(*counts)).alias("tallies"))
    return sorted_counts.select(F.posexplode("tallies")).selectExpr(
        "col.error_type", "-col.negated AS findings", "pos + 1 AS sort_no"
    )


def enforce_quality_gate(findings: DataFrame, order_by: Sequence[str]) -> None:
    """Raise ``ValidationError`` with the first error messages if there are any findings."""
    first_rows = (
        findings.orderBy(*order_by).select("error_message").take(MAX_ERROR_MESSAGES)
    )
    if first_rows:
        messages = "\n".join(row.error_message for row in first_rows)
        raise ValidationError(
            f"{findings.count()} findings, starting with:\n{messages}"
        )


def check_group_volume(
    df: DataFrame,
    key: str,
    sigmas: float = 2.0,
    min_rows: float = 1.0,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Find values of ``key`` with unusually low row counts; see ``find_low_volume_groups``."""
    counts = df.groupBy(*scope, key).agg(F.count("*").alias("n_rows"))
    return find_low_volume_groups(counts, sigmas, min_rows, scope)


def find_low_volume_groups(
    counts: DataFrame,
    sigmas: float = 2.0,
    min_rows: float = 1.0,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the groups whose ``n_rows`` is below a ``threshold`` computed across all groups.

    The threshold is the mean minus ``sigmas`` population standard deviations, with a lower bound
    of ``min_rows``.
    """
    window = Window.partitionBy(*scope)
    n_rows = F.col("n_rows").cast("decimal(18, 0)")
    n_groups = F.count("*").over(window)
    total = F.sum(n_rows).over(window)
    # Integer arithmetic prevents rounding errors from flagging a group exactly at the threshold.
    scaled_stddev = F.sqrt(
        n_groups * F.sum(n_rows * n_rows).over(window) - total * total
    )
    threshold = F.greatest(
        (total.cast("double") - sigmas * scaled_stddev) / n_groups,
        F.lit(float(min_rows)),
    )
    return counts.withColumn("threshold", threshold).filter("n_rows < threshold")


def check_primary_key(
    df: DataFrame, keys: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row of null and duplicate counts per scope with primary key violations.

    ``<key>_nulls`` counts the nulls in each key column. ``duplicate_rows`` counts all rows with a
    duplicate key, using null-safe equality. ``duplicate_groups`` counts only the duplicate keys
    that contain no nulls.
    """
    row_count = F.col("count")
    is_duplicate = row_count > 1
    has_null_key = has_null(keys)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    violations = df.groupBy(*scope, *keys).count().filter(is_duplicate | has_null_key)
    totals = violations.groupBy(*scope).agg(
        *(count_rows_where(F.isnull(key)).alias(f"{key}_nulls") for key in keys),
        count_rows_where(is_duplicate).alias("duplicate_rows"),
        F.count_if(is_duplicate & ~has_null_key).alias("duplicate_groups"),
    )
    return totals.filter(F.isnotnull("duplicate_rows"))


def check_null_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the rows with null measures, listing the affected columns in ``null_measures``."""
    null_measures = concat_matching_labels(
        {measure: F.isnull(measure) for measure in measures}
    )
    return df.filter(has_null(measures)).withColumn("null_measures", null_measures)


def check_exact_value(df: DataFrame, column: str, value: float = 1.0) -> DataFrame:
    """Return the rows where ``column`` exactly equals a suspected hard-coded value."""
    return df.filter(F.col(column) == value)


def check_allowed_values(df: DataFrame, column: str, allowed: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value has no match in the same column of ``allowed``."""
    return lookup(df, allowed.select(column), [column], "left_anti")


def check_outliers(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    z_threshold: float = 5.0,
    null_policy: str = "propagate",
) -> DataFrame:
    """Return the rows, once per ``measure``, whose z-score in their series exceeds ``z_threshold``.

    The mean and population standard deviation include the row itself. With
    ``null_policy="propagate"``, any null skips that measure for the whole series; with ``"omit"``,
    nulls are ignored.
    """
    scored = score_suspect_series(df, keys, measures, z_threshold, null_policy)
    return scored.filter(F.col("z_score") > z_threshold)


def score_suspect_series(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    z_threshold: float,
    null_policy: str,
) -> DataFrame:
    """Compute ``z_score`` for all rows of each series and ``measure`` that contains an outlier.

    Each series is aggregated first, and its rows are scored only if its min or max is an outlier.
    ``df`` is scanned twice, so materialize it or partition it by the keys.
    """
    if null_policy not in ("propagate", "omit"):
        raise ValueError(f"Unknown null policy: {null_policy}")
    # Spark reuses a shuffle for both reads only if it cannot prune their columns differently.
    df = with_optimizer_barrier(df, df.drop(*keys).columns)
    profiles = [
        struct_of(
            measure=F.lit(measure),
            _mean=F.avg(measure),
            _deviation=F.stddev_pop(measure),
            _low=F.min(measure).cast("double"),
            _high=F.max(measure).cast("double"),
            _is_complete=F.count(measure) == F.count("*"),
        )
        for measure in measures
    ]
    series_stats = df.groupBy(*keys).agg(F.array(*profiles).alias("_profiles"))
    max_z = F.greatest(
        *(z_score(bound, "_mean", "_deviation") for bound in ("_low", "_high"))
    )
    candidates = series_stats.select(*keys, F.inline("_profiles")).filter(
        max_z > z_threshold
    )
    candidates = candidates.filter("_low < _high")
    if null_policy == "propagate":
        candidates = candidates.filter("_is_complete")

    value = F.coalesce(
        *(
            F.when(F.col("measure") == name, F.col(name).cast("double"))
            for name in measures
        )
    )
    return df.join(candidates, list(keys)).select(
        *df.columns,
        "measure",
        *alias_columns(
            measure_value=value, z_score=z_score(value, "_mean", "_deviation")
        ),
    )


def check_missing_weekdays(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return each Monday-to-Friday ``missing_date`` between the first and last row of a series.

    Observed dates are aggregated with bitwise OR into one bitmap per nine weeks before the shuffle.
    Duplicate rows therefore add no shuffle cost, and ``df`` need not be deduplicated.
    """
    day = epoch_day(time_col) + _DAYS_FROM_MONDAY_TO_EPOCH
    bits = df.withColumns(
        {"_block": F.floor(day / _BLOCK_DAYS), "_bit": F.pmod(day, _BLOCK_DAYS)}
    )
    bitmaps = bits.groupBy(*keys, "_block").agg(F.expr("bit_or(1L << _bit) AS _seen"))
    window = Window.partitionBy(*keys).orderBy("_block")
    with_adjacent_blocks = bitmaps.filter(F.isnotnull("_seen")).withColumns(
        {
            "_previous": F.lag("_block").over(window),
            "_next": F.lead("_block").over(window),
        }
    )
    # Generate the empty blocks between each populated block and the next.
    all_blocks = with_adjacent_blocks.selectExpr(
        "*", "explode(sequence(_block, coalesce(_next - 1, _block))) AS _spanned"
    ).withColumn("_present", F.expr("if(_spanned = _block, _seen, 0L)"))
    weekdays = all_blocks.filter(f"(~_present & {_WEEKDAY_MASK}) != 0").selectExpr(
        "*", f"explode(array({', '.join(map(str, _WEEKDAY_BITS))})) AS _bit"
    )
    is_missing = "bit_get(_present, _bit) = 0"
    has_earlier = "_previous IS NOT NULL OR _spanned > _block OR (_seen & ((1L << _bit) - 1)) != 0"
    has_later = "_next IS NOT NULL OR (_seen >> _bit) != 0"
    missing = weekdays.filter(is_missing).filter(has_earlier).filter(has_later)
    unix_day = (
        F.col("_spanned") * _BLOCK_DAYS + F.col("_bit") - _DAYS_FROM_MONDAY_TO_EPOCH
    )
    return missing.select(
        *keys, F.date_from_unix_date(unix_day.cast("int")).alias("missing_date")
    )
