"""Validation, statistics and formatting helpers for floating-point columns."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.columns import ColumnOrName, as_column, let

_BINS_PER_DOUBLING = 32


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def z_score(value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName) -> Column:
    """Return the absolute z-score of a value, or null if ``stddev`` is zero."""
    return finite_or_null(
        F.try_divide(F.abs(as_column(value) - as_column(mean)), stddev)
    )


def signed_log(value: ColumnOrName) -> Column:
    """Apply a log-like transform (asinh) that is also defined for zero and negative values."""
    return F.asinh(as_column(value).cast("double"))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def approx_median_abs(value: ColumnOrName) -> Column:
    """Return an aggregate that estimates the median absolute value to within about 1%.

    Values are counted in logarithmic bins. Unlike a quantile sketch, this is deterministic
    regardless of partitioning, so models that depend on it are reproducible.
    """
    bins = F.rint(F.log2(F.abs(value) + sys.float_info.min) * _BINS_PER_DOUBLING)
    return F.pow(2.0, F.median(bins) / _BINS_PER_DOUBLING)


def two_decimals(value: ColumnOrName) -> Column:
    """Format a value to two decimal places using half-even rounding."""
    return F.replace(F.format_number(value, 2), F.lit(","))


def plain_decimal(value: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip string, with a fractional part and no exponent."""
    value = as_column(value)
    abs_value = F.abs(value)
    candidates = [F.format_string(f"%.{places}e", abs_value) for places in (14, 15, 16)]
    scientific = F.coalesce(
        *(F.when(text.cast("double") == abs_value, text) for text in candidates)
    )
    text = value.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    # Decimals of up to 15 digits map to distinct doubles, so a cast that short is already minimal.
    is_plain = (F.length(text) <= 16) & ~text.contains("E")
    return F.when(is_plain, text).otherwise(
        F.concat(sign, let(scientific, _expand_scientific_notation))
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    zero = F.lit("0")
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    padded = F.concat(F.repeat(zero, -exponent), digits, F.repeat(zero, exponent))
    decimal_pos = F.greatest(exponent, F.lit(0)) + 1
    fraction = F.regexp_replace(F.substr(padded, decimal_pos + 1), r"(?<=.)0+$", "")
    return F.concat(F.left(padded, decimal_pos), F.lit("."), fraction)
