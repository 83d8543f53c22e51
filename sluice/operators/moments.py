"""Running moments for updating a series' mean and standard deviation without rereading old rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.columns import struct_of
from sluice.schemas import DOUBLE, LONG, record

MOMENTS = record(n=LONG, mean=DOUBLE, squares=DOUBLE, low=DOUBLE, high=DOUBLE)


def aggregate_moments(measure: str) -> Column:
    """Compute a group's count, mean, sum of squared deviations, minimum and maximum."""
    value = F.col(measure).cast("double")
    n, mean, variance, minimum, maximum = (
        agg_func(value) for agg_func in (F.count, F.avg, F.var_pop, F.min, F.max)
    )
    return struct_of(n=n, mean=mean, squares=variance * n, low=minimum, high=maximum)


def merge_moments(left: Column, right: Column) -> dict[str, Column]:
    """Merge the moments of two samples (Chan, Golub and LeVeque, 1979). Either may be empty."""
    n = F.zeroifnull(left["n"]) + right["n"]
    delta = right["mean"] - left["mean"]
    weight = F.try_divide(right["n"], n)
    squares = (left["squares"], right["squares"], delta * delta * left["n"] * weight)
    return {
        "n": n,
        "mean": F.coalesce(left["mean"] + delta * weight, left["mean"], right["mean"]),
        "squares": sum(map(F.zeroifnull, squares)),
        "low": F.least(left["low"], right["low"]),
        "high": F.greatest(left["high"], right["high"]),
    }
