"""Unsupervised anomaly detection for the feed, using both measures jointly.

Each quote has two residuals. The first is measure_one's deviation from the other brokers that day,
net of the series' usual offset, so market-wide moves are not flagged. The second is measure_two's
log-scale deviation from the series' centred rolling median. The model holds the scales and
correlation of the residuals per broker, estimated from medians and signs to be robust to outliers.
A quote's score is its Mahalanobis distance.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import first_matching_label, alias_columns
from sluice.functions.numbers import finite_or_null, approx_median_abs, signed_log
from sluice.operators.joins import lookup
from sluice.operators.profiling import with_consensus
from sluice.operators.series import frame_median, series_window
from sluice.plans.feed.cleaning import (
    KEY,
    MEASURES,
    SERIES_KEY_BY_STOCK,
    STOCK_DAY_KEY,
    TRADE_TIME_COLUMN,
    read_clean_feed,
)
from sluice.storage.scratch import materialize
from sluice.storage.stages import Stages

# Median absolute deviation (MAD) of the standard normal distribution.
_NORMAL_MAD = 0.6745
_MIN_SCALE = 1e-6
_MAX_CORRELATION = 0.95
# Shrinkage strength: the pooled estimate counts as this many quotes in each broker's model.
_POOLED_WEIGHT = 50
_PARAMETERS = ("scale_one", "scale_two", "correlation")


def residuals(feed: DataFrame) -> DataFrame:
    """Compute ``residual_one`` and ``residual_two`` per quote; null if the measure is missing."""
    centred_window = series_window(SERIES_KEY_BY_STOCK, TRADE_TIME_COLUMN).rowsBetween(
        -7, 7
    )
    value = F.col("measure_one")
    log_volume = signed_log("measure_two")
    offset = F.expr("measure_one - peer_median")
    # With no peer brokers, fall back to the series' own rolling median.
    no_peer_value = F.when(F.isnull("peer_median"), value)
    residual_one = F.coalesce(
        offset - frame_median(offset, centred_window),
        no_peer_value - frame_median(no_peer_value, centred_window),
    )
    residual_two = log_volume - frame_median(log_volume, centred_window)
    residuals_df = with_consensus(feed, STOCK_DAY_KEY, "measure_one").select(
        *KEY,
        *MEASURES,
        *alias_columns(residual_one=residual_one, residual_two=residual_two),
    )
    return residuals_df.withColumn("residual_one", finite_or_null("residual_one"))


def fit(residuals_df: DataFrame) -> DataFrame:
    """Estimate residual scales and correlation per broker, plus a pooled row with a null broker.

    Per-broker estimates are shrunk towards the pooled ones, more so for brokers with fewer quotes.
    """
    scales = {
        f"scale_{name}": F.greatest(
            approx_median_abs(f"residual_{name}") / _NORMAL_MAD, F.lit(_MIN_SCALE)
        )
        for name in ("one", "two")
    }
    sign_agreement = F.zeroifnull(
        F.avg(F.sign("residual_one") * F.sign("residual_two"))
    )
    correlation = F.sin(sign_agreement * (math.pi / 2)) * _MAX_CORRELATION
    model = residuals_df.rollup("broker").agg(
        F.count("*").alias("n_rows"), *alias_columns(**scales, correlation=correlation)
    )
    model = materialize(model, "broker-figures")
    pooled = model.filter(F.isnull("broker")).select(F.struct(*_PARAMETERS)).scalar()
    weight = F.col("n_rows") / (F.col("n_rows") + _POOLED_WEIGHT)
    blended = {
        name: weight * F.col(name) + (1 - weight) * pooled[name] for name in _PARAMETERS
    }
    return model.withColumns(blended)


def score(
    residuals_df: DataFrame, model: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Compute signed ``z_one`` and ``z_two``, ``anomaly_score`` and likely ``cause`` per quote."""
    scaled = lookup(residuals_df, model, ["broker"]).selectExpr(
        *KEY,
        *MEASURES,
        "residual_one / scale_one AS z_one",
        "residual_two / scale_two AS z_two",
        "correlation AS r",
    )
    mahalanobis = F.expr("hypot(z_one, (z_two - r * z_one) / sqrt(1 - r * r))")
    distance = F.coalesce(mahalanobis, F.abs("z_one"), F.abs("z_two"), F.lit(0.0))
    is_anomaly = F.col("anomaly_score") > threshold
    is_outlier_one, is_outlier_two = (
        F.abs(name) > threshold for name in ("z_one", "z_two")
    )
    cause = first_matching_label(
        {
            "both": is_outlier_one & is_outlier_two,
            "measure_one": is_outlier_one,
            "measure_two": is_outlier_two,
            "combination": is_anomaly,
        }
    )
    return (
        scaled.withColumn("anomaly_score", distance)
        .withColumns({"is_anomaly": is_anomaly, "cause": cause})
        .drop("r")
    )


def learned_feed_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 5.0,
) -> DataFrame:
    """Fit a per-broker anomaly model on both measures and score every quote."""
    residuals_df = materialize(residuals(read_clean_feed(spark, data_dir)), "residuals")
    model = Stages.under(spark, out_dir, "anomalies").write("model", fit(residuals_df))
    return score(residuals_df, model, threshold)
