"""Feature engineering on the cleaned feed. No row depends on later rows (no look-ahead)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.columns import alias_columns
from sluice.functions.dates import epoch_day
from sluice.operators.series import fill_gaps, series_window
from sluice.plans.feed.cleaning import (
    KEY,
    MEASURES,
    SERIES_KEY_BY_STOCK,
    TRADE_TIME_COLUMN,
    read_clean_feed,
)
from sluice.plans.feed.extraction import STEM
from sluice.storage.stages import Stages


def feed_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing business days into each series and forward-fill the measures."""
    filled_df = fill_gaps(
        read_clean_feed(spark, data_dir),
        SERIES_KEY_BY_STOCK,
        TRADE_TIME_COLUMN,
        MEASURES,
    )
    return filled_df.select(*KEY, *MEASURES, "is_inserted", "measure_one_age_days")


def feed_model_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feed with lag features and measure_two min-max scaled over an expanding window."""
    window = series_window(SERIES_KEY_BY_STOCK, TRADE_TIME_COLUMN)
    expanding_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day = epoch_day(TRADE_TIME_COLUMN)
    lagged_df = read_clean_feed(spark, data_dir).select(
        *KEY,
        *MEASURES,
        "stats__dow",
        *alias_columns(
            prev_measure_one=F.lag("measure_one").over(window),
            days_since_prev=day - F.lag(day).over(window),
            measure_one_mean5=F.avg("measure_one").over(window.rowsBetween(-5, -1)),
            low=F.min("measure_two").over(expanding_window).cast("double"),
            high=F.max("measure_two").over(expanding_window),
        ),
    )
    scaled = F.expr("try_divide(measure_two - low, high - low)")
    features_df = lagged_df.withColumn("measure_two_scaled", scaled).drop("low", "high")
    return Stages.under(spark, out_dir, STEM).write("features", features_df)
