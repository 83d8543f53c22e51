"""Monitoring metrics for the feed and its brokers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import alias_columns
from sluice.functions.dates import format_date, is_business_day, utc_date
from sluice.operators import profiling
from sluice.operators.cleaning import drop_null_keys
from sluice.operators.joins import union_all
from sluice.plans.feed import validation
from sluice.plans.feed.cleaning import (
    MEASURES,
    RENAMES,
    STOCK_DAY_KEY,
    TRADE_TIME_COLUMN,
    read_clean_feed,
    read_records,
)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Rollup level names, indexed by grouping ID.
_GRAINS = ["broker_month", "broker", "month", "total"]


def feed_metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise both measures by broker and month, with subtotals and a grand total."""
    feed_df = read_clean_feed(spark, data_dir).withColumn(
        "month", F.trunc(utc_date(TRADE_TIME_COLUMN), "month")
    )
    metrics_df = profiling.feed_metrics(
        feed_df, ["broker", "month"], MEASURES, "stock_id"
    )
    total_label = F.lit("ALL")
    return metrics_df.select(
        *alias_columns(
            grain=F.get(F.lit(_GRAINS), F.col("level").cast("int")),
            broker=F.coalesce("broker", total_label),
            trading_month=F.coalesce(format_date("month", "yyyy-MM"), total_label),
        ),
        "measure",
        "n_rows",
        F.col("n_distinct").alias("stocks"),
        "null_rate",
        "mean_value",
        "stddev_value",
        "min_value",
        "max_value",
    )


def broker_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw and clean row counts, findings and business-day coverage by broker and month."""
    raw_df = drop_null_keys(read_records(spark, data_dir), ["source", "date"])
    feed_df = validation.read_stored_quotes(spark, data_dir)
    trading_date = utc_date(TRADE_TIME_COLUMN)
    metric_sources = {
        "raw_rows": (raw_df.withColumnRenamed("source", "broker"), F.col("date")),
        "clean_rows": (feed_df, trading_date),
        "null_findings": (validation.NULL_MEASURES(feed_df), trading_date),
        "outlier_findings": (validation.OUTLIERS(feed_df), trading_date),
        "exact_one_findings": (validation.EXACT_ONES(feed_df), trading_date),
        "missing_weekdays": (
            validation.MISSING_WEEKDAYS(feed_df),
            F.col("missing_date"),
        ),
    }
    events_df = union_all(
        df.select("broker", *alias_columns(day=day, tally=F.lit(name)))
        for name, (df, day) in metric_sources.items()
    )

    def is_metric(name: str) -> Column:
        return F.col("tally") == name

    covered_count = F.count_if(is_metric("clean_rows") & is_business_day("day"))
    monthly_df = events_df.groupBy(
        "broker", F.trunc("day", "month").alias("month")
    ).agg(
        *(F.count_if(is_metric(name)).alias(name) for name in metric_sources),
        covered_count.alias("covered"),
    )
    return monthly_df.select(
        "broker",
        format_date("month", "yyyy-MM").alias("trading_month"),
        *metric_sources,
        F.expr("try_divide(covered, covered + missing_weekdays) AS completeness"),
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each broker's measures, with at most 0.1% rank error."""
    feed_df = read_clean_feed(spark, data_dir)
    return profiling.approx_percentiles(feed_df, ["broker"], MEASURES, PERCENTILES)


def approx_distinct_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each broker's distinct stock count per day and over the trailing 28 days."""
    records = drop_null_keys(read_records(spark, data_dir), list(RENAMES))
    coverage_df = profiling.approx_trailing_distinct(
        records, ["source"], "date", "id", days=28
    )
    return coverage_df.toDF(
        "broker", "trading_date", "n_rows", "stocks_day", "stocks_28d"
    )


def feed_broker_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broker's monthly mean deviation from the median quote of the other brokers."""
    feed_df = read_clean_feed(spark, data_dir)
    consensus_df = profiling.with_consensus(feed_df, STOCK_DAY_KEY, "measure_one")
    deviation = F.expr("measure_one - peer_median")
    monthly_df = (
        consensus_df.filter(deviation.isNotNull())
        .groupBy(
            "broker",
            F.trunc(utc_date(TRADE_TIME_COLUMN), "month").alias("trading_month"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(deviation).alias("mean_gap"),
            F.avg(F.abs(deviation)).alias("mean_absolute_gap"),
        )
    )
    return monthly_df.withColumn(
        "trading_month", format_date("trading_month", "yyyy-MM")
    )
