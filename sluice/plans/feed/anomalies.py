"""Anomaly checks on the cleaned feed, in addition to the six checks run on every load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.columns import first_matching_label, alias_columns
from sluice.functions.dates import utc_date
from sluice.operators import profiling, series
from sluice.operators.cleaning import drop_null_keys
from sluice.operators.joins import lookup, union_all
from sluice.operators.quality import check_missing_weekdays
from sluice.plans.feed.cleaning import (
    KEY,
    MEASURES,
    SERIES_KEY,
    SERIES_KEY_BY_STOCK,
    STOCK_DAY_KEY,
    TRADE_TIME_COLUMN,
    to_quotes,
    read_clean_feed,
    read_feed_keys,
    read_records,
    filter_valid_quotes,
)
from sluice.sources.tables import read_table


def check_reference_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with an unknown broker or stock, or with quotes outside the listing period."""
    brokers = read_table(spark, data_dir, "brokers").selectExpr(
        "broker", "true AS has_broker"
    )
    securities = read_table(spark, data_dir, "securities").selectExpr(
        "stock_id", "listed_on", "delisted_on", "true AS has_stock"
    )
    quotes = lookup(read_feed_keys(spark, data_dir), securities, ["stock_id"])
    quotes = lookup(quotes, brokers, ["broker"]).withColumn(
        "day", utc_date(TRADE_TIME_COLUMN)
    )
    problems = F.array(
        first_matching_label({"unknown_broker": F.isnull("has_broker")}),
        first_matching_label(
            {
                "unknown_stock": F.isnull("has_stock"),
                "outside_listing": F.expr("day < listed_on OR day > delisted_on"),
            }
        ),
    )
    violations = quotes.select(*SERIES_KEY, "day", F.explode(problems).alias("problem"))
    return (
        violations.filter(F.isnotnull("problem"))
        .groupBy(*SERIES_KEY, "problem")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def check_stale_values(
    spark: SparkSession, data_dir: str, min_run: int = 4
) -> DataFrame:
    """Find runs of consecutive quotes with unchanged measures for each broker and stock."""
    feed = read_clean_feed(spark, data_dir)
    runs = series.check_stale_values(
        feed, SERIES_KEY_BY_STOCK, TRADE_TIME_COLUMN, MEASURES, min_run
    )
    return runs.select(*SERIES_KEY, "first_date", "last_date", "n_rows", *MEASURES)


def check_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated quotes and quotes delivered out of trading-day order."""
    feed = read_clean_feed(spark, data_dir)
    findings = series.check_chronology(
        feed, SERIES_KEY_BY_STOCK, TRADE_TIME_COLUMN, "meta_ingested_at"
    )
    return findings.select(*KEY, "problem", "lag_days", "meta_filename")


def feed_hardcoded_values(
    spark: SparkSession, data_dir: str, one_in_n: int = 100, min_stocks: int = 3
) -> DataFrame:
    """Detect likely sentinels: values that a broker sends frequently across multiple stocks."""
    quotes = to_quotes(drop_null_keys(read_records(spark, data_dir), ["source", "id"]))
    values = profiling.frequent_values(
        quotes, ["broker"], MEASURES, "stock_id", one_in_n
    )
    return values.withColumnRenamed("n_distinct", "stocks").filter(
        F.col("stocks") >= min_stocks
    )


def feed_rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers, including level shifts, against the previous 20 values of each series."""
    feed = read_clean_feed(spark, data_dir)
    outliers = series.find_rolling_outliers(
        feed, SERIES_KEY_BY_STOCK, TRADE_TIME_COLUMN, MEASURES
    )
    return outliers.select(*KEY, "measure", "measure_value", "baseline_mean", "z_score")


def feed_clipped_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers by iterative sigma clipping, including those masked by larger outliers."""
    feed = read_clean_feed(spark, data_dir)
    outliers = series.find_sigma_clipped_outliers(
        feed, SERIES_KEY_BY_STOCK, TRADE_TIME_COLUMN, MEASURES
    )
    return outliers.select(*KEY, "measure", "measure_value", "round_no", "z_score")


def feed_broker_disagreement(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0, min_brokers: int = 3
) -> DataFrame:
    """Flag quotes more than ``tolerance`` from the cross-broker median for their stock and day."""
    feed = read_clean_feed(spark, data_dir)
    deviations = profiling.with_consensus(
        feed, STOCK_DAY_KEY, "measure_one"
    ).selectExpr(
        *KEY,
        "measure_one",
        "n_values AS n_brokers",
        "consensus",
        "measure_one - consensus AS deviation",
    )
    return deviations.filter(
        (F.col("n_brokers") >= min_brokers) & (F.abs("deviation") > tolerance)
    )


def feed_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: business days on which a broker's quote count is below half its baseline."""
    drops = series.find_volume_drops(
        read_feed_keys(spark, data_dir), "broker", TRADE_TIME_COLUMN
    )
    return drops.withColumnRenamed("day", "trading_date")


def feed_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series with missing data per broker and weekday, and classify the cause.

    Most missing-day findings are not caused by the broker. ``cause`` is ``no_market`` if no broker
    quoted that day (e.g. a holiday), ``broker_outage`` if only other brokers did, and ``partial``
    otherwise.
    """
    quotes = filter_valid_quotes(read_records(spark, data_dir))
    missing = check_missing_weekdays(quotes, SERIES_KEY, TRADE_TIME_COLUMN).withColumn(
        "is_gap", F.lit(True)
    )
    present = read_feed_keys(spark, data_dir).withColumn(
        "missing_date", utc_date(TRADE_TIME_COLUMN)
    )
    date_window = Window.partitionBy("missing_date")
    daily_counts = (
        union_all([missing, present])
        .groupBy("broker", "missing_date")
        .agg(
            *alias_columns(
                missing_series=F.count("is_gap"),
                broker_quotes=F.count(TRADE_TIME_COLUMN),
            )
        )
        .withColumn("market_quotes", F.sum("broker_quotes").over(date_window))
    )
    cause = first_matching_label(
        {
            "no_market": F.col("market_quotes") == 0,
            "broker_outage": F.col("broker_quotes") == 0,
            "partial": F.lit(True),
        }
    )
    return daily_counts.filter("missing_series > 0").withColumn("cause", cause)
