"""Forecasting and imputing measure_one.

Brokers quote a stock around a common level, each with a stable offset and occasional spikes. Both
models therefore start from a median-based estimate, ``anchor`` (the other brokers' level plus the
series' usual offset), and fit a linear regression to its residuals.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sluice.functions.columns import alias_columns
from sluice.functions.dates import utc_date
from sluice.functions.numbers import finite_or_null, approx_median_abs, signed_log
from sluice.operators.profiling import with_consensus
from sluice.operators.series import frame_median, series_window
from sluice.plans.feed.cleaning import (
    KEY,
    SERIES_KEY_BY_STOCK,
    STOCK_DAY_KEY,
    TRADE_TIME_COLUMN,
    read_clean_feed,
)
from sluice.schemas import QUOTE_SCHEMA, TRANSFORMED_FEED_SCHEMA
from sluice.session import run_concurrently, dense_shuffles
from sluice.storage.scratch import materialize
from sluice.storage.stages import Stages

CUTOFF = date(2024, 2, 1)

# Rows whose absolute residual exceeds this multiple of the median absolute residual are excluded
# from training as spikes. They are unpredictable and would distort the least-squares fit.
_SPIKE_THRESHOLD = 6.0


def forecast(feed: DataFrame, stages: Stages, cutoff: date = CUTOFF) -> DataFrame:
    """Train on quotes before ``cutoff`` and forecast each remaining one from earlier days only."""
    window = series_window(SERIES_KEY_BY_STOCK, TRADE_TIME_COLUMN)
    offset = F.expr("measure_one - consensus")
    observed = feed.filter(F.isnotnull("measure_one"))
    lagged = with_consensus(observed, STOCK_DAY_KEY, "measure_one").select(
        *KEY,
        *alias_columns(
            actual=F.col("measure_one"),
            baseline=F.lag("measure_one").over(window),
            before_baseline=F.lag("measure_one", 2).over(window),
            level=F.lag("consensus").over(window),
            usual_level=F.avg("consensus").over(window.rowsBetween(-20, -1)),
            usual_offset=frame_median(offset, window.rowsBetween(-7, -1)),
        ),
    )
    examples = _build_examples(
        lagged.filter(F.isnotnull("baseline")).withColumn(
            "anchor", F.expr("level + usual_offset")
        ),
        kept=KEY,
        features=[
            "usual_level - level",
            "if(baseline = before_baseline, baseline - anchor, 0)",
        ],
    )
    is_train = utc_date(TRADE_TIME_COLUMN) < cutoff
    model = _fit(examples.filter(is_train), stages)
    forecasts = _predict(model, examples.filter(~is_train), fallback=F.col("baseline"))
    _report_errors(forecasts, stages)
    return forecasts.select(*KEY, "actual", "baseline", "predicted")


def impute(feed: DataFrame, stages: Stages, cutoff: date = CUTOFF) -> DataFrame:
    """Impute missing measure_one values; for evaluation, predict observed ones from ``cutoff`` on.

    No prediction uses its own target value. The feed is written out with missing values imputed.
    """
    window = series_window(SERIES_KEY_BY_STOCK, TRADE_TIME_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_train = utc_date(TRADE_TIME_COLUMN) < cutoff
    offset = F.expr("measure_one - peer_median")
    log_volume = signed_log("measure_two")
    with dense_shuffles(stages.spark):
        feed = materialize(feed.select(TRANSFORMED_FEED_SCHEMA.names), "feed")
    # Lineage columns dominate row size, so carry them through the windows only for rows to impute.
    lineage = F.when(
        F.isnull("measure_one"), F.struct(*feed.drop(*QUOTE_SCHEMA.names).columns)
    )
    quotes = feed.select(*QUOTE_SCHEMA.names, lineage.alias("rest"))
    windowed = with_consensus(quotes, STOCK_DAY_KEY, "measure_one").select(
        "*",
        *alias_columns(
            actual=F.col("measure_one"),
            baseline=F.last("measure_one", ignorenulls=True).over(preceding_window),
            usual_offset=frame_median(offset, window.rowsBetween(-7, -1)),
            last_offset=F.last(offset, ignorenulls=True).over(preceding_window),
            next_offset=_lead_within_split(offset, is_train, window),
            next_value=_lead_within_split(F.col("measure_one"), is_train, window),
            volume_change=F.tanh(log_volume - F.lag(log_volume).over(window)),
        ),
    )
    anchor = "coalesce(peer_median + coalesce(usual_offset, next_offset, 0), baseline, next_value)"
    examples = _build_examples(
        windowed.withColumn("anchor", F.expr(anchor)),
        kept=[*KEY, "measure_two", "rest"],
        features=[
            # The median of three offsets tracks a level shift but is robust to a single spike.
            "sort_array(array(last_offset, nvl(next_offset, usual_offset), usual_offset))[1]"
            " - usual_offset",
            "if(volume_change = 0, baseline - anchor, 0)",
            "volume_change",
        ],
    )
    model = _fit(examples.filter(is_train), stages)
    train_median = (
        examples.filter(is_train).agg(F.percentile_approx("actual", 0.5)).scalar()
    )
    predictions = _predict(model, examples, fallback=F.zeroifnull(train_median))

    is_missing = F.isnull("actual")
    observed = feed.filter(F.isnotnull("measure_one")).withColumn(
        "is_estimated", F.lit(False)
    )
    imputed = predictions.filter(is_missing).selectExpr(
        *KEY,
        "predicted AS measure_one",
        "measure_two",
        "rest.*",
        "true AS is_estimated",
    )
    imputed_feed = observed.unionByName(imputed)
    missing_or_test = predictions.filter(is_missing | ~is_train)
    run_concurrently(
        stages.spark,
        lambda: stages.write("imputed", imputed_feed),
        lambda: _report_errors(missing_or_test, stages),
    )
    return missing_or_test.select(*KEY, "actual", "baseline", "predicted")


def _lead_within_split(value: Column, is_train: Column, window: WindowSpec) -> Column:
    """Return the next row's value, or null across the train/test boundary to prevent leakage."""
    return F.when(F.lead(is_train).over(window) == is_train, F.lead(value).over(window))


def _build_examples(
    rows: DataFrame, kept: Sequence[str], features: Sequence[str]
) -> DataFrame:
    inputs = F.array(
        *(F.zeroifnull(finite_or_null(F.expr(feature))) for feature in features)
    )
    examples = rows.select(
        *kept, "actual", "baseline", "anchor", inputs.alias("inputs")
    )
    return materialize(examples, "examples").withColumn(
        "features", array_to_vector("inputs")
    )


def _fit(examples: DataFrame, stages: Stages) -> LinearRegressionModel | None:
    """Fit, save and reload the residual model. Return None if there are no usable training rows."""
    residuals = examples.select(
        "features", finite_or_null(F.expr("actual - anchor")).alias("label")
    )
    median_abs_residual = residuals.agg(approx_median_abs("label")).first()[0]
    if median_abs_residual is None:
        return None
    inliers = residuals.filter(F.abs("label") <= _SPIKE_THRESHOLD * median_abs_residual)
    model = LinearRegression(solver="normal", regParam=1e-6).fit(inliers)
    model.write().overwrite().save(stages.path("model"))
    return LinearRegressionModel.load(stages.path("model"))


def _predict(
    model: LinearRegressionModel | None, examples: DataFrame, fallback: Column
) -> DataFrame:
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", F.lit(0.0))
    )
    corrected = finite_or_null(F.expr("anchor + prediction"))
    return scored.withColumn("predicted", F.coalesce(corrected, fallback))


def _report_errors(predictions: DataFrame, stages: Stages) -> None:
    metrics = predictions.filter(
        "actual IS NOT NULL AND baseline IS NOT NULL"
    ).selectExpr(
        "count(*) AS test_rows",
        "avg(abs(predicted - actual)) AS model_mae",
        "avg(abs(baseline - actual)) AS baseline_mae",
    )
    stages.report("evaluation", **metrics.first().asDict())


def learned_measure_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast each series' next measure_one, alongside a naive last-value baseline."""
    stages = Stages.under(spark, out_dir, "forecast")
    return forecast(read_clean_feed(spark, data_dir), stages, cutoff)


def learned_measure_imputation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Impute missing measure_one values from other brokers, neighbouring days and measure_two."""
    stages = Stages.under(spark, out_dir, "imputation")
    return impute(read_clean_feed(spark, data_dir, by_day=True), stages, cutoff)
