"""Transform stage: clean parsed records into one quote per broker, stock and trading day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.errors import TransformationError, failing_as
from sluice.functions.columns import (
    ColumnOrName,
    first_matching_label,
    hash_prefixed_keys,
    alias_columns,
)
from sluice.functions.dates import midnight_utc
from sluice.functions.numbers import finite_or_null
from sluice.operators import cleaning
from sluice.operators.ordering import sort_series
from sluice.plans.feed.extraction import STEM
from sluice.schemas import ARRIVAL_SCHEMA, PARSED_FEED_SCHEMA, TRANSFORMED_FEED_SCHEMA
from sluice.session import run_concurrently, dense_shuffles
from sluice.sources.tables import read_dense_table
from sluice.storage.buckets import Buckets
from sluice.storage.stages import PARSED, TRANSFORMED, Stages, open_stage

TRADE_TIME_COLUMN = "trading_datetime"
SERIES_KEY = ("broker", "stock_id")
KEY = (*SERIES_KEY, TRADE_TIME_COLUMN)
STOCK_DAY_KEY = ("stock_id", TRADE_TIME_COLUMN)
MEASURES = ("measure_one", "measure_two")
DELIVERY_KEY = ("meta_filename", "meta_ingested_at")
ARRIVAL_ORDER = ("meta_ingested_at", "meta_filename", "row_ordinal")

# The series key with the higher-cardinality column first, since sorts compare that one cheaply.
SERIES_KEY_BY_STOCK = SERIES_KEY[::-1]

# Broker A sends 1.0 as a sentinel for missing values.
SENTINEL = {"source": "A", "measure_one": 1.0}
RENAMES = {"id": "stock_id", "date": TRADE_TIME_COLUMN, "source": "broker"}


def drop_conditions() -> dict[str, Column]:
    """Return the drop condition for each step of ``filter_valid_quotes``, in step order."""
    return {
        "blank_id": F.isnull("id"),
        "sentinel": cleaning.is_sentinel(SENTINEL),
        "null_key": cleaning.has_null(["source", "date"]),
    }


def to_quotes(records: DataFrame) -> DataFrame:
    """Conform parsed records to the feed's column names and types without dropping any."""
    typed = records.withColumns(
        {"date": midnight_utc("date"), "measure_one": finite_or_null("measure_one")}
    )
    return cleaning.conform_columns(typed, RENAMES)


def filter_valid_quotes(records: DataFrame) -> DataFrame:
    """Return the quotes with a complete key and no sentinel value. Duplicates are retained."""
    records = cleaning.drop_blank(records, "id")
    records = cleaning.drop_sentinel(records, SENTINEL)
    return to_quotes(cleaning.drop_null_keys(records, ["source", "date"]))


def clean_feed(
    records: DataFrame,
    order_by: Sequence[ColumnOrName] = ARRIVAL_ORDER,
    by_day: bool = False,
) -> DataFrame:
    """Deduplicate to the first valid quote per key and add calendar features.

    Sentinels are dropped before deduplication, so a valid quote that follows a sentinel is kept.

    Quotes are clustered by series, or by day and broker with ``by_day``; the resulting rows are the
    same. Use ``by_day`` when retaining lineage columns: adjacent rows then tend to share a source
    file and calendar features, which compress well in this shuffle and the next.
    """
    key = (TRADE_TIME_COLUMN, *SERIES_KEY) if by_day else KEY
    deduplicated = cleaning.dedupe_first(filter_valid_quotes(records), key, order_by)
    return cleaning.calendar_features(deduplicated, TRADE_TIME_COLUMN)


def clean_each_delivery(records: DataFrame) -> DataFrame:
    """Clean records like ``clean_feed``, but deduplicate within each delivery."""
    key = [*DELIVERY_KEY, TRADE_TIME_COLUMN, *SERIES_KEY]
    deduplicated = cleaning.dedupe_first(
        filter_valid_quotes(records), key, ["row_ordinal"]
    )
    return cleaning.calendar_features(deduplicated, TRADE_TIME_COLUMN)


def delivery_order() -> list[ColumnOrName]:
    """Return the arrival sort order for a parsed stage, where a load's files share an ingest time."""
    return [
        F.coalesce("arrived_at", "meta_ingested_at"),
        "meta_filename",
        "row_ordinal",
    ]


def series_buckets(spark: SparkSession, num_buckets: int = 0) -> Buckets:
    """Return a bucket spec that keeps each series sorted in one file, so no check shuffles quotes.

    ``num_buckets`` defaults to the session's number of shuffle partitions.
    """
    return Buckets.for_session(spark, SERIES_KEY, (TRADE_TIME_COLUMN,), num_buckets)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed records of earlier deliveries."""
    return read_dense_table(spark, data_dir, "loan_records")


def read_clean_feed(
    spark: SparkSession, data_dir: str, by_day: bool = False
) -> DataFrame:
    """Return the cleaned feed as a lazy plan, so Spark can prune unused columns."""
    return clean_feed(read_records(spark, data_dir), by_day=by_day)


def read_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned feed's distinct keys, avoiding the sort needed to pick each first row."""
    return filter_valid_quotes(read_records(spark, data_dir)).select(*KEY).distinct()


@failing_as(TransformationError)
def transform(
    parsed_path: str, stages: Stages, output_stage: str = TRANSFORMED, buckets: int = 0
) -> DataFrame:
    """Clean a parsed stage, stored as Parquet or CSV, into the transformed stage and return it."""
    spark = stages.spark
    optional_cols = ARRIVAL_SCHEMA.names
    parsed = open_stage(
        spark,
        parsed_path,
        PARSED,
        PARSED_FEED_SCHEMA,
        optional_cols,
        position="row_ordinal",
    )
    return transform_records(parsed, stages, delivery_order(), output_stage, buckets)


def transform_records(
    records: DataFrame,
    stages: Stages,
    order_by: Sequence[ColumnOrName] = ARRIVAL_ORDER,
    output_stage: str = TRANSFORMED,
    buckets: int = 0,
) -> DataFrame:
    """Write the cleaned records as a stage sorted by series, and report rows dropped per step.

    If ``buckets`` is nonzero, the stage is bucketed with ``series_buckets`` instead of being
    globally sorted.
    """
    feed = clean_feed(records, order_by, by_day=True).select(
        TRANSFORMED_FEED_SCHEMA.names
    )

    def write_stage() -> DataFrame:
        if buckets:
            return stages.write_bucketed(
                output_stage, feed, series_buckets(stages.spark, buckets)
            )
        return stages.write(
            output_stage, sort_series(feed, SERIES_KEY, TRADE_TIME_COLUMN)
        )

    steps = drop_conditions()
    step_counts = records.select(first_matching_label(steps).alias("step")).agg(
        *(F.count_if(F.col("step") == name).alias(name) for name in steps),
        F.count_if(F.isnull("step")).alias("usable"),
    )
    with dense_shuffles(stages.spark):
        output_df, counts = run_concurrently(
            stages.spark, write_stage, step_counts.first
        )
    row_count = output_df.count()
    dropped = {name: counts[name] for name in steps} | {
        "duplicate": counts.usable - row_count
    }
    stages.report("transform", rows=row_count, dropped=dropped)
    return output_df


def feed_transform(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parsed_stage: str | None = None,
) -> DataFrame:
    """Clean the parsed records, or those of a stored ``parsed_stage``, into a sorted stage."""
    stages = Stages.under(spark, out_dir, STEM)
    if parsed_stage:
        return transform(parsed_stage, stages)
    return transform_records(read_records(spark, data_dir), stages)


def feed_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input, dropped and output row counts of each cleaning step."""
    return cleaning.audit_cleaning(
        read_records(spark, data_dir), drop_conditions(), list(RENAMES)
    )


def feed_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys where keeping the first quote discards conflicting values."""
    arrival = F.struct(*ARRIVAL_ORDER)
    values = F.struct(*MEASURES)
    key = hash_prefixed_keys(KEY)
    variants = (
        filter_valid_quotes(read_records(spark, data_dir))
        .groupBy(*key, *MEASURES)
        .agg(
            *alias_columns(
                n_rows=F.count("*"), first=F.min(arrival), last=F.max(arrival)
            )
        )
    )
    key_stats = variants.groupBy(*key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("variants"),
        F.min_by(values, "first").alias("kept"),
        F.max_by(values, "last").alias("last"),
    )
    return key_stats.filter("variants >= 2").selectExpr(
        *KEY,
        "n_rows",
        "variants",
        *(
            f"{prefix}.{name} AS {prefix}_{name}"
            for prefix in ("kept", "last")
            for name in MEASURES
        ),
    )
