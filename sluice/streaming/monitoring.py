"""Live metrics and alerts on the stream of parsed feed records."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.columns import alias_columns
from sluice.functions.dates import epoch_day, utc_hour
from sluice.operators.batching import DEFAULT_BATCHES
from sluice.operators.cleaning import has_null
from sluice.operators.joins import lookup
from sluice.plans.feed.cleaning import (
    ARRIVAL_ORDER,
    DELIVERY_KEY,
    KEY,
    MEASURES,
    SERIES_KEY,
    TRADE_TIME_COLUMN,
    to_quotes,
    filter_valid_quotes,
)
from sluice.plans.feed.extraction import STEM
from sluice.schemas import INT, LONG, QUOTE_KEY_SCHEMA, STRING, TIMESTAMP, record
from sluice.session import short_arrow_rows
from sluice.storage.incremental import AppendTable, KeyedTable, collect_distinct_days
from sluice.storage.stages import Stages
from sluice.streaming.feed import RECORD_SOURCE
from sluice.streaming.runner import StreamJob, replay, stream_tables
from sluice.streaming.series_state import ALERT_SCHEMA, OutlierAlerts

NO_BROKER = "(none)"

_HOUR_KEY_COLUMNS = ["broker", "hour_start"]
_BLOCK_KEY_COLUMNS = [*_HOUR_KEY_COLUMNS, *DELIVERY_KEY, "block"]
_BITMAP_COLUMNS = ("records", "null_keys", "null_measures", "exact_ones")
_BLOCK_SCHEMA = record(
    broker=STRING,
    hour_start=TIMESTAMP,
    meta_filename=STRING,
    meta_ingested_at=TIMESTAMP,
    block=LONG,
    max_lag_days=INT,
    **dict.fromkeys(_BITMAP_COLUMNS, LONG),
)
_METRICS_SCHEMA = record(
    broker=STRING,
    hour_start=TIMESTAMP,
    records=LONG,
    files=LONG,
    null_keys=LONG,
    null_measures=LONG,
    exact_ones=LONG,
    max_lag_days=INT,
)


class MetricsStream(StreamJob):
    """Maintains volume, data quality and lag metrics per broker and ingestion hour.

    Redelivered records are counted once. The deduplication state uses one bit per record instead of
    a row: each counter is a bitmap over 64 row ordinals of a delivery, merged with bitwise OR.
    """

    def __init__(self, stages: Stages):
        super().__init__(stages, "metrics")
        path = self.stages.path
        self.blocks = AppendTable(
            self.spark, path("seen_records"), _BLOCK_SCHEMA, "hour_start"
        )
        self.metrics = KeyedTable(
            self.spark, path("metrics"), _METRICS_SCHEMA, _HOUR_KEY_COLUMNS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_blocks = self.blocks.append(
            batch_id, _merge_blocks(_build_record_bitmaps(batch_df))
        )
        days = collect_distinct_days(new_blocks, "hour_start") if batch_id else None
        existing = self.blocks.read(before=batch_id, days=days)
        affected = lookup(
            existing,
            new_blocks.select(_HOUR_KEY_COLUMNS).distinct(),
            _HOUR_KEY_COLUMNS,
            "left_semi",
        )
        metrics = (
            _merge_blocks(new_blocks.unionByName(affected))
            .groupBy(*_HOUR_KEY_COLUMNS)
            .agg(
                *(F.sum(F.bit_count(name)).alias(name) for name in _BITMAP_COLUMNS),
                F.count_distinct("meta_filename").alias("files"),
                F.max("max_lag_days").alias("max_lag_days"),
            )
        )
        self.metrics.upsert(batch_id, metrics)

    def result(self) -> DataFrame:
        return self.metrics.read()


def _build_record_bitmaps(records: DataFrame) -> DataFrame:
    bitmask = F.expr("1L << int(row_ordinal & 63)")
    error_conditions = {
        "null_keys": has_null(KEY),
        "null_measures": has_null(MEASURES),
        "exact_ones": F.col("measure_one") == 1.0,
    }
    return to_quotes(records).select(
        *DELIVERY_KEY,
        *(
            F.when(condition, bitmask).otherwise(0).alias(name)
            for name, condition in error_conditions.items()
        ),
        *alias_columns(
            broker=F.coalesce("broker", F.lit(NO_BROKER)),
            hour_start=utc_hour("meta_ingested_at"),
            block=F.shiftright("row_ordinal", 6),
            records=bitmask,
            max_lag_days=epoch_day("meta_ingested_at") - epoch_day(TRADE_TIME_COLUMN),
        ),
    )


def _merge_blocks(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*_BLOCK_KEY_COLUMNS).agg(
        *(F.bit_or(name).alias(name) for name in _BITMAP_COLUMNS),
        F.max("max_lag_days").alias("max_lag_days"),
    )


class AlertStream(StreamJob):
    """Emits an alert for each measure that is an outlier relative to its series' history.

    Batches must be in arrival order because alerts are never retracted. Series history is kept in
    Spark's state store, and each batch reads and writes only the shards its rows belong to.
    """

    def __init__(self, stages: Stages, min_history: int = 20, z_threshold: float = 5.0):
        super().__init__(stages, "alerts")
        self.rule = OutlierAlerts(
            SERIES_KEY,
            TRADE_TIME_COLUMN,
            ARRIVAL_ORDER,
            MEASURES,
            min_history,
            z_threshold,
        )
        self.alerts = AppendTable(
            self.spark,
            self.stages.path("alerts"),
            record(QUOTE_KEY_SCHEMA, ALERT_SCHEMA),
        )

    def start(self, *streams: DataFrame, **trigger: str | None) -> StreamingQuery:
        # A streaming query keeps the config it started with, even after the session config is restored.
        with short_arrow_rows(self.spark):
            return super().start(*streams, **trigger)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.rule(filter_valid_quotes(stream))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_feed_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the raw records and return hourly volume, data quality and lag metrics per broker."""
    job = MetricsStream(Stages.under(spark, out_dir, STEM))
    return stream_tables(job, data_dir, [RECORD_SOURCE], batches)


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the records in arrival order and return all outlier alerts."""
    job = AlertStream(Stages.under(spark, out_dir, STEM))
    source = replace(RECORD_SOURCE, unused=("meta_sha1_hash",))
    return replay(job, {source.instant: source.stored(spark, data_dir)}, batches)
