"""Streaming jobs that incrementally update the stock-loan feed and its data quality findings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import any_of, alias_columns, struct_of
from sluice.functions.dates import midnight_utc
from sluice.operators import quality
from sluice.operators.batching import DEFAULT_BATCHES
from sluice.operators.cleaning import calendar_features, select_upsert_rows
from sluice.operators.joins import sparse_lookup, union_all
from sluice.operators.moments import MOMENTS, aggregate_moments, merge_moments
from sluice.plans.feed import validation
from sluice.plans.feed.cleaning import (
    ARRIVAL_ORDER,
    KEY,
    MEASURES,
    SERIES_KEY,
    TRADE_TIME_COLUMN,
    filter_valid_quotes,
)
from sluice.plans.feed.extraction import DEFAULT_RULES, STEM
from sluice.schemas import (
    BOOLEAN,
    LOAN_RECORD_SCHEMA,
    LONG,
    QUARANTINED_FILE_SCHEMA,
    QUOTE_SCHEMA,
    STRING,
    TIMESTAMP,
    TRANSFORMED_FEED_SCHEMA,
    record,
)
from sluice.session import run_concurrently
from sluice.sources.archives import build_quarantine_rows
from sluice.sources.zipped_csv import CsvRules, route_csv
from sluice.storage.incremental import AppendTable, KeyedTable, collect_distinct_days
from sluice.storage.quarantine import QUARANTINE
from sluice.storage.scratch import materialize
from sluice.storage.stages import TRANSFORMED, Stages
from sluice.streaming.runner import StreamSource, StreamJob, stream_tables

DELIVERY_SOURCE = StreamSource("feed_archives", "arrived_at", is_costly=True)
RECORD_SOURCE = StreamSource("loan_records", "meta_ingested_at")

_ARCHIVE_ORDER = ("arrived_at", "meta_filename", "row_ordinal")
_LOADED_SCHEMA = record(TRANSFORMED_FEED_SCHEMA, arrived_at=TIMESTAMP, row_ordinal=LONG)
_HISTORY_SCHEMA = record(
    QUOTE_SCHEMA, meta_ingested_at=TIMESTAMP, meta_filename=STRING, row_ordinal=LONG
)
_BROKER_COUNT_SCHEMA = record(broker=STRING, n_rows=LONG)
_SERIES_FINDING_SCHEMA = record(
    broker=STRING, stock_id=LONG, error_type=STRING, error_message=STRING
)
_DAILY_FINDING_SCHEMA = record(_SERIES_FINDING_SCHEMA, trading_datetime=TIMESTAMP)
_SUMMARY_SCHEMA = record(
    broker=STRING,
    stock_id=LONG,
    first=TIMESTAMP,
    last=TIMESTAMP,
    n_rows=LONG,
    is_restated=BOOLEAN,
    is_suspect=BOOLEAN,
    **dict.fromkeys(MEASURES, MOMENTS),
)
# Running moments only preselect series for the outlier check, so this threshold is conservative.
_SUSPECT_Z_SCORE = 4.5


class FeedStream(StreamJob):
    """Loads a stream of archives into the transformed table.

    The table stores each quote's arrival metadata, so the file with the earliest arrival time
    takes precedence even when files are processed out of order.
    """

    def __init__(self, stages: Stages, rules: CsvRules = DEFAULT_RULES):
        super().__init__(stages, "feed")
        path = self.stages.path
        self.rules = rules
        self.quotes = KeyedTable(
            self.spark, path(TRANSFORMED), _LOADED_SCHEMA, KEY, TRADE_TIME_COLUMN
        )
        self.quarantine = AppendTable(
            self.spark, path(QUARANTINE), QUARANTINED_FILE_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        routes = route_csv(
            batch_df, self.rules, [*LOAN_RECORD_SCHEMA.names, "arrived_at"]
        )
        quotes = calendar_features(
            filter_valid_quotes(routes.kept()), TRADE_TIME_COLUMN
        )
        quarantine_rows = build_quarantine_rows(
            routes, batch_df, self.quarantine.path
        ).to(QUARANTINED_FILE_SCHEMA)
        run_concurrently(
            self.spark,
            lambda: _upsert_earliest_quotes(
                self.quotes, batch_id, quotes, _ARCHIVE_ORDER
            ),
            lambda: self.quarantine.append(batch_id, quarantine_rows),
        )

    def result(self) -> DataFrame:
        return self.quotes.read().select(TRANSFORMED_FEED_SCHEMA.names)


class FindingsStream(StreamJob):
    """Maintains data quality findings for a stream of parsed records and retracts stale ones.

    Daily findings are derived from the new rows and each series' previous time range. Broker
    volume checks use running counts. Historical rows are read only for updated series whose
    current or previous running moments indicate a possible outlier. The history table is unique
    on the primary key, so the primary key check cannot produce findings.

    Tables with one row per series or quote use sort-merge joins. They are so much smaller on disk
    than in memory that Spark would otherwise broadcast millions of rows through the driver.
    """

    def __init__(self, stages: Stages):
        super().__init__(stages, "findings")
        spark, path = self.spark, self.stages.path
        self.history = KeyedTable(
            spark, path("history"), _HISTORY_SCHEMA, KEY, TRADE_TIME_COLUMN
        )
        self.broker_rows = AppendTable(spark, path("broker_rows"), _BROKER_COUNT_SCHEMA)
        self.summaries = KeyedTable(spark, path("series"), _SUMMARY_SCHEMA, SERIES_KEY)
        self.day_findings = KeyedTable(
            spark, path("day_findings"), _DAILY_FINDING_SCHEMA, KEY
        )
        self.series_findings = KeyedTable(
            spark, path("series_findings"), _SERIES_FINDING_SCHEMA, SERIES_KEY
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        _upsert_earliest_quotes(
            self.history, batch_id, filter_valid_quotes(batch_df), ARRIVAL_ORDER
        )
        inserted = self.history.inserted(batch_id)
        replaced = self.history.deleted(batch_id)
        updated_summaries = materialize(
            _update_summaries(self.summaries.read(batch_id), inserted, replaced),
            "series",
        )
        run_concurrently(
            self.spark,
            lambda: self.summaries.upsert(
                batch_id, updated_summaries, F.isnotnull("old")
            ),
            lambda: self._check_days(batch_id, inserted, updated_summaries),
            lambda: self._check_series(batch_id, updated_summaries),
        )

    def result(self) -> DataFrame:
        findings = union_all([self.day_findings.read(), self.series_findings.read()])
        return findings.select("error_type", "error_message")

    def _check_days(
        self, batch_id: int, inserted: DataFrame, updated_summaries: DataFrame
    ) -> None:
        """Replace findings for new rows within a series' previous range, and detect gaps outside it."""
        old_ranges = updated_summaries.select(
            *SERIES_KEY, "old.first", "old.last"
        ).hint("merge")
        in_old_range = (
            F.col(TRADE_TIME_COLUMN)
            .between(F.col("first"), F.col("last"))
            .eqNullSafe(True)
        )
        bounds = old_ranges.select(
            *SERIES_KEY, F.explode(F.array("first", "last")).alias(TRADE_TIME_COLUMN)
        ).dropna()
        gaps = validation.MISSING_WEEKDAYS(inserted.select(*KEY).union(bounds))
        gaps = gaps.withColumn(TRADE_TIME_COLUMN, midnight_utc("missing_date")).join(
            old_ranges, list(SERIES_KEY)
        )
        findings = [
            quality.run_checks(
                inserted, [validation.NULL_MEASURES, validation.EXACT_ONES]
            ),
            gaps.filter(~in_old_range),
        ]
        backfilled = inserted.join(old_ranges, list(SERIES_KEY)).filter(in_old_range)
        self.day_findings.rewrite(batch_id, backfilled, union_all(findings))

    def _check_series(self, batch_id: int, updated_summaries: DataFrame) -> None:
        broker_counts = self._count_brokers(batch_id)
        findings = [
            validation.LOW_COUNTS(broker_counts).withColumn(
                "stock_id", F.lit(None).cast(LONG)
            )
        ]
        candidate_keys = updated_summaries.filter(
            "is_suspect OR old.is_suspect"
        ).select(*SERIES_KEY)
        if not candidate_keys.isEmpty():
            quotes = sparse_lookup(
                self.history.read(batch_id + 1), candidate_keys, SERIES_KEY, "left_semi"
            )
            findings.append(validation.OUTLIERS(validation.by_series(quotes)))
        # Broker-level findings are keyed by broker with a null stock_id.
        self.series_findings.rewrite(
            batch_id, union_all([candidate_keys, broker_counts]), union_all(findings)
        )

    def _count_brokers(self, batch_id: int) -> DataFrame:
        changes = union_all(
            [
                self.broker_rows.batch(batch_id - 1),
                self.history.inserted(batch_id).selectExpr("broker", "1L AS n_rows"),
                self.history.deleted(batch_id).selectExpr("broker", "-1L AS n_rows"),
            ]
        )
        totals = changes.groupBy("broker").agg(F.sum("n_rows").alias("n_rows"))
        return self.broker_rows.append(batch_id, totals)


def _update_summaries(
    summaries: DataFrame, inserted: DataFrame, replaced: DataFrame
) -> DataFrame:
    """Return updated summaries for series with new rows, with the previous summary in ``old``."""
    batch_stats = (
        union_all([inserted.withColumn("is_new", F.lit(True)), replaced])
        .groupBy(*SERIES_KEY)
        .agg(
            *alias_columns(
                first=F.min(TRADE_TIME_COLUMN),
                last=F.max(TRADE_TIME_COLUMN),
                n_rows=F.count("is_new"),
            ),
            (F.count("is_new") < F.count("*")).alias("is_restated"),
            *(aggregate_moments(name).alias(name) for name in MEASURES),
        )
    )
    previous = summaries.select(
        *SERIES_KEY, F.struct(*summaries.drop(*SERIES_KEY).columns).alias("old")
    )
    merged = batch_stats.join(
        previous.hint("merge"), list(SERIES_KEY), "left"
    ).withColumns(
        {
            "first": F.least("first", "old.first"),
            "last": F.greatest("last", "old.last"),
            "n_rows": F.expr("n_rows + zeroifnull(old.n_rows)"),
            "is_restated": F.expr("is_restated OR old.is_restated <=> true"),
            **{
                name: struct_of(**merge_moments(F.col("old")[name], F.col(name)))
                for name in MEASURES
            },
        }
    )
    # Replaced rows cannot be removed from running moments, so restated series always get a full check.
    is_suspect = any_of(map(_may_have_outliers, MEASURES)) | F.col("is_restated")
    return merged.withColumn("is_suspect", is_suspect)


def _may_have_outliers(measure: str) -> Column:
    n, mean, m2, min_value, max_value = (F.col(measure)[name] for name in MOMENTS.names)
    exceeds_threshold = F.greatest(max_value - mean, mean - min_value) * F.sqrt(
        n
    ) > _SUSPECT_Z_SCORE * F.sqrt(m2)
    return (n == F.col("n_rows")) & (min_value < max_value) & exceeds_threshold


def _upsert_earliest_quotes(
    table: KeyedTable, batch_id: int, quotes: DataFrame, order_by: tuple[str, ...]
) -> None:
    days = collect_distinct_days(quotes, TRADE_TIME_COLUMN) if batch_id else None
    existing = table.read(before=batch_id, days=days).hint("merge")
    upserts = select_upsert_rows(quotes, existing, KEY, order_by, keep="first")
    table.upsert(batch_id, upserts, F.col("replaces"))


def stream_feed_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream all available feed archives into the transformed table and return it."""
    job = FeedStream(Stages.under(spark, out_dir, STEM))
    return stream_tables(job, data_dir, [DELIVERY_SOURCE], batches)


def stream_feed_findings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the records through the data quality checks and return the unresolved findings."""
    job = FindingsStream(Stages.under(spark, out_dir, STEM))
    return stream_tables(job, data_dir, [RECORD_SOURCE], batches)
