"""Feed tables loaded incrementally from batches of deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.errors import MergeError
from sluice.functions.columns import any_of, hash_prefixed_keys
from sluice.functions.dates import utc_date
from sluice.operators.batching import DEFAULT_BATCHES, daily_batches
from sluice.operators.joins import lookup, union_all
from sluice.plans.feed.cleaning import (
    DELIVERY_KEY,
    KEY,
    MEASURES,
    TRADE_TIME_COLUMN,
    clean_each_delivery,
    clean_feed,
    drop_conditions,
    read_records,
    filter_valid_quotes,
)
from sluice.plans.feed.extraction import STEM
from sluice.schemas import (
    DATE,
    LINEAGE_SCHEMA,
    LONG,
    QUOTE_SCHEMA,
    STRING,
    TIMESTAMP,
    TRANSFORMED_FEED_SCHEMA,
    record,
)
from sluice.session import run_concurrently
from sluice.storage.incremental import (
    AppendTable,
    KeyedTable,
    collect_distinct_days,
    next_batch_id,
)
from sluice.storage.stages import TRANSFORMED, Stages

_LEDGER_SCHEMA = record(
    ingest_date=DATE,
    rows_offered=LONG,
    rows_dropped=LONG,
    rows_inserted=LONG,
    rows_ignored=LONG,
    table_rows=LONG,
)
_RESTATED_SCHEMA = record(
    QUOTE_SCHEMA, record(deliveries=LONG, first_ingested_at=TIMESTAMP), LINEAGE_SCHEMA
)
_DELIVERIES_SCHEMA = record(meta_filename=STRING, meta_ingested_at=TIMESTAMP)


class DailyFeed:
    """Insert-only cleaned feed, merged in whole ingest days. Keeps the first quote for each key.

    A batch's rows are written first and are committed only once its ledger entries are written, so
    an interrupted merge can safely be retried.
    """

    def __init__(self, stages: Stages):
        stages = stages.within("daily_merge")
        self._rows = AppendTable(
            stages.spark,
            stages.path(TRANSFORMED),
            TRANSFORMED_FEED_SCHEMA,
            TRADE_TIME_COLUMN,
        )
        self._ledger = AppendTable(stages.spark, stages.path("ledger"), _LEDGER_SCHEMA)

    def merge(self, records: DataFrame) -> None:
        """Insert new keys from ingest days that are not yet in the ledger.

        Raises ``MergeError`` if a day is out of order or was merged with a different row count.
        """
        ingest_date = utc_date("meta_ingested_at")
        # Safe to collect: each result has one value or row per calendar day.
        daily_counts, ledger_entries, trading_days = run_concurrently(
            records.sparkSession,
            records.groupBy(ingest_date).count().collect,
            self._ledger.read().collect,
            lambda: collect_distinct_days(
                filter_valid_quotes(records), TRADE_TIME_COLUMN
            ),
        )
        merged = {entry.ingest_date: entry.rows_offered for entry in ledger_entries}
        first_pending_day = min(
            (day for day, n_rows in daily_counts if merged.get(day) != n_rows),
            default=None,
        )
        if first_pending_day is None:
            return
        if merged and first_pending_day <= max(merged):
            raise MergeError(
                f"Cannot merge {first_pending_day}: all days up to {max(merged)} are closed"
            )
        if any(day in merged for day, _ in daily_counts):
            records = records.filter(ingest_date >= first_pending_day)

        batch_id = next_batch_id(self._ledger)
        existing_df = self._rows.read(before=batch_id, days=trading_days)
        inserted_df = self._rows.append(
            batch_id, clean_feed(records).join(existing_df, list(KEY), "left_anti")
        )
        previous_row_count = sum(entry.rows_inserted for entry in ledger_entries)
        self._ledger.append(
            batch_id, _build_ledger_entries(records, inserted_df, previous_row_count)
        )

    def rows(self) -> DataFrame:
        """Return the committed quotes."""
        return self._rows.read(before=next_batch_id(self._ledger))

    def ledger(self) -> DataFrame:
        """Return one entry per ingest day, including the table's cumulative row count."""
        return self._ledger.read()


def _build_ledger_entries(
    records: DataFrame, inserted_df: DataFrame, previous_row_count: int
) -> DataFrame:
    is_dropped = any_of(drop_conditions().values())
    events_df = union_all(
        [
            records.select("meta_ingested_at", is_dropped.alias("is_dropped")),
            inserted_df.select("meta_ingested_at", F.lit(True).alias("is_inserted")),
        ]
    )
    daily_counts_df = events_df.groupBy(
        utc_date("meta_ingested_at").alias("ingest_date")
    ).agg(
        F.count("is_dropped").alias("rows_offered"),
        F.count_if("is_dropped").alias("rows_dropped"),
        F.count("is_inserted").alias("rows_inserted"),
    )
    return daily_counts_df.withColumns(
        {
            "rows_ignored": F.expr("rows_offered - rows_dropped - rows_inserted"),
            # The unpartitioned window is safe: its input is one row per day in the batch.
            "table_rows": previous_row_count
            + F.sum("rows_inserted").over(Window.orderBy("ingest_date")),
        }
    )


class RestatedFeed:
    """Feed table that holds the values from the latest delivery for each key.

    Batches must contain complete deliveries. Upserts are idempotent and order-independent: a log
    of applied deliveries, committed together with the rows, ensures each is applied exactly once.
    """

    def __init__(self, stages: Stages):
        spark = stages.spark
        self._rows = KeyedTable(
            spark, stages.path("restated"), _RESTATED_SCHEMA, KEY, TRADE_TIME_COLUMN
        )
        self._applied = AppendTable(
            spark, stages.path("applied_deliveries"), _DELIVERIES_SCHEMA
        )

    def upsert(self, records: DataFrame) -> None:
        """Insert new keys and update restated ones, skipping deliveries already applied."""
        batch_id = next_batch_id(self._applied)
        deliveries_df = records.select(*DELIVERY_KEY).distinct()
        applied_df = self._applied.read()
        trading_days, all_deliveries_new = None, True
        if batch_id:
            trading_days, all_deliveries_new = run_concurrently(
                records.sparkSession,
                lambda: collect_distinct_days(
                    filter_valid_quotes(records), TRADE_TIME_COLUMN
                ),
                deliveries_df.intersect(applied_df).isEmpty,
            )
        new_records_df = (
            records
            if all_deliveries_new
            else lookup(records, applied_df, DELIVERY_KEY, "left_anti")
        )
        existing_df = self._rows.read(before=batch_id, days=trading_days)

        incoming_df = clean_each_delivery(new_records_df).withColumns(
            {"deliveries": F.lit(1), "first_ingested_at": F.col("meta_ingested_at")}
        )
        versions_df = union_all(
            [incoming_df, existing_df.withColumn("is_stored", F.lit(True))]
        )
        latest = F.max(
            F.struct("meta_ingested_at", "meta_filename", "meta_sha1_hash", *MEASURES)
        )
        merged_df = versions_df.groupBy(*hash_prefixed_keys(KEY)).agg(
            latest.alias("latest"),
            F.sum("deliveries").alias("deliveries"),
            F.min("first_ingested_at").alias("first_ingested_at"),
            (F.count("is_stored") > 0).alias("was_stored"),
            (F.count("is_stored") < F.count("*")).alias("is_touched"),
        )
        changed_df = merged_df.filter("is_touched").select("*", "latest.*")
        self._rows.upsert(batch_id, changed_df, F.col("was_stored"))
        self._applied.append(batch_id, deliveries_df.subtract(applied_df))

    def rows(self) -> DataFrame:
        """Return the committed quotes."""
        return self._rows.read(before=next_batch_id(self._applied))


def feed_daily_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge records into the feed table by ingest day and return the full daily ledger."""
    feed = DailyFeed(Stages.under(spark, out_dir, STEM))
    for batch in daily_batches(
        read_records(spark, data_dir), "meta_ingested_at", batches
    ):
        feed.merge(batch)
    return feed.ledger()


def feed_restatement_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert broker corrections in batches and return the latest values for each key."""
    feed = RestatedFeed(Stages.under(spark, out_dir, STEM))
    for batch in daily_batches(
        read_records(spark, data_dir), "meta_ingested_at", batches
    ):
        feed.upsert(batch)
    return feed.rows()
