"""A feed table that supports lineage-based rollback of bad archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.cleaning import (
    calendar_features,
    dedupe_first,
    select_upsert_rows,
)
from sluice.operators.joins import sparse_lookup
from sluice.operators.quality import check_exact_value
from sluice.plans.feed.cleaning import (
    ARRIVAL_ORDER,
    KEY,
    TRADE_TIME_COLUMN,
    clean_feed,
    read_records,
    filter_valid_quotes,
)
from sluice.plans.feed.extraction import STEM
from sluice.schemas import (
    DOUBLE,
    LONG,
    QUOTE_KEY_SCHEMA,
    STRING,
    TRANSFORMED_FEED_SCHEMA,
    record,
)
from sluice.storage.incremental import AppendTable, KeyedTable, next_batch_id
from sluice.storage.scratch import materialize, temporary_scratch
from sluice.storage.stages import TRANSFORMED, Stages

_DIGEST_COLUMN = "meta_sha1_hash"
_STORED_SCHEMA = record(TRANSFORMED_FEED_SCHEMA, row_ordinal=LONG)
_WITHDRAWN_SCHEMA = record(meta_sha1_hash=STRING)
_CHANGE_LOG_SCHEMA = record(
    QUOTE_KEY_SCHEMA,
    action=STRING,
    old_measure_one=DOUBLE,
    old_measure_two=LONG,
    old_sha1_hash=STRING,
    new_measure_one=DOUBLE,
    new_measure_two=LONG,
    new_sha1_hash=STRING,
)


class RevocableFeed:
    """Cleaned feed table that excludes records from withdrawn archives.

    Each change writes a batch to three tables. The withdrawn archives table is written last and
    acts as the commit marker, so an interrupted batch is not visible in any of them.
    """

    def __init__(self, stages: Stages):
        spark = stages.spark
        stage_path = stages.within("rollback").path
        self._rows = KeyedTable(
            spark, stage_path(TRANSFORMED), _STORED_SCHEMA, KEY, TRADE_TIME_COLUMN
        )
        self._changes = AppendTable(spark, stage_path("changes"), _CHANGE_LOG_SCHEMA)
        self._withdrawn = AppendTable(spark, stage_path("withdrawn"), _WITHDRAWN_SCHEMA)

    def merge(self, records: DataFrame) -> None:
        """Merge records into the table, ignoring any that are already stored or withdrawn."""
        batch_id = next_batch_id(self._withdrawn)
        active_quotes_df = _build_active_quotes(records, self.withdrawn())
        upserts_df = select_upsert_rows(
            active_quotes_df,
            self._rows.read(batch_id),
            KEY,
            ARRIVAL_ORDER,
            keep="first",
        )
        self._rows.upsert(batch_id, upserts_df, F.col("replaces"))
        self._commit(batch_id, self.changes().limit(0), self.withdrawn().limit(0))

    @temporary_scratch()
    def withdraw(self, archives: DataFrame, records: DataFrame) -> None:
        """Delete rows from the archives identified by ``meta_sha1_hash`` and log each change.

        Each key falls back to its next row in the merged ``records``. Only affected keys are shuffled.
        """
        batch_id = next_batch_id(self._withdrawn)
        new_withdrawals_df = materialize(
            archives.select(_DIGEST_COLUMN).subtract(self.withdrawn()), "withdrawals"
        )
        if new_withdrawals_df.isEmpty():
            return
        removed_df = materialize(
            sparse_lookup(
                self.rows(), new_withdrawals_df, [_DIGEST_COLUMN], "left_semi"
            ),
            "withdrawn-rows",
        )
        active_quotes_df = _build_active_quotes(
            records, self.withdrawn().union(new_withdrawals_df)
        )
        replacements_df = dedupe_first(
            sparse_lookup(active_quotes_df, removed_df, KEY, "left_semi"),
            KEY,
            ARRIVAL_ORDER,
        )
        self._rows.rewrite(batch_id, removed_df, replacements_df)

        changes_df = _prefix_value_columns("old", removed_df).join(
            _prefix_value_columns("new", self._rows.inserted(batch_id)),
            list(KEY),
            "left",
        )
        action = F.when(F.isnull("new_sha1_hash"), "deleted").otherwise("replaced")
        self._commit(
            batch_id, changes_df.withColumn("action", action), new_withdrawals_df
        )

    def rows(self) -> DataFrame:
        """Return the committed quotes."""
        return self._rows.read(next_batch_id(self._withdrawn)).select(
            TRANSFORMED_FEED_SCHEMA.names
        )

    def changes(self) -> DataFrame:
        """Return the old and new values of every row ``deleted`` or ``replaced`` by a withdrawal."""
        return self._changes.read(next_batch_id(self._withdrawn))

    def withdrawn(self) -> DataFrame:
        """Return the SHA-1 digests of the withdrawn archives."""
        return self._withdrawn.read()

    def _commit(
        self, batch_id: int, changes_df: DataFrame, withdrawn_df: DataFrame
    ) -> None:
        self._changes.append(batch_id, changes_df)
        self._withdrawn.append(batch_id, withdrawn_df)


def _build_active_quotes(records: DataFrame, withdrawn_df: DataFrame) -> DataFrame:
    active_quotes_df = sparse_lookup(
        filter_valid_quotes(records), withdrawn_df, [_DIGEST_COLUMN], "left_anti"
    )
    return calendar_features(active_quotes_df, TRADE_TIME_COLUMN)


def _prefix_value_columns(prefix: str, quotes_df: DataFrame) -> DataFrame:
    value_columns = ("measure_one", "measure_two", _DIGEST_COLUMN)
    return quotes_df.selectExpr(
        *KEY, *(f"{c} AS {prefix}_{c.removeprefix('meta_')}" for c in value_columns)
    )


def feed_delivery_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    withdraw: str | Sequence[str] | None = None,
) -> DataFrame:
    """Write the cleaned feed, roll back bad archives and return the change log.

    ``withdraw`` takes the archives' SHA-1 digests as a sequence or comma-separated string. It
    defaults to archives that add a placeholder ``measure_one`` of exactly 1.0 to the cleaned feed.
    """
    records = read_records(spark, data_dir)
    feed = RevocableFeed(Stages.under(spark, out_dir, STEM))
    if withdraw is None:
        archives = check_exact_value(clean_feed(records), "measure_one")
    else:
        digests = withdraw.split(",") if isinstance(withdraw, str) else withdraw
        archives = spark.createDataFrame(
            [(digest,) for digest in digests], _WITHDRAWN_SCHEMA
        )
    feed.merge(records)
    feed.withdraw(archives, records)
    return feed.changes()
