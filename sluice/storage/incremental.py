"""Incremental Parquet tables that are written in batches and tolerate interruption at any point.

Each batch is one ``batch=<n>`` partition, which becomes visible once its write has committed. A
retried batch overwrites only its own partition and reads the table as it was ``before`` that batch,
so retries are idempotent. Earlier batches are never rewritten: write cost is proportional to the
number of changed rows.

A table may specify a timestamp column in ``dated_by``. Its batches are then partitioned by month,
and a read filtered to specific UTC days prunes all other months.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.columns import all_of
from sluice.functions.dates import epoch_day
from sluice.operators.joins import can_broadcast_keys, sparse_lookup, split_by_keys
from sluice.schemas import INT, LONG, record
from sluice.session import no_rows
from sluice.storage import files
from sluice.storage.scratch import materialize

_DAY, _MONTH = "epoch_day", "month"
_INSERT, _DELETE = "insert", "delete"


def collect_distinct_days(df: DataFrame, timestamp_col: str) -> list[int]:
    """Collect the distinct UTC epoch days. The result is bounded by date range, not row count."""
    days = df.select(epoch_day(timestamp_col)).distinct().collect()
    return sorted(day for (day,) in days if day is not None)


def next_batch_id(*tables: "_BatchFolders") -> int:
    """Return the ID following the last batch that all the tables have committed."""
    return min(max(table.batches(), default=-1) for table in tables) + 1


class _BatchFolders:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.dated_by = dated_by

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of the committed batches."""
        return self._numbers("batch", files.SUCCESS_MARKER, before)

    def _numbers(self, prefix: str, child: str, before: int | None = None) -> list[int]:
        paths = files.glob(
            self.spark, f"{files.escape_glob(self.path)}/{prefix}=*/{child}"
        )
        batch_ids = sorted(int(re.search(r"=(\d+)/[^/]+$", path)[1]) for path in paths)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _write(self, df: DataFrame, folder: str, *partition_by: str) -> None:
        output_df = df.select(*self.schema.names, *partition_by)
        if self.dated_by:
            day = epoch_day(self.dated_by)
            output_df = output_df.withColumns({_DAY: day, _MONTH: _epoch_month(day)})
            partition_by += (_MONTH,)
        files.writer_with_success_marker(output_df).partitionBy(*partition_by).parquet(
            f"{self.path}/{folder}"
        )

    def _scan(
        self, folders: Iterable[str], days: Sequence[int] | None = None
    ) -> DataFrame:
        paths = [files.escape_glob(f"{self.path}/{folder}") for folder in folders]
        schema = record(self.schema, **{_DAY: INT, _MONTH: INT}, batch=LONG)
        if not paths:
            return no_rows(self.spark, schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        if days is None:
            return df
        months = np.unique(
            np.array(days, "datetime64[D]").astype("datetime64[M]").astype(int)
        )
        return df.filter(_build_in_predicate(_MONTH, months.tolist())).filter(
            _build_in_predicate(_DAY, days)
        )


def _epoch_month(day: Column) -> Column:
    """Convert an epoch day to the number of months since January 1970."""
    date = F.date_from_unix_date(day)
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def _build_in_predicate(column: str, values: Sequence[int]) -> str:
    return f"{column} IN ({', '.join(f'{value:d}' for value in values) or 'NULL'})"


class AppendTable(_BatchFolders):
    """An append-only table."""

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return a DataFrame that reads it back."""
        self._write(df, f"batch={batch_id}")
        return self._scan([f"batch={batch_id}"]).select(self.schema.names)

    def batch(self, batch_id: int) -> DataFrame:
        """Read one batch. The result is empty if the batch is not committed."""
        folders = [f"batch={batch_id}"] if batch_id in self.batches() else []
        return self._scan(folders).select(self.schema.names)

    def read(
        self, before: int | None = None, days: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the committed batches."""
        folders = (f"batch={batch_id}" for batch_id in self.batches(before))
        return self._scan(folders, days).select(self.schema.names)


class KeyedTable(_BatchFolders):
    """A merge-on-read table in which a batch can replace all rows for a key.

    A batch stores its inserted rows plus tombstones for the keys whose earlier rows it deletes;
    reads anti-join the two. A full snapshot is written every ``snapshot_every`` batches, and later
    reads start from that snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        dated_by: str | None = None,
        snapshot_every: int = 50,
    ):
        if dated_by is not None and dated_by not in key:
            raise ValueError("A keyed table must be dated by a part of its key")
        super().__init__(spark, path, schema, dated_by)
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def upsert(
        self, batch_id: int, df: DataFrame, replaces: Column | None = None
    ) -> None:
        """Insert rows, replacing any existing rows with the same keys.

        ``replaces`` optionally flags one row for each existing key. Only flagged rows produce
        tombstones, so the others add no merge overhead on read.
        """
        changes = F.lit([_INSERT, _DELETE])
        if replaces is not None:
            changes = F.when(replaces, changes).otherwise(F.lit([_INSERT]))
        is_insert = F.col("change") == _INSERT
        value_cols = {
            name: F.when(is_insert, F.col(name))
            for name in self.schema.names
            if name not in self.key
        }
        self._commit(
            batch_id,
            df.withColumn("change", F.explode(changes)).withColumns(value_cols),
        )

    def rewrite(self, batch_id: int, keys: DataFrame, df: DataFrame) -> None:
        """Delete all rows matching ``keys``, then insert ``df``."""
        deletes = keys.select(*self.key, F.lit(_DELETE).alias("change"))
        inserts = df.select(*self.schema.names, F.lit(_INSERT).alias("change"))
        self._commit(batch_id, inserts.unionByName(deletes, allowMissingColumns=True))

    def inserted(self, batch_id: int) -> DataFrame:
        """Return the rows inserted by a batch."""
        return self._scan(self._folders(_INSERT, [batch_id])).select(self.schema.names)

    def deleted(self, batch_id: int) -> DataFrame:
        """Return the keys whose earlier rows were deleted by a batch."""
        return self._scan(self._folders(_DELETE, [batch_id])).select(self.key)

    def read(
        self, before: int | None = None, days: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the current state of the table, or its state before a given batch."""
        return self._current(before, partial(self._scan, days=days))

    def read_keys(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, filtered to the keys in ``lookup_df``. Keys containing nulls never match.

        Row groups outside the requested key range are skipped. Rows and tombstones for other keys
        are filtered out in the scan tasks, so shuffle size scales with the batch, not the table.
        """
        if not self.batches(before):
            return no_rows(self.spark, self.schema)
        keys = materialize(lookup_df.select(self.key).distinct(), "keys")
        leading_key = F.col(self.key[0])
        min_key, max_key = (
            keys.agg(F.min(leading_key), F.max(leading_key)).toArrow().columns
        )
        in_range = leading_key.between(min_key[0].as_py(), max_key[0].as_py())

        def scan_matching_keys(folders: Iterable[str]) -> DataFrame:
            return sparse_lookup(
                self._scan(folders).filter(in_range), keys, self.key, "left_semi"
            )

        return self._current(before, scan_matching_keys)

    def _current(
        self, before: int | None, scan: Callable[[Iterable[str]], DataFrame]
    ) -> DataFrame:
        snapshot_id = max(self._snapshots(before), default=-1)
        batch_ids = [
            batch_id for batch_id in self.batches(before) if batch_id > snapshot_id
        ]
        df = scan(self._folders(_INSERT, batch_ids))
        if snapshot_id >= 0:
            snapshot_df = scan([f"snapshot={snapshot_id}"]).withColumn(
                "batch", F.lit(snapshot_id)
            )
            df = df.unionByName(snapshot_df, allowMissingColumns=True)
        if tombstone_folders := self._folders(_DELETE, batch_ids):
            df = self._without(df, scan(tombstone_folders))
        return df.select(self.schema.names)

    def _without(self, df: DataFrame, deletes: DataFrame) -> DataFrame:
        """Drop rows deleted by a later batch. Large delete sets never go through the driver."""

        def apply_tombstones(df: DataFrame, tombstones: DataFrame) -> DataFrame:
            keys_match = all_of(
                F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self.key
            )
            return df.join(
                tombstones, keys_match & (F.col("batch") < F.col("_batch")), "left_anti"
            )

        tombstones = deletes.select(
            *(F.col(name).alias(f"_{name}") for name in (*self.key, "batch"))
        )
        if can_broadcast_keys(deletes):
            return apply_tombstones(df, tombstones)
        candidates, unaffected_df = split_by_keys(df, deletes, self.key)
        return apply_tombstones(candidates, tombstones.hint("merge")).unionByName(
            unaffected_df
        )

    def _folders(self, change_type: str, batch_ids: Sequence[int]) -> list[str]:
        existing_ids = set(self._numbers("batch", f"change={change_type}"))
        return [
            f"batch={batch_id}/change={change_type}"
            for batch_id in batch_ids
            if batch_id in existing_ids
        ]

    def _commit(self, batch_id: int, changes: DataFrame) -> None:
        # The current batch may still be retried, so a snapshot only covers earlier batches.
        previous_id = batch_id - 1
        if (
            batch_id
            and batch_id % self.snapshot_every == 0
            and previous_id not in self._snapshots()
        ):
            self._write(self.read(before=batch_id), f"snapshot={previous_id}")
        self._write(changes, f"batch={batch_id}", "change")

    def _snapshots(self, before: int | None = None) -> list[int]:
        return self._numbers("snapshot", files.SUCCESS_MARKER, before)
