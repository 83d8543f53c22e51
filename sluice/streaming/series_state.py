"""Stateful streaming outlier detection that scores each value against its series' full history.

The state of a series holds the days already seen and the running moments of each measure. It is
kept in Spark's state store and checkpointed with the stream's progress. Transferring a state entry
to Python costs far more than scoring a series, so series are hashed into shards, with one entry per
shard. A micro-batch loads only the shards it has rows for. Data stays columnar throughout, and
updates are vectorized across all series in a shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from sluice.functions.dates import epoch_day, midnight_utc
from sluice.schemas import BINARY, DOUBLE, INT, LONG, STRING, TIMESTAMP, record

ALERT_SCHEMA = record(
    measure=STRING, measure_value=DOUBLE, history_rows=LONG, z_score=DOUBLE
)

# The moments of a measure are its count, its mean and its sum of squared deviations (M2).
_SERIES_STATE_SCHEMA = record(seen_days=BINARY, moments=ArrayType(ArrayType(DOUBLE)))
_INITIAL_MOMENTS = [0.0, 0.0, 0.0]
_PACKED_SHARD_SCHEMA = record(shard=LONG, rows=BINARY)
_PACKED_DAY_DTYPE = np.dtype("<i4")
_BATCHES_PER_PACK = 64


@dataclass(frozen=True)
class OutlierAlerts:
    """Flags values more than ``z_threshold`` standard deviations from their historical mean.

    Attributes:
        keys: Columns that identify a series. These, ``instant`` and ``arrival`` must be non-null.
        instant: Column holding the UTC event day. Only the first row per series and day is used.
        arrival: Columns that define arrival order. Micro-batches must follow the same order.
        measures: Columns to monitor. Nulls are neither scored nor added to the history.
        min_history: Minimum number of prior values needed for a score. They must not all be equal.
        shards: Number of state store entries the series are hashed into. A task holds one at a
            time. Must not change after the stream is first started.
    """

    keys: Sequence[str]
    instant: str
    arrival: Sequence[str]
    measures: Sequence[str]
    min_history: int = 20
    z_threshold: float = 5.0
    shards: int = 8_192

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Return a stream of alerts with the key, instant and ``ALERT_SCHEMA`` columns."""
        arrival_cols = [
            (
                F.unix_micros(name).alias(name)
                if rows.schema[name].dataType == TIMESTAMP
                else name
            )
            for name in self.arrival
        ]
        measure_cols = [F.col(name).cast(DOUBLE) for name in self.measures]
        shard_col = F.pmod(F.xxhash64(*self.keys), F.lit(self.shards)).alias("shard")
        day_col = epoch_day(self.instant).alias("day")
        key_schema = StructType([rows.schema[key] for key in self.keys])
        state_schema = record(
            **{
                f.name: ArrayType(f.dataType)
                for f in record(key_schema, _SERIES_STATE_SCHEMA)
            }
        )
        output_schema = record(key_schema, ALERT_SCHEMA, day=INT)
        projected_df = rows.select(
            shard_col, *self.keys, *arrival_cols, day_col, *measure_cols
        )
        arrow_schema = to_arrow_schema(projected_df.schema)
        update_state = partial(_update_shard_state, self, arrow_schema)
        alerts_df = (
            projected_df.mapInArrow(
                partial(_pack_shard_rows, self, arrow_schema), _PACKED_SHARD_SCHEMA
            )
            .groupBy("shard")
            .applyInPandasWithState(
                update_state,
                output_schema,
                state_schema,
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        instant_col = midnight_utc(F.date_from_unix_date("day")).alias(self.instant)
        return alerts_df.select(*self.keys, instant_col, *ALERT_SCHEMA.names)


def _pack_shard_rows(
    rule: OutlierAlerts, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each chunk of batches by series and day, and serialize it as one row per shard.

    Stateful operators have no partial aggregation. This acts as a map-side combine, so a hot
    series shuffles at most one row per day from each chunk.
    """
    for chunk in batched(filter(len, batches), _BATCHES_PER_PACK):
        rows = _deduplicate_series_days(rule, pa.concat_batches(chunk).cast(layout))
        shard_ids, offsets, row_counts = np.unique(
            rows[0], return_index=True, return_counts=True
        )
        shard_batches = map(rows.slice, offsets.tolist(), row_counts.tolist())
        payloads = pa.array(
            [batch.serialize().to_pybytes() for batch in shard_batches], pa.binary()
        )
        yield pa.record_batch(
            [pa.array(shard_ids), payloads], _PACKED_SHARD_SCHEMA.names
        )


def _deduplicate_series_days(
    rule: OutlierAlerts, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the first row to arrive per series and day, sorted by shard, series and arrival.

    Expects columns in this order: shard, keys, arrival, day, measures.
    """
    day_index = 1 + len(rule.keys) + len(rule.arrival)
    sort_keys = [(col_index, "ascending") for col_index in range(day_index)]
    rows = rows.take(pc.sort_indices(rows, sort_keys, null_placement="at_start"))
    series_ids = np.cumsum(_series_start_mask(rule, rows))
    _, first_indices = np.unique(
        _encode_series_days(series_ids, rows[day_index].to_numpy()), return_index=True
    )
    return (
        rows if len(first_indices) == len(rows) else rows.take(np.sort(first_indices))
    )


def _series_start_mask(rule: OutlierAlerts, rows: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask marking the first row of each series in a sorted batch."""
    is_start = np.arange(len(rows)) == 0
    for key_col in rows.columns[1 : 1 + len(rule.keys)]:
        is_start[1:] |= np.asarray(pc.not_equal(key_col[1:], key_col[:-1]))
    return is_start


def _encode_series_days(series_ids: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Encode each (series ID, day) pair as a single integer key."""
    return (series_ids << 32) + days


def _update_shard_state(
    rule: OutlierAlerts,
    layout: pa.Schema,
    shard: tuple,
    frames: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update a shard's state from a micro-batch and yield any alerts.

    Rows are deduplicated incrementally, so only one per series and day stays in memory.
    """
    buffered = []
    n_keys = len(rule.keys)
    n_measures = len(rule.measures)
    for frame in frames:
        batches = [
            pa.ipc.read_record_batch(payload, layout) for payload in frame["rows"]
        ]
        buffered = [
            _deduplicate_series_days(rule, pa.concat_batches(buffered + batches))
        ]
    (rows,) = buffered
    is_start = _series_start_mask(rule, rows)
    series_ids, start_indices = np.cumsum(is_start) - 1, pa.array(
        np.flatnonzero(is_start)
    )
    keys = list(
        zip(
            *(
                np.asarray(key_col.take(start_indices)).tolist()
                for key_col in rows.columns[1:][:n_keys]
            )
        )
    )
    # Converting to NumPy turns null measures into NaN.
    days, *values = map(np.asarray, rows.columns[-1 - n_measures :])

    state_by_key = (
        {entry[:n_keys]: entry[n_keys:] for entry in zip(*state.get)}
        if state.exists
        else {}
    )
    initial_state = b"", [_INITIAL_MOMENTS] * n_measures
    seen_days, moments = zip(*(state_by_key.get(key, initial_state) for key in keys))
    is_new = ~np.isin(
        _encode_series_days(series_ids, days),
        _unpack_days(seen_days),
        assume_unique=True,
    )
    if not is_new.any():
        return
    series_ids, days, moments = series_ids[is_new], days[is_new], np.array(moments)
    alerts = _detect_outliers(rule, series_ids, np.array(values)[:, is_new], moments)

    packed_days = days.astype(_PACKED_DAY_DTYPE).tobytes()
    offsets = (
        np.searchsorted(series_ids, np.arange(len(keys) + 1))
        * _PACKED_DAY_DTYPE.itemsize
    ).tolist()
    seen_days = (
        seen + packed_days[start:end]
        for seen, start, end in zip(seen_days, offsets, offsets[1:])
    )
    state_by_key.update(zip(keys, zip(seen_days, moments.tolist())))
    state.update(
        tuple(map(list, zip(*(key + entry for key, entry in state_by_key.items()))))
    )
    if alerts:
        alert_rows = [
            (*keys[series_ids[row_index]], *alert, days[row_index])
            for row_index, *alert in alerts
        ]
        yield pd.DataFrame(alert_rows, columns=[*rule.keys, *ALERT_SCHEMA.names, "day"])


def _unpack_days(seen_days: Sequence[bytes]) -> np.ndarray:
    """Unpack stored days into ``_encode_series_days`` keys, using position as the series ID."""
    day_counts = [
        len(packed_days) // _PACKED_DAY_DTYPE.itemsize for packed_days in seen_days
    ]
    days = np.frombuffer(b"".join(seen_days), _PACKED_DAY_DTYPE)
    return _encode_series_days(np.repeat(np.arange(len(day_counts)), day_counts), days)


def _detect_outliers(
    rule: OutlierAlerts, series_ids: np.ndarray, values: np.ndarray, moments: np.ndarray
) -> list[tuple]:
    """Return the row index and ``ALERT_SCHEMA`` fields of each outlier among the new rows.

    ``values`` has shape (measures, rows), with rows sorted by series and arrival. Every finite
    value, outlier or not, is added to its series' ``moments`` in place.
    """
    measure_indices, row_indices = np.nonzero(np.isfinite(values))
    values = values[measure_indices, row_indices]
    group_ids = series_ids[row_indices] * len(rule.measures) + measure_indices
    with np.errstate(all="ignore"):
        n, mean, m2 = _update_running_moments(
            moments.reshape(-1, len(_INITIAL_MOMENTS)).T, group_ids, values
        )
        variance = m2 / n
        z_scores = np.where(
            variance > 0, np.abs(values - mean) / np.sqrt(variance), 0.0
        )
    is_alert = (
        (n >= max(rule.min_history, 1))
        & (rule.z_threshold < z_scores)
        & (z_scores < np.inf)
    )
    measure_names = [rule.measures[index] for index in measure_indices[is_alert]]
    metrics = values[is_alert], n[is_alert].astype(np.int64), z_scores[is_alert]
    return list(
        zip(
            row_indices[is_alert].tolist(),
            measure_names,
            *(column.tolist() for column in metrics),
        )
    )


def _update_running_moments(
    moments: np.ndarray, group_ids: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Update each group's moments in place and return the moments prior to each value.

    A group is one measure of one series, and its values must be contiguous and in order. Each step
    adds the next value of every group using Welford's algorithm, so results, including
    floating-point rounding, do not depend on batch boundaries.
    """
    prior_moments = np.empty((len(moments), len(values)))
    offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))
    group_sizes = np.diff(offsets, append=len(values))
    # Sort by descending size so that the groups with values remaining always form a prefix.
    sort_order = np.argsort(-group_sizes)
    offsets = offsets[sort_order]
    group_sizes = group_sizes[sort_order]
    running_moments = moments[:, group_ids[offsets]]
    for step, n_active in enumerate(
        len(group_sizes) - np.cumsum(np.bincount(group_sizes))[:-1]
    ):
        indices = offsets[:n_active] + step
        active_moments = running_moments[:, :n_active]
        prior_moments[:, indices], value = active_moments, values[indices]
        n, mean, m2 = active_moments
        delta = value - mean
        n += 1
        mean += delta / n
        m2 += delta * (value - mean)
    moments[:, group_ids[offsets]] = running_moments
    return prior_moments
