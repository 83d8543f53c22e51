"""Exact substring deduplication using a depth-limited radix sort of the corpus's suffixes.

Suffixes are sorted on their first ``window`` bytes by most-significant-digit (MSD) passes. Singleton
buckets are dropped after each pass, so the suffixes that still share a bucket at the end are
exactly the duplicate windows.

The first digit of a window is its anchor (minimizer): the quarter-length substring with the
smallest hash. Equal windows have the same anchor at the same offset, and most adjacent windows
share an anchor. Suffixes are therefore shuffled in runs of about 150 per row, and a run's text is
attached only if its bucket also contains a different run. Identical runs are counted by a 128-bit
digest and sorted once, so a million copies of a text cost no more to sort than one. Later digits
are the window's own bytes: shuffles split each bucket until one task can finish sorting it.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import evaluate_once, alias_columns
from sluice.llm.arrays import (
    Batches,
    RangeHasher,
    flatten_bytes,
    sizes_to_offsets,
    rebatch,
    run_start_mask,
    rebatch_by_group,
)
from sluice.llm.corpus import (
    KEY_TYPE,
    select_keyed_texts,
    get_shuffle_partitions,
    store,
    store_bucketed,
)
from sluice.operators.joins import sparse_lookup, union_all

WINDOW_BYTES = 400
_SCAN_BYTES = 1 << 17
_RUNS_PER_SORT_BATCH = 512
_DIGIT_BYTES = 8
_FAN_OUT = 16
_LOW_32_MASK = 0xFFFFFFFF

# A run is ``size`` consecutive suffixes from ``start``; ``lead`` is the first one's anchor offset.
# Periodic text repeats the same short run, so those are collapsed into one row counting ``repeats``.
_SUFFIXES_SCHEMA = f"key {KEY_TYPE}, start long, size long"
_RUNS_SCHEMA = (
    f"{_SUFFIXES_SCHEMA}, lead long, bucket long, digest binary, repeats long"
)


def remove_repeated_windows(
    docs: DataFrame, window: int = WINDOW_BYTES, max_bucket: int = 256
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Texts are processed as UTF-8. All occurrences are removed, including overlapping ones within a
    document, and matches never cross document boundaries. Each output row has ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` (``start``, exclusive ``end``), and the remaining
    bytes in ``kept``, which may be cut inside a multi-byte character. ``max_bucket`` is the maximum
    number of runs sorted together and affects only performance.

    Null texts are treated as empty, and texts shorter than the window are unchanged. A duplicate
    row counts as another occurrence of its text. Rows with null or duplicate ids get their own
    results, and other columns are ignored. Texts are never truncated, and empty input gives an
    empty result.
    """
    if window < 1:
        raise ValueError("The window must hold at least one byte")
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    # Shuffle the texts only once. They are bucketed by key, so later joins move only runs and spans.
    partitioned_texts = texts.repartition(
        get_shuffle_partitions(docs.sparkSession), "key"
    )
    texts = store_bucketed(partitioned_texts, "texts", "key")
    suffixes = _find_repeated_suffixes(texts, window, max_bucket)
    spans = store(_merge_windows(suffixes, window), "repeated-spans")
    texts_with_spans = texts.join(spans, "key", "left").withColumn(
        "spans", F.expr("nvl(spans, array())")
    )
    return texts_with_spans.select(
        "key.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        F.arrow_udf(_remove_spans, "binary")("text", "spans").alias("kept"),
    )


def _anchor_bytes(window: int) -> int:
    return max(window // 4, 1)


def _find_repeated_suffixes(
    texts: DataFrame, window: int, max_bucket: int
) -> DataFrame:
    runs = store(
        texts.mapInArrow(partial(_split_into_runs, window=window), _RUNS_SCHEMA),
        "suffix-runs",
    )
    duplicates, candidates = _deduplicate_runs(runs)
    candidates = store(_with_run_bytes(candidates, texts, window), "contested-runs")
    duplicate_dfs, small_bucket_dfs = [duplicates], []
    band_width = window - _anchor_bytes(window) + 1
    while (
        band_width > 1
        and not (oversized := candidates.filter(f"n_runs > {max_bucket}")).isEmpty()
    ):
        small_bucket_dfs.append(candidates.filter(f"n_runs <= {max_bucket}"))
        band_width = math.ceil(band_width / _FAN_OUT)
        duplicates, candidates = _deduplicate_runs(
            _bucket_by_next_digit(oversized, window, band_width)
        )
        candidates = store(candidates, "contested-runs")
        duplicate_dfs.append(duplicates)
    buckets = union_all([*small_bucket_dfs, candidates])
    buckets = buckets.repartition(get_shuffle_partitions(texts.sparkSession), "bucket")
    sort = partial(_sort_buckets, window=window)
    sorted_suffixes = buckets.sortWithinPartitions("bucket").mapInArrow(
        sort, _SUFFIXES_SCHEMA
    )
    return union_all([*duplicate_dfs, store(sorted_suffixes, "sorted-suffixes")])


def _split_into_runs(batches: Batches, window: int) -> Batches:
    """Group suffixes of at least ``window`` bytes into runs that share an anchor (the first pass)."""
    hash_ranges = RangeHasher()
    anchor_size = _anchor_bytes(window)
    for batch in rebatch(batches, "text", _SCAN_BYTES):
        all_bytes, offsets = flatten_bytes(batch["text"])
        for chunk_start in range(0, len(all_bytes) - window + 1, _SCAN_BYTES):
            data = all_bytes[chunk_start : chunk_start + _SCAN_BYTES + window - 1]
            hashes = hash_ranges(
                data, slice(None, -anchor_size), slice(anchor_size, None)
            )
            anchors = _leftmost_minima(hashes, window - anchor_size + 1)
            doc_starts = offsets[:-1] - chunk_start
            start_limits = offsets[1:] - chunk_start - window + 1
            is_boundary = np.append(run_start_mask(anchors), True)
            is_boundary[
                np.clip(
                    [doc_starts, np.maximum(doc_starts, start_limits)], 0, len(anchors)
                )
            ] = True
            boundaries = np.flatnonzero(is_boundary)
            rows = np.searchsorted(doc_starts, boundaries[:-1], "right") - 1
            has_full_window = boundaries[:-1] < start_limits[rows]
            rows = rows[has_full_window]
            starts = boundaries[:-1][has_full_window]
            sizes = np.diff(boundaries)[has_full_window]
            run_slices = map(
                slice, starts.tolist(), (starts + sizes + window - 1).tolist()
            )
            run_bytes = map(memoryview(data).__getitem__, run_slices)
            digests = np.array(list(map(xxhash.xxh3_128_digest, run_bytes)), object)
            is_new_run = run_start_mask(digests) | run_start_mask(rows)
            rows = rows[is_new_run]
            starts = starts[is_new_run]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "start": starts - doc_starts[rows],
                    "size": sizes[is_new_run],
                    "lead": anchors[starts] - starts,
                    "bucket": hashes[anchors[starts]].view(np.int64),
                    "digest": pa.array(digests[is_new_run], pa.binary()),
                    "repeats": np.diff(
                        np.flatnonzero(is_new_run), append=len(is_new_run)
                    ),
                }
            )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, by upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_32_MASK).view(np.int64)


def _deduplicate_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the suffixes of all duplicated runs, and the distinct runs that share a bucket."""
    dedup_keys = ["bucket", "digest"]
    first_run = F.min(F.struct(*runs.drop(*dedup_keys, "repeats").columns))
    distinct_runs = runs.groupBy(*dedup_keys).agg(
        *alias_columns(n_copies=F.sum("repeats"), first=first_run)
    )
    distinct_runs = store(distinct_runs, "distinct-runs")
    duplicates = sparse_lookup(
        runs, distinct_runs.filter("n_copies > 1"), dedup_keys, "left_semi"
    )
    shared_buckets = (
        distinct_runs.groupBy("bucket")
        .agg(F.count("*").alias("n_runs"))
        .filter("n_runs > 1")
    )
    shared_buckets = store(shared_buckets, "shared-buckets")
    candidates = sparse_lookup(
        distinct_runs.select("bucket", "first.*"), shared_buckets, ["bucket"], "inner"
    )
    return duplicates.selectExpr("key", "start", "size * repeats AS size"), candidates


def _with_run_bytes(runs: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    runs_agg = F.collect_list(F.struct(*runs.drop("key").columns)).alias("runs")
    runs_by_key = runs.groupBy("key").agg(runs_agg)
    # Duplicate rows fan out in this join. Their runs are already duplicates, so the result is the same.
    runs_with_text = texts.join(runs_by_key, "key").selectExpr(
        "key", "text", "inline(runs)"
    )
    return runs_with_text.selectExpr(
        *runs.columns, f"substr(text, start + 1, size + {window - 1}) AS bytes"
    )


def _bucket_by_next_digit(runs: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split runs into finer buckets for the next shuffle-based radix pass.

    Windows whose anchor offsets fall in the same band of ``band_width`` positions all cover a
    longer substring around the anchor, which is hashed into the new bucket key.
    """
    max_anchor_offset = window - _anchor_bytes(window)
    band_starts = f"sequence((lead - size + 1) div {band_width} * {band_width}, lead, {band_width}L)"
    common_substring = f"substr(bytes, lead - low + 1, {window} - high + low)"
    split_runs = (
        runs.selectExpr("*", f"explode({band_starts}) AS low")
        .selectExpr("*", f"least(low + {band_width - 1}, {max_anchor_offset}) AS high")
        .selectExpr("*", "greatest(lead - high, 0) AS skipped")
        .selectExpr("*", "least(size, lead - low + 1) AS stop")
        .selectExpr(
            "key",
            "start + skipped AS start",
            "stop - skipped AS size",
            "lead - skipped AS lead",
            f"xxhash64(bucket, low, {common_substring}) AS bucket",
            f"substr(bytes, skipped + 1, stop - skipped + {window - 1}) AS bytes",
        )
    )
    return split_runs.selectExpr("*", "unhex(md5(bytes)) AS digest", "1L AS repeats")


def _sort_buckets(batches: Batches, window: int) -> Batches:
    """Run the final passes on whole buckets, emitting adjacent duplicate suffixes as one row."""
    for batch in rebatch_by_group(batches, "bucket", _RUNS_PER_SORT_BATCH):
        data, offsets = flatten_bytes(batch["bytes"])
        sizes = batch["size"].to_numpy()
        offsets_in_run = np.arange(sizes.sum()) - np.repeat(
            sizes_to_offsets(sizes)[:-1], sizes
        )
        bucket_ids = np.cumsum(run_start_mask(batch["bucket"].to_numpy()))
        group_ids = (
            np.repeat(bucket_ids * window - batch["lead"].to_numpy(), sizes)
            + offsets_in_run
        )
        order = np.argsort(group_ids, kind="stable")
        suffixes = (np.repeat(offsets[:-1], sizes) + offsets_in_run)[order]
        duplicates = np.sort(
            find_duplicate_windows(
                data, suffixes, run_start_mask(group_ids[order]), window
            )
        )

        rows = np.searchsorted(offsets, duplicates, "right") - 1
        range_starts = np.flatnonzero(
            run_start_mask(duplicates - np.arange(len(duplicates)))
            | run_start_mask(rows)
        )
        rows = rows[range_starts]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "start": batch["start"].to_numpy()[rows]
                + duplicates[range_starts]
                - offsets[rows],
                "size": np.diff(range_starts, append=len(duplicates)),
            }
        )


def find_duplicate_windows(
    data: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray, window: int
) -> np.ndarray:
    """Return the suffixes of ``data`` whose first ``window`` bytes are duplicated in their group.

    ``is_group_start`` marks where each group of ``suffixes`` begins. Each pass sorts within groups
    by the next eight bytes, splits the groups where those differ, and drops singleton groups.
    """
    padded = np.concatenate((data, np.zeros(_DIGIT_BYTES, np.uint8)))
    digits_by_offset = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    for depth in range(0, window, _DIGIT_BYTES):
        suffixes, is_group_start = _drop_singleton_groups(suffixes, is_group_start)
        if not len(suffixes):
            return suffixes
        digits = digits_by_offset[depth:].take(suffixes)
        if (excess_bytes := depth + _DIGIT_BYTES - window) > 0:
            digits >>= 8 * excess_bytes
        inversions = np.flatnonzero((digits[1:] < digits[:-1]) & ~is_group_start[1:])
        if len(inversions):
            group_ids = np.cumsum(is_group_start)
            is_unsorted = np.zeros(group_ids[-1] + 1, bool)
            is_unsorted[group_ids[inversions]] = True
            indices = np.flatnonzero(is_unsorted.take(group_ids))
            order = indices[np.lexsort((digits[indices], group_ids[indices]))]
            suffixes[indices], digits[indices] = suffixes[order], digits[order]
        is_group_start |= run_start_mask(digits)
    return _drop_singleton_groups(suffixes, is_group_start)[0]


def _drop_singleton_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_group_start & np.append(is_group_start[1:], True))
    return suffixes[keep_mask], is_group_start[keep_mask]


def _merge_windows(suffixes: DataFrame, window: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the prior end.
    """
    ranges = F.expr(
        f"collect_set((start, start + size + {window - 1} AS end)) AS ranges"
    )
    bounds = evaluate_once(
        suffixes.groupBy("key").agg(ranges),
        starts=F.sort_array("ranges.start"),
        ends=F.sort_array("ranges.end"),
    )
    spans = """
        zip_with(filter(starts, (start, at) -> at = 0 OR start > ends[at - 1]),
                 filter(ends, (end, at) -> coalesce(end < get(starts, at + 1), true)),
                 (start, end) -> named_struct('start', start, 'end', end)) AS spans
    """
    return bounds.selectExpr("key", spans)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    cleaned_texts = [
        remove_from_text(text.as_py(), text_spans.as_py())
        for text, text_spans in zip(texts, spans)
    ]
    return pa.array(cleaned_texts, texts.type)
