"""Vectorized helpers for processing Arrow batches within a task using bounded memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets without copying the bytes."""
    buffers = pa.py_buffer(offsets.astype(np.int32, copy=False)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = byte_sizes(tokens.values) > 0
    return (
        tokens.values.filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_lists(lists: pa.ListArray, indices, offsets: np.ndarray) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each ``offsets`` segment."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``, or one oversized item.

    Each item counts as its size plus one, which bounds the number of empty items in a slice.
    """
    offsets = sizes_to_offsets(sizes + 1)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Batches:
    """Rebatch rows up to ``max_bytes`` of ``column`` data; an oversized row gets its own batch."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch]) if remainder else batch
        chunks = [
            batch[rows] for rows in slice_by_size(byte_sizes(batch[column]), max_bytes)
        ]
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str, max_rows: int
) -> Batches:
    """Rebatch rows already sorted by ``column`` without splitting groups.

    Each batch contains at most ``max_rows`` rows, or a single oversized group.
    """
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch]) if remainder else batch
        offsets = np.append(
            np.flatnonzero(run_start_mask(batch[column].to_numpy())), len(batch)
        )
        group_slices = slice_by_size(np.diff(offsets), max_rows)
        chunks = [
            batch[offsets[groups.start] : offsets[groups.stop]]
            for groups in group_slices
        ]
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values so each bit depends on all input bits."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes = (hashes ^ (hashes >> shift)) * multiplier
    return hashes ^ (hashes >> 31)


class RangeHasher:
    """Compute 64-bit polynomial hashes of array ranges in O(1) per range using prefix sums."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, values: np.ndarray, starts, ends) -> np.ndarray:
        """Hash each unsigned ``values[start:end]`` range. Bounds are index arrays or slices."""
        size = len(values)
        if size >= len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(size + size // 4 + 1, base, np.uint64))
                for base in (GOLDEN_GAMMA, pow(GOLDEN_GAMMA, -1, 1 << 64))
            )
            self._powers *= GOLDEN_GAMMA
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * self._powers[:size], out=prefix_sums[1:])
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[: size + 1][
            starts
        ]
