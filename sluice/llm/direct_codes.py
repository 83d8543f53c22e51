"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for 32-bit unsigned integers.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, level 1 the second chunk of those that have one, and so on. A level's bitmap marks the
values that continue, and the number of set bits before a value (its rank) is its index in the next
level. A rank directory gives that number in constant time, so any value can be read with a few
lookups, without decoding the others.

An encoded sequence is an array of little-endian 64-bit words::

    number of levels, then each level's chunk width and number of chunks
    per level: the packed chunks and, for all but the last, the bitmap and its rank directory

The directory has two words per 512-bit block: the number of set bits before the block, and seven
9-bit cumulative popcounts for the words within it (Vigna, 2008).
"""

from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from sluice.llm.file_words import WORD_DTYPE, FileWords

_BLOCK_WORDS = 8
_COUNT_BITS = 9
_FLAG_COST = 1 + 2 / _BLOCK_WORDS


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Compute the chunk widths that minimize the encoded size, using dynamic programming."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        n_chunks = np.count_nonzero(values >= (1 << low)) if low else len(values)
        best[low] = min(
            (
                n_chunks * (high - low + _FLAG_COST * (high < n_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit values as an array of 64-bit words."""
    widths = optimal_chunk_widths(values)
    header, parts = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        parts.append(_pack_chunks(values & ((1 << width) - 1), width))
        if level < len(widths):
            has_next = values >= (1 << width)
            parts += _build_rank_bitmap(has_next)
            values = values.compress(has_next) >> width
    return np.concatenate([np.array(header, WORD_DTYPE), *parts])


class _Level(NamedTuple):
    width: int
    size: int
    chunks: np.ndarray | FileWords
    bitmap: np.ndarray | FileWords
    directory: np.ndarray | FileWords


class DirectCodes:
    """A zero-copy view of encoded words. ``at`` also supports file-backed words."""

    def __init__(self, words: np.ndarray | FileWords):
        n_levels = int(words[0])
        shapes, rest = words[1 + np.arange(2 * n_levels)], words[1 + 2 * n_levels :]
        self._levels = []
        for level, (width, size) in enumerate(shapes.reshape(-1, 2).tolist(), 1):
            n_blocks = _n_blocks(size) if level < n_levels else 0
            sizes = -(-size // 64) * width, n_blocks * _BLOCK_WORDS, n_blocks * 2
            bounds = pairwise([*accumulate(sizes, initial=0), None])
            *parts, rest = [rest[start:stop] for start, stop in bounds]
            self._levels.append(_Level(width, size, *parts))

    def __len__(self) -> int:
        return self._levels[0].size

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices, reading only a few words per value."""
        values = np.zeros(len(indices), np.uint64)
        pending = np.arange(len(indices))
        indices = indices.astype(np.uint64)
        shift = 0
        for level in self._levels:
            values[pending] |= _read_chunks(level, indices) << shift
            if len(level.bitmap):
                has_next = level.bitmap[indices >> 6] >> (indices & 63) & 1 == 1
                pending = pending[has_next]
                indices = _rank(level, indices[has_next])
                shift += level.width
        return values.astype(np.uint32)

    def decode(self) -> np.ndarray:
        """Decode all values. Sequential decoding needs no rank lookups."""
        values = _unpack_chunks(self._levels[-1])
        for level in reversed(self._levels[:-1]):
            high_bits, values = values, _unpack_chunks(level)
            has_next = np.unpackbits(
                level.bitmap.view(np.uint8), bitorder="little"
            ).view(bool)
            values[np.flatnonzero(has_next)] |= high_bits << level.width
        return values


def _n_blocks(n_bits: int) -> int:
    return -(-n_bits // (64 * _BLOCK_WORDS))


def _build_rank_bitmap(flags: np.ndarray) -> list[np.ndarray]:
    packed = np.packbits(flags, bitorder="little")
    bitmap = np.pad(packed, (0, -len(packed) % (8 * _BLOCK_WORDS))).view(WORD_DTYPE)
    counts = (
        np.bitwise_count(bitmap)
        .reshape(-1, _BLOCK_WORDS)
        .cumsum(axis=1, dtype=WORD_DTYPE)
    )
    block_ranks = np.cumsum(counts[:, -1]) - counts[:, -1]
    subranks = (
        counts[:, :-1] << _COUNT_BITS * np.arange(_BLOCK_WORDS - 1, dtype=WORD_DTYPE)
    ).sum(axis=1)
    return [bitmap, np.column_stack((block_ranks, subranks)).ravel()]


def _rank(level: _Level, indices: np.ndarray) -> np.ndarray:
    """Count the set bits before each index."""
    word = indices >> 6
    entry = word // _BLOCK_WORDS * 2
    block_ranks = level.directory[entry]
    subranks = level.directory[entry + 1]
    # For a block's first word this reads the unused top bit, which is zero.
    word_ranks = subranks >> (word + _BLOCK_WORDS - 1) % _BLOCK_WORDS * _COUNT_BITS
    bit_ranks = np.bitwise_count(
        level.bitmap[word] & ((np.uint64(1) << (indices & 63)) - 1)
    )
    return block_ranks + (word_ranks & ((1 << _COUNT_BITS) - 1)) + bit_ranks


def _read_chunks(level: _Level, indices: np.ndarray) -> np.ndarray:
    first_bit = indices * level.width
    low = level.chunks[first_bit >> 6] >> (first_bit & 63)
    high = (
        level.chunks[(first_bit + level.width - 1) >> 6] << 1 << (63 - (first_bit & 63))
    )
    return (low | high) & ((1 << level.width) - 1)


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks into 64-bit words.

    Every group of 64 chunks fills ``width`` words with the same layout, so each of the 64 positions
    is handled in one vectorized step.
    """
    lanes = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T
    words = np.zeros((width, lanes.shape[1]), WORD_DTYPE)
    for pos, lane in enumerate(lanes):
        word, shift = divmod(pos * width, 64)
        lane = lane.astype(WORD_DTYPE)
        words[word] |= lane << shift
        if shift + width > 64:
            words[word + 1] |= lane >> (64 - shift)
    return words.T.ravel()


def _unpack_chunks(level: _Level) -> np.ndarray:
    words = level.chunks.reshape(-1, level.width).T.copy()
    lanes = np.empty((64, words.shape[1]), np.uint32)
    for pos in range(64):
        word, shift = divmod(pos * level.width, 64)
        lane = words[word] >> shift
        if shift + level.width > 64:
            lane |= words[word + 1] << (64 - shift)
        lanes[pos] = lane & ((1 << level.width) - 1)
    return lanes.T.ravel()[: level.size]
