"""Bloom filters built with Spark, and Bloom filter cascades for exact membership tests."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import GOLDEN_GAMMA, Batches, mix_hashes
from sluice.llm.corpus import store
from sluice.storage.scratch import temporary_scratch

# Cap filters at 64 MiB so they are always safe to send to every executor.
MAX_FILTER_BITS = 1 << 29
_MAX_PROBES = 8

# The first level is probed with every key in the universe, so it needs a low false positive rate.
# Later levels only need to shrink the remaining false positives.
_FIRST_LEVEL_BITS, _LATER_LEVEL_BITS = 16, 8
MAX_CASCADE_KEYS = MAX_FILTER_BITS // _FIRST_LEVEL_BITS


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set of 64-bit hashes. Lookups may return false positives."""

    words: np.ndarray
    n_probes: int

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the set."""
        candidates = np.arange(len(hashes))
        for probe in range(self.n_probes):
            word, bit = _probe(hashes, probe, len(self.words))
            hits = np.flatnonzero(self.words[word] & bit)
            candidates = candidates[hits]
            hashes = hashes[hits]
        return candidates


def build_bloom_filter(
    hashes: DataFrame, n_keys: int, bits_per_key: int
) -> BloomFilter:
    """Build a Bloom filter from ``hashes``, a single long column with about ``n_keys`` values.

    Bits are set on the executors, and only the filter's words are collected. A set too large for
    ``MAX_FILTER_BITS`` gets a higher false positive rate, but never false negatives.
    """
    n_words = min(n_keys * bits_per_key // 64 + 1, MAX_FILTER_BITS // 64)
    n_probes = min(
        max(round(math.log(2) * n_words * 64 / max(n_keys, 1)), 1), _MAX_PROBES
    )

    def set_bits(batches: Batches) -> Batches:
        for batch in batches:
            for probe in range(n_probes):
                word, bit = _probe(batch[0].to_numpy().view(np.uint64), probe, n_words)
                yield pa.record_batch({"word": word, "bits": bit.view(np.int64)})

    bits = hashes.mapInArrow(set_bits, "word long, bits long")
    nonzero_words = bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words.view(np.uint64), n_probes)


def _probe(
    hashes: np.ndarray, probe: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    mixed = mix_hashes(hashes + (probe * GOLDEN_GAMMA) % (1 << 64))
    return ((mixed >> 32) * n_words >> 32).view(np.int64), np.uint64(1) << (mixed & 63)


@dataclass(frozen=True)
class BloomFilterCascade:
    """An exact membership test for keys from a fixed universe (Larisch et al., 2017).

    Level 0 holds the member keys, level 1 the non-members that pass level 0, level 2 the members
    that pass level 1, and so on. A key is a member if it passes an odd number of levels. Results
    for keys outside the universe may be wrong.
    """

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the string keys that are members."""
        encoded = keys.dictionary_encode()
        distinct = encoded.dictionary
        is_member = np.zeros(len(distinct), bool)
        candidates = np.arange(len(distinct))
        for depth, level in enumerate(self.levels):
            candidates = candidates[
                level.admitted(_hash_keys(distinct.take(candidates), depth))
            ]
            is_member[candidates] = depth % 2 == 0
        return is_member[encoded.indices.to_numpy()]


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomFilterCascade:
    """Build a cascade that separates the distinct ``members`` from the rest of ``universe``.

    Both inputs must have a single non-null string column, ``key``. The universe is scanned once and
    may contain duplicates; only the few keys that pass the first level are shuffled. Levels are
    added until one produces no false positives.
    """
    levels = []
    included, excluded = members, universe
    with temporary_scratch():
        while n_keys := included.count():
            depth = len(levels)
            bits_per_key = _LATER_LEVEL_BITS if depth else _FIRST_LEVEL_BITS
            levels.append(
                build_bloom_filter(
                    included.select(_key_hash(depth)), n_keys, bits_per_key
                )
            )
            false_positives = excluded.filter(
                _might_contain(levels[-1], _key_hash(depth))
            )
            if not depth:
                false_positives = false_positives.distinct().join(
                    members, "key", "left_anti"
                )
            included, excluded = store(false_positives, "false-positives"), included
    return BloomFilterCascade(tuple(levels))


def _hash_keys(keys: pa.Array, depth: int) -> np.ndarray:
    """Hash keys with a per-level seed, so a collision at one level is resolved at the next."""
    digests = (xxhash.xxh3_64_intdigest(key, depth) for key in keys.to_pylist())
    return np.fromiter(digests, np.uint64, len(keys))


def _key_hash(depth: int) -> Column:
    @F.arrow_udf("long")
    def key_hash(keys: pa.Array) -> pa.Array:
        return pa.array(_hash_keys(keys, depth).view(np.int64))

    return key_hash("key")


def _might_contain(bloom_filter: BloomFilter, key_hash: Column) -> Column:
    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[bloom_filter.admitted(hashes.to_numpy().view(np.uint64))] = True
        return pa.array(mask)

    return might_contain(key_hash)
