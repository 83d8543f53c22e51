"""Detect benchmark contamination in training text using substitution-tolerant spaced seeds.

An overlap is a window of aligned words with only a few mismatches between a document and a
benchmark item. A seed hashes the words selected by a fixed mask and ignores those in its gaps. The
masks are chosen so that at least one avoids the mismatches wherever they fall
(Kucherov, Noé and Roytberg, 2005), so joining on seeds misses no overlap. Each hit is then
verified against the surrounding words.

Comparing hits with items pairwise would cross join every document that quotes a common instruction
with every item that contains it. Instead, each side enumerates its fragments (the few subsets of
words around a seed that would confirm an overlap), and the two sides are joined on the fragment.
Items that share a fragment form a class, and documents are linked to the class.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import alias_columns
from sluice.llm.arrays import (
    Batches,
    RangeHasher,
    mix_hashes,
    sizes_to_offsets,
    rebatch,
)
from sluice.llm.bloom import BloomFilter, build_bloom_filter
from sluice.llm.corpus import document_key, select_keyed_texts, null_to_empty, store
from sluice.operators.joins import lookup, sparse_lookup

_BATCH_BYTES = 1 << 19
_FILTER_BITS_PER_SEED = 128
_PADDING_HASH = 0


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks. In a mask, ``#`` is hashed and ``-`` is ignored."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("###-####", "##--##-###", "###-#--#-##")

    def __post_init__(self):
        if self.window > 32 or any(
            len(m) > self.window or m.strip("-") != m for m in self.masks
        ):
            raise ValueError(
                "Masks must begin and end with #, within a window of up to 32 words"
            )
        self.fragments()

    def fragments(self) -> dict[str, list[list[int]]]:
        """Enumerate a window's minimal sets of matching words, grouped by a mask that detects them.

        Each fragment is a list of positions relative to the start of that mask.
        """
        by_mask = {mask: [] for mask in self.masks}
        for rest in combinations(range(1, self.window), self.needed - 1):
            matched = {0, *rest}
            alignments = [
                (mask, shift)
                for mask in self.masks
                for shift in matched
                if matched.issuperset(shift + pos for pos in self.places(mask))
            ]
            if not alignments:
                replaced = sorted(set(range(self.window)) - matched)
                raise ValueError(
                    f"The masks would miss substitutions at the places {replaced}"
                )
            mask, shift = alignments[0]
            by_mask[mask].append(sorted(pos - shift for pos in matched))
        return by_mask

    @property
    def needed(self) -> int:
        """The number of words that must match in a window. Shorter items must match in full."""
        return self.window - self.substitutions

    @staticmethod
    def places(mask: str) -> list[int]:
        """Return the positions that a mask hashes."""
        return [pos for pos, char in enumerate(mask) if char == "#"]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


DEFAULT_SEEDS = SpacedSeeds()


@dataclass(frozen=True)
class Overlaps:
    """Overlaps between documents and items. Join the tables on ``class_id`` to get every pair.

    Attributes:
        matches: One row per ``doc_id`` and ``class_id``, with the class's minimum ``item_id`` and
            its ``n_items``. ``words`` holds the zero-based positions of the document's words that
            match every item in the class.
        members: One row per ``class_id`` and ``item_id``.
    """

    matches: DataFrame
    members: DataFrame


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> Overlaps:
    """Find all document-item overlaps. Output size grows with the sum of the input sizes.

    Words are runs of letters and digits, or single wide characters such as ideographs. Case,
    punctuation and spacing are ignored. Every item with at least one word is searched for. By
    default, 11 of 13 aligned words must match, and positions past the end of a text count as
    mismatches. A passage therefore tolerates two substitutions per 13 words, a 12-word item
    tolerates one, and shorter items must match exactly.

    Null and empty texts never match. Null ids are reported as null, duplicate rows in either table
    count once, and other columns are ignored. Texts are never truncated. If either table is empty,
    there are no matches.
    """
    matches, members = _compute_overlaps(docs, benchmark, seeds)
    return Overlaps(matches.select("key.doc_id", "*").drop("key"), members)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``contaminated`` flag and ``class_ids``, plus the class membership table.

    ``item_ids`` holds the minimum item id of each matched class, ``n_items`` is the size of the
    largest class, and ``n_matched`` is the most words the row shares with any one class. This
    distinguishes a leaked passage from a coincidental match with a very short item. Duplicate rows
    are preserved, and an empty benchmark flags nothing. See ``find_overlaps`` for matching rules.
    """
    matches, members = _compute_overlaps(docs, benchmark, seeds)
    match_stats = matches.groupBy("key").agg(
        *(
            F.sort_array(F.collect_set(name)).alias(f"{name}s")
            for name in ("item_id", "class_id")
        ),
        *alias_columns(n_items=F.max("n_items"), n_matched=F.max(F.size("words"))),
    )
    flags = lookup(
        select_keyed_texts(docs).select("key"), match_stats, ["key"]
    ).selectExpr(
        "key.doc_id",
        "n_matched IS NOT NULL AS contaminated",
        *(f"coalesce({name}, array()) AS {name}" for name in ("item_ids", "class_ids")),
        *(f"coalesce({name}, 0) AS {name}" for name in ("n_items", "n_matched")),
    )
    return flags, members


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    min_words: int = 1,
) -> DataFrame:
    """Drop rows that overlap the benchmark (see ``find_overlaps``), preserving all columns.

    An item made of a few common words matches many clean documents. Raise ``min_words``, up to
    ``seeds.needed``, to ignore matches with shorter items.
    """
    hits, candidates, item_fragments = _find_seed_matches(docs, benchmark, seeds)
    candidates = candidates.filter(
        F.bit_count("agreed") >= min(min_words, seeds.needed)
    )
    matched = lookup(
        candidates,
        item_fragments.select("fragment").distinct(),
        ["fragment"],
        "left_semi",
    )
    contaminated = lookup(
        hits, matched.select("context").distinct(), ["context"], "left_semi"
    )
    contaminated = store(contaminated.select("key").distinct(), "contaminated")
    # Clean documents are not shuffled, no matter how many documents are contaminated.
    keyed_docs = docs.select(
        document_key(docs).alias("key"), F.struct("*").alias("row")
    )
    return sparse_lookup(keyed_docs, contaminated, ["key"], "left_anti").select("row.*")


def _find_seed_matches(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, ...]:
    """Return document seed hits, the fragments of their distinct contexts, and item fragments."""
    items = benchmark.select(
        *alias_columns(key=F.col("item_id"), text=null_to_empty("text"))
    ).distinct()
    exact_fragments = {
        "#" * size: [list(range(size))] for size in range(1, seeds.needed)
    }
    masks, fragments = zip(*seeds.fragments().items(), *exact_fragments.items())
    item_seeds = store(
        _extract_seeds(items, seeds, dict(enumerate(masks)), None), "benchmark-seeds"
    )
    # Every corpus seed is hashed, but tasks emit only those that pass the Bloom filter.
    mask_counts = dict(item_seeds.groupBy("mask").count().collect())
    bloom = build_bloom_filter(
        item_seeds.select("seed"), sum(mask_counts.values()), _FILTER_BITS_PER_SEED
    )
    hits = _extract_seeds(
        select_keyed_texts(docs), seeds, {n: masks[n] for n in mask_counts}, bloom
    )
    hits = store(hits.withColumn("context", F.xxhash64("mask", "around")), "seed-hits")

    contexts = hits.select("context", "mask", "seed", "around").distinct()
    contexts = lookup(
        contexts, item_seeds.select("seed").distinct(), ["seed"], "left_semi"
    )
    item_seeds = item_seeds.selectExpr("key AS item_id", "mask", "around")
    item_fragments = (
        _extract_fragments(item_seeds, seeds, fragments)
        .select("fragment", "item_id")
        .distinct()
    )
    candidates = _extract_fragments(contexts, seeds, fragments).select(
        "context", "fragment", "agreed"
    )
    return (
        hits.select("key", "place", "context"),
        candidates,
        store(item_fragments, "benchmark-fragments"),
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, ...]:
    hits, candidates, item_fragments = _find_seed_matches(docs, benchmark, seeds)
    # The class id is a hash of the item set, so fragments with the same items share a class.
    class_aggs = {
        "class_id": F.bit_xor(F.xxhash64("item_id")),
        "item_id": F.min("item_id"),
        "n_items": F.count("*"),
    }
    classes = store(
        item_fragments.groupBy("fragment").agg(*alias_columns(**class_aggs)),
        "fragment-classes",
    )
    members = lookup(
        item_fragments, classes.select("fragment", "class_id"), ["fragment"]
    )

    grouped = lookup(candidates, classes, ["fragment"], "inner").groupBy(
        "context", *class_aggs
    )
    verified = lookup(
        hits, grouped.agg(F.bit_or("agreed").alias("agreed")), ["context"], "inner"
    )
    matched_words_sql = f"""
        sort_array(array_distinct(flatten(transform(collect_set((place, agreed)), hit -> transform(
            filter(sequence(0, {seeds.lead + seeds.window - 1}), at -> getbit(hit.agreed, at) = 1),
            at -> hit.place + at - {seeds.lead}))))) AS words
    """
    matches = verified.groupBy("key", *class_aggs).agg(F.expr(matched_words_sql))
    return matches, members.select("class_id", "item_id").distinct()


def _extract_fragments(
    df: DataFrame, seeds: SpacedSeeds, by_mask: Sequence[list]
) -> DataFrame:
    """Explode seeds into one row per ``fragment``, with its position bitmask in ``agreed``."""

    def to_sql(positions: list[int]) -> str:
        positions = [seeds.lead + pos for pos in positions]
        padded = positions + positions[-1:] * (seeds.needed - len(positions))
        return f"({sum(1 << pos for pos in positions)}L AS agreed, array{tuple(padded)} AS places)"

    arrays_sql = ", ".join(
        f"array({', '.join(map(to_sql, fragments))})" for fragments in by_mask
    )
    words = [f"around[places[{n}]]" for n in range(seeds.needed)]
    return (
        df.selectExpr("*", f"inline(array({arrays_sql})[mask])")
        .filter(" AND ".join(f"{word} != {_PADDING_HASH}" for word in words))
        .selectExpr("*", f"xxhash64(mask, agreed, {', '.join(words)}) AS fragment")
    )


def _extract_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    masks: dict[int, str],
    likely: BloomFilter | None,
) -> DataFrame:
    """Return each ``seed`` with its ``mask``, position (``place``) and context hashes (``around``).

    Documents emit only the seeds that pass the ``likely`` Bloom filter. Benchmark items emit all of
    their spaced seeds or, if too short for a regular overlap, a seed covering the whole item.
    """
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, mask int, seed long, place long, around array<long>"
    return texts.mapInArrow(
        partial(_hash_seeds, seeds=seeds, masks=masks, likely=likely), schema
    )


def _hash_seeds(
    batches: Batches,
    seeds: SpacedSeeds,
    masks: dict[int, str],
    likely: BloomFilter | None,
) -> Batches:
    hash_words, pad = _WordHasher(), seeds.window
    for batch in rebatch(batches, "text", _BATCH_BYTES):
        hashes, n_words = hash_words(batch["text"].to_pylist())
        # Pad around each text by one window so that seeds and windows never span two texts.
        pad_offsets = pad * np.arange(1, len(batch) + 1)
        words = np.full(len(hashes) + pad * (len(batch) + 1), _PADDING_HASH, np.uint64)
        words[np.arange(len(hashes)) + np.repeat(pad_offsets, n_words)] = hashes
        text_starts = sizes_to_offsets(n_words)[:-1] + pad_offsets
        for mask_id, mask in masks.items():
            weights = (
                mix_hashes(np.arange(1, pad + 1, dtype=np.uint64) + mask_id * pad) | 1
            )
            seed_hashes = sum(
                words[pos : pos - pad] * weights[pos] for pos in seeds.places(mask)
            )
            if likely:
                starts = likely.admitted(seed_hashes)
            elif mask_id < len(seeds.masks):
                starts = np.arange(len(seed_hashes))
            else:
                starts = text_starts[n_words == len(mask)]
            ends = starts + len(mask) - 1
            starts = starts[
                (words[starts] != _PADDING_HASH) & (words[ends] != _PADDING_HASH)
            ]
            rows = np.searchsorted(text_starts, starts, "right") - 1
            contexts = words[starts[:, None] + np.arange(-seeds.lead, pad)].view(
                np.int64
            )
            offsets = np.arange(len(starts) + 1) * contexts.shape[1]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "mask": np.full(len(starts), mask_id, np.int32),
                    "seed": seed_hashes[starts].view(np.int64),
                    "place": starts - text_starts[rows],
                    "around": pa.ListArray.from_arrays(offsets, contexts.ravel()),
                }
            )


class _WordHasher:
    """Hashes the words in a batch of texts, classifying and caching characters on first use."""

    _UNSEEN = 0xFFFFFFFF
    _STANDS_ALONE = 1 << 21

    def __init__(self):
        self._letters = np.full(0x110000, self._UNSEEN, np.uint32)
        self._hash_ranges = RangeHasher()

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every word (always odd) and the word count of each text."""
        code_points = np.frombuffer(
            f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32
        )
        letters = self._letters.take(code_points)
        if len(unseen := np.unique(code_points[letters == self._UNSEEN])):
            self._letters[unseen] = [
                self._letter(chr(code_point)) for code_point in unseen
            ]
            letters = self._letters.take(code_points)
        in_word = letters != 0
        is_wide = letters >= self._STANDS_ALONE
        is_boundary = (in_word[:-1] != in_word[1:]) | is_wide[:-1] | is_wide[1:]
        starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        hashes = mix_hashes(self._hash_ranges(letters, starts, ends)) | 1
        return hashes, np.diff(np.searchsorted(starts, text_starts))

    def _letter(self, character: str) -> int:
        if unicodedata.category(character)[0] not in "LNM":
            return 0
        is_wide = unicodedata.east_asian_width(character) == "W"
        return ord(character.casefold()[0]) + self._STANDS_ALONE * is_wide
