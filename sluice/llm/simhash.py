"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

A pivot table holds the Hamming distance from every fingerprint to a fixed set of pivots. By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
bound on their distance. Pairs whose bound exceeds the threshold are pruned; the rest are verified.

Pruning removes only a fraction of the pairs, so the search is still quadratic. Fingerprints are
therefore partitioned into cells first: two within d bits must match on at least one of any d + 1
disjoint bit masks. Cells are split by that rule until they are small, without losing any matches.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import ColumnOrName, alias_columns, struct_of
from sluice.llm.arrays import Batches, mix_hashes, run_start_mask, rebatch_by_group
from sluice.llm.corpus import document_key, select_keyed_texts, null_to_empty, store
from sluice.operators.graph import connected_components
from sluice.operators.joins import lookup, sparse_lookup, union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_HASH_SEED = 42
_TABLE_ROWS = 8192
_SHINGLES_PER_BATCH = 1 << 14


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    including duplicates. ASCII letters are lowercased first. A text with fewer than
    ``shingle_words`` words is a single shingle; a null or blank text has fingerprint zero.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(data.as_py(), shingle_words) for data in texts
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return fingerprints(null_to_empty(text).cast("binary"))


def _compute_fingerprint(data: bytes, shingle_words: int) -> bytes:
    words = data.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    # Each hash unpacks to 64 bytes, so count bits in batches to limit memory use on long texts.
    while packed := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return np.packbits(bit_counts > n_shingles // 2).tobytes()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components, where two rows are linked if their fingerprints differ in at
    most ``max_distance`` bits. Null and empty texts have fingerprint zero and are linked as usual.
    Duplicate rows are preserved. Rows with a null id are also linked, and a group with only null
    ids has a null ``component_id``. Other columns are ignored, texts are never truncated, and
    empty input gives an empty result.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    return lookup(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
        "inner",
    ).select("key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Null and blank texts all fall in one group. Null ids sort last, and
    ties are broken by a hash of the text. If both id and hash are equal, an arbitrary row is kept.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    key_counts = fingerprints.groupBy("key", "fingerprint").count()
    with_representatives = lookup(
        key_counts,
        _find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
        "inner",
    )
    duplicate_keys = with_representatives.filter(
        "key != leader OR count > 1"
    ).selectExpr("key", "key = leader AS leads")
    duplicate_keys = store(duplicate_keys, "surplus-documents")

    # Most documents need no deduplication, so avoid shuffling them.
    keyed_docs = docs.select(
        document_key(docs).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = sparse_lookup(keyed_docs, duplicate_keys, ["key"], "left_anti")
    if not (repeated_representatives := duplicate_keys.filter("leads")).isEmpty():
        deduplicated = deduplicated.union(
            sparse_lookup(
                keyed_docs, repeated_representatives, ["key"], "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return store(select_keyed_texts(docs).select("key", fingerprint), "fingerprints")


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the smallest document key in its group, null ids last."""
    sort_key = struct_of(lacks_id=F.col("key.doc_id").isNull(), key=F.col("key"))
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "classes",
    )
    components = connected_components(
        build_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = distinct_fingerprints.join(
        components, F.col("node") == F.col("fingerprint"), "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = members.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    return lookup(members, representatives, ["component"], "inner").select(
        "fingerprint", "leader"
    )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, n_pivots: int = 16, max_cell: int = 1024
) -> DataFrame:
    """Build edges ``u, v`` that connect distinct fingerprints within ``max_distance`` bits.

    Each cell emits a spanning forest, which gives the same connected components as emitting every
    matching pair. ``n_pivots`` and ``max_cell`` affect only performance: a cell with more than
    ``max_cell`` fingerprints is split again on the bits that vary within it.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must lie between 0 and 63 bits")
    pivots = mix_hashes(np.arange(1, n_pivots + 1, dtype=np.uint64))
    search = partial(_search_cells, pivots=pivots, max_distance=max_distance)
    cells = _assign_cells(fingerprints, max_distance, max_cell).repartition("cell")
    return cells.sortWithinPartitions("cell").mapInArrow(search, "u long, v long")


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Return ``cell, fingerprint`` rows where any pair within ``max_distance`` shares a small cell."""
    n_masks = max_distance + 1
    initial_masks = [
        sum(1 << bit for bit in range(mask_index, 64, n_masks))
        for mask_index in range(n_masks)
    ]
    masks = F.lit(np.array(initial_masks, np.uint64).view(np.int64))
    to_split = fingerprints.select(
        "fingerprint", *alias_columns(cell=F.lit(0), masks=masks)
    )
    assigned_dfs = []
    while True:
        members = to_split.selectExpr(
            "fingerprint", "cell", "explode(masks) AS mask"
        ).selectExpr("xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint")
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        oversized = (
            members.groupBy("cell")
            .agg(*alias_columns(n=F.count("*"), varied=varying_bits))
            .filter(f"n > {max_cell} AND bit_count(varied) >= {n_masks}")
            .select("cell", _split_into_masks("varied", n_masks).alias("masks"))
        )
        oversized = store(oversized, "oversized-cells")
        if oversized.isEmpty():
            return union_all([*assigned_dfs, members])
        members = store(lookup(members, oversized, ["cell"]), "cell-members")
        assigned_dfs.append(members.filter("masks IS NULL").drop("masks"))
        to_split = members.filter("masks IS NOT NULL")


def _split_into_masks(bits_col: str, n_masks: int) -> Column:
    """Distribute the set bits of a long column round-robin across ``n_masks`` disjoint masks."""
    bit_positions = f"filter(sequence(0, 63), place -> getbit({bits_col}, place) = 1)"
    return F.expr(f"""
        transform(sequence(0, {n_masks - 1}), hand -> aggregate(
            filter({bit_positions}, (place, turn) -> turn % {n_masks} = hand),
            0L,
            (mask, place) -> mask | shiftleft(1L, place)))
    """)


def _search_cells(batches: Batches, pivots: np.ndarray, max_distance: int) -> Batches:
    for batch in rebatch_by_group(batches, "cell", _TABLE_ROWS):
        fingerprints = batch["fingerprint"].to_numpy()
        cell_ids = np.cumsum(run_start_mask(batch["cell"].to_numpy()))
        pairs = _find_close_pairs(
            cell_ids, fingerprints.view(np.uint64), pivots, max_distance
        )
        roots = _find_component_roots(len(batch), *pairs)
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {"u": fingerprints[non_roots], "v": fingerprints[roots[non_roots]]}
        )


def _find_close_pairs(
    cell_ids: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the indices of same-cell pairs within ``max_distance`` bits, with shape ``(2, n)``."""
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    # Sort by cell and distance to the first pivot so each row's candidates directly follow it.
    sort_keys = cell_ids * 256 + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    pivot_distances = pivot_distances[order]
    fingerprints = fingerprints[order]
    window_sizes = np.searchsorted(
        sort_keys, sort_keys + max_distance, "right"
    ) - np.arange(len(sort_keys))

    pairs = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(sort_keys))
    for offset in range(1, window_sizes.max()):
        rows = rows[window_sizes[rows] > offset]
        candidates = rows[
            np.abs(pivot_distances[rows] - pivot_distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distances <= max_distance]
        pairs.append(np.stack((matches, matches + offset)))
    return order[np.concatenate(pairs, axis=1)]


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges ``left, right``."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
