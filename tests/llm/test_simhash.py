import random
import re

import numpy as np
import xxhash

from sluice.llm.jobs import simhash_groups
from sluice.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)
from tests.helpers import assert_rows, make_df, collect_rows, table_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def components(nodes, edges):
    """Map each node to its connected component, represented as a frozenset."""
    groups = {node: frozenset([node]) for node in nodes}
    for u, v in edges:
        if v not in groups[u]:
            merged = groups[u] | groups[v]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def find_near_duplicate_pairs(fingerprints):
    return (
        (u, v)
        for u in fingerprints
        for v in fingerprints
        if u < v and (u ^ v).bit_count() <= 3
    )


def brute_force_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = components(fingerprints, find_near_duplicate_pairs(set(fingerprints)))
    for (doc_id, _), doc_hash in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_hash in zip(rows, fingerprints)
            if other_id is not None and other_hash in groups[doc_hash]
        ]
        yield doc_id, doc_hash, min(member_ids, default=None)


def test_hamming_edges_preserve_connected_components_including_dense_clusters(spark):
    rng = random.Random(8)

    def flip_bits(value, n_bits, bit_positions):
        return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(60):
        chain.append(flip_bits(chain[-1], 4 if step % 20 == 0 else 3, range(64)))
    dense_cluster = [
        flip_bits(centre, rng.randint(0, 8), range(40, 64)) for _ in range(500)
    ]
    fingerprints = {
        0,
        7,
        *chain,
        *dense_cluster,
        *(rng.getrandbits(64) for _ in range(100)),
    }
    fingerprints_df = make_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    edges = [
        (u % 2**64, v % 2**64)
        for u, v in collect_rows(build_hamming_edges(fingerprints_df, 3, max_cell=70))
    ]
    assert components(fingerprints, edges) == components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    base_text = generate_prose(3_000, 1)
    rows = [
        (5, base_text),
        (3, base_text.encode().upper().decode()),
        (None, base_text + " end"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    expected = [
        (doc_id, signed(doc_hash), min_id)
        for doc_id, doc_hash, min_id in brute_force_groups(rows)
    ]
    assert [min_id for *_, min_id in expected[:3]] == [3, 3, 3]
    assert_rows(find_near_duplicate_groups(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    canonical_rows = {
        row for row, (doc_id, _, min_id) in zip(rows, expected) if doc_id == min_id
    }
    assert_rows(deduplicated_df.select("doc_id", "text"), canonical_rows)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")]
    expected = [
        (doc_id, f"{doc_hash:016x}", min_id)
        for doc_id, doc_hash, min_id in brute_force_groups(rows)
    ]
    assert_rows(simhash_groups(spark, sample_dir), expected)
