"""Find the distance-bounded maximal pairs of a sequence using its LCP interval tree.

Two suffixes share a prefix of exactly ``depth`` items if they are under different children of an
interval of that depth. If their preceding items also differ, the match cannot be extended in either
direction, so they form a maximal pair. The tree is traversed bottom-up, storing each interval's
positions in one sorted list per preceding (left) item, and pairs are emitted as children are merged
(Abouelhoda, Kurtz and Ohlebusch, 2004).
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from sluice.llm.arrays import run_start_mask

Pair = tuple[int, int, int]


@dataclass(slots=True)
class _LcpInterval:
    depth: int
    size: int
    by_left_item: dict[int, list[int]]


def find_maximal_pairs(
    sequence: np.ndarray, min_depth: int, allowed_distances: Callable[[int], range]
) -> Iterator[Pair]:
    """Yield each maximal pair whose distance is in ``allowed_distances(depth)``.

    Pairs have the form ``(first position, distance, depth)``. The sequence must end with a unique
    sentinel. Smaller lists are merged into larger ones, and pairs that are too far apart are never
    enumerated.
    """
    suffix_array = build_suffix_array(sequence).tolist()
    items = sequence.tolist()
    stack: list[_LcpInterval] = []
    for position, depth in zip(suffix_array, _build_lcp_array(items, suffix_array)):
        child = _LcpInterval(depth, 1, {items[position - 1]: [position]})
        while stack and stack[-1].depth >= depth:
            parent = stack.pop()
            smaller, larger = (
                (child, parent) if child.size <= parent.size else (parent, child)
            )
            yield from _pairs_between(
                smaller, larger, items, parent.depth, allowed_distances(parent.depth)
            )
            child = _merge_intervals(smaller, larger)
        if depth >= min_depth:
            child.depth = depth
            stack.append(child)


def build_suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling."""
    keys = sequence
    prefix_length = 1
    size = len(sequence)
    while True:
        order = np.argsort(keys)
        is_new_key = run_start_mask(keys[order])
        if is_new_key.all():
            return order
        ranks = np.zeros(size + prefix_length, np.int64)
        ranks[order] = np.cumsum(is_new_key)
        keys = ranks[:size] * (size + 1) + ranks[prefix_length:]
        prefix_length = 2 * prefix_length


def _build_lcp_array(items: list[int], suffix_array: list[int]) -> list[int]:
    """Return each sorted suffix's common prefix length with the next (Kasai et al., 2001)."""
    lcp, depth = [0] * len(items), 0
    for position, rank in enumerate(np.argsort(suffix_array).tolist()):
        if rank + 1 == len(items):
            depth = 0
            continue
        next_suffix = suffix_array[rank + 1]
        while items[position + depth] == items[next_suffix + depth]:
            depth += 1
        lcp[rank], depth = depth, max(depth - 1, 0)
    return lcp


def _pairs_between(
    smaller: _LcpInterval,
    larger: _LcpInterval,
    items: list[int],
    depth: int,
    distances: range,
) -> Iterator[Pair]:
    buckets = larger.by_left_item
    min_dist = distances.start
    max_dist = distances.stop - 1
    for left_item, positions in smaller.by_left_item.items():
        if len(buckets) == 1 and left_item in buckets:
            continue
        for pos in positions:
            bucket_keys = buckets.keys()
            if len(bucket_keys) > 2 * max_dist:
                # Only buckets whose left item occurs within the maximum distance can match.
                bucket_keys &= {
                    items[-1],
                    *items[max(pos - max_dist - 1, 0) : pos + max_dist],
                }
            for candidates in (buckets[key] for key in bucket_keys if key != left_item):
                for low, high in (pos - max_dist, pos - min_dist), (
                    pos + min_dist,
                    pos + max_dist,
                ):
                    matches = candidates[
                        bisect_left(candidates, low) : bisect_left(candidates, high + 1)
                    ]
                    yield from (
                        (min(pos, other), abs(pos - other), depth) for other in matches
                    )


def _merge_intervals(smaller: _LcpInterval, larger: _LcpInterval) -> _LcpInterval:
    for left_item, positions in smaller.by_left_item.items():
        bucket = larger.by_left_item.setdefault(left_item, [])
        for position in positions:
            insort(bucket, position)
    larger.size += smaller.size
    return larger
