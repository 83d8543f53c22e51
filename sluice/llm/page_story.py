"""Extract the main text from a page outline, given which subtrees repeat across pages.

Repeated templates are removed first, and the main content is located among the remaining blocks.
Markup heuristics then only remove what frequency counts cannot detect, such as user comments or a
menu on a single-page host. Class names never cause the main content or its ancestors to be removed.
"""

from collections import Counter
from collections.abc import Collection, Iterable
from itertools import accumulate
from typing import NamedTuple

from sluice.llm.page_outline import Block, BoilerplateLabel, Subtree

# Penalty factor on a block's length score, applied per enclosing element with a boilerplate name.
_DOUBT = 0.1


class MainText(NamedTuple):
    """Extracted text, with counts of blocks removed as templates and then by markup heuristics."""

    text: str
    n_template_blocks: int
    n_markup_blocks: int


def remove_boilerplate(
    blocks: list[Block],
    subtrees: list[Subtree],
    use_labels: bool = True,
    article_hashes: Collection[int] = (),
    unmarked_hashes: Collection[int] = (),
    outside_hashes: Collection[int] = (),
) -> MainText:
    """Remove boilerplate from a page, given the template hashes for each region.

    ``article_hashes`` applies in the main and article zones, ``unmarked_hashes`` applies everywhere
    else, and ``outside_hashes`` applies to subtrees that do not overlap the main content.
    """
    templates = [
        s for s in subtrees if s.hash in (article_hashes if s.zone else unmarked_hashes)
    ]
    non_template = _blocks_outside_subtrees(templates, range(len(blocks)))
    zone, anchors = _locate_main_content(
        blocks, subtrees if use_labels else [], non_template
    )
    content_ranges = _find_content_ranges(blocks, subtrees, zone, anchors)

    def is_outside_content(subtree: Subtree) -> bool:
        return all(
            subtree.stop <= first or stop <= subtree.first
            for first, stop in content_ranges
        )

    def is_boilerplate(subtree: Subtree) -> bool:
        if not subtree.label or any(subtree.first <= i < subtree.stop for i in anchors):
            return False
        is_likely_content = not is_outside_content(subtree) and (
            zone or (0, len(blocks)) not in content_ranges
        )
        return subtree.label > BoilerplateLabel.HINTED or not is_likely_content

    retained = non_template = _blocks_outside_subtrees(
        (s for s in subtrees if s.hash in outside_hashes and is_outside_content(s)),
        non_template,
    )
    if use_labels:
        retained = _blocks_outside_subtrees(
            filter(is_boilerplate, subtrees), non_template
        )
        retained = [
            i
            for i in retained
            if (blocks[i].zone >= zone if zone else not blocks[i].is_links)
        ]
    text = "\n".join(blocks[i].text for i in retained)
    return MainText(
        text, len(blocks) - len(non_template), len(non_template) - len(retained)
    )


def _locate_main_content(
    blocks: list[Block], subtrees: list[Subtree], candidates: list[int]
) -> tuple[int, list[int]]:
    """Return the main content's zone and the indices of its title and highest-scoring block."""
    candidates = _blocks_outside_subtrees(
        (s for s in subtrees if s.label == BoilerplateLabel.LANDMARK), candidates
    )
    named_boilerplate = [s for s in subtrees if s.label == BoilerplateLabel.NAMED]
    non_comments = _blocks_outside_subtrees(
        (s for s in subtrees if s.label == BoilerplateLabel.COMMENTS), candidates
    )
    prose = _blocks_outside_subtrees(
        (s for s in named_boilerplate if s.stop - s.first == 1), non_comments
    )
    prose = [i for i in prose if not blocks[i].is_links] or non_comments or candidates
    if not prose:
        return 0, []
    penalty_counts = [
        0 if b.zone else depth
        for b, depth in zip(blocks, _depths(named_boilerplate, len(blocks)))
    ]
    scores = {i: len(blocks[i].text) * _DOUBT ** penalty_counts[i] for i in prose}

    best_index = max(prose, key=scores.get)
    titles = [i for i in candidates if blocks[i].is_title]
    title = [i for i in titles if i <= best_index][-1:] or titles[:1]
    zone_scores = Counter()
    for i in prose:
        zone_scores[blocks[i].zone] += scores[i]
    zone = blocks[title[0]].zone if title else max(zone_scores, key=zone_scores.get)
    body = sorted(
        (i for i in prose if blocks[i].zone >= zone), key=scores.get, reverse=True
    )
    return zone, title + body[:1]


def _find_content_ranges(
    blocks: list[Block], subtrees: list[Subtree], zone: int, anchors: list[int]
) -> list[tuple[int, int]]:
    """Return the main content's block ranges: its zone if marked, else each anchor's container."""
    if zone:
        zone_indices = [i for i, block in enumerate(blocks) if block.zone >= zone]
        return [(zone_indices[0], zone_indices[-1] + 1)]
    container_ranges = [(s.first, s.stop) for s in subtrees if s.stop - s.first > 1]
    return [
        next((r for r in container_ranges if r[0] <= i < r[1]), (0, len(blocks)))
        for i in anchors
    ]


def _blocks_outside_subtrees(
    subtrees: Iterable[Subtree], block_indices: Collection[int]
) -> list[int]:
    depths = _depths(subtrees, max(block_indices, default=0) + 1)
    return [i for i in block_indices if not depths[i]]


def _depths(subtrees: Iterable[Subtree], n_blocks: int) -> list[int]:
    """Count the subtrees that contain each of the first ``n_blocks`` blocks."""
    deltas = [0] * (n_blocks + 1)
    for subtree in subtrees:
        deltas[min(subtree.first, n_blocks)] += 1
        deltas[min(subtree.stop, n_blocks)] -= 1
    return list(accumulate(deltas))
