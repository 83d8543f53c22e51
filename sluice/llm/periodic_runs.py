"""Find and collapse periodic runs: spans in which the same word sequence repeats consecutively.

When two occurrences of a passage overlap, their distance is a period of the span they cover. If
they form a maximal pair, that span cannot be extended in either direction. A text's runs are
therefore exactly its sufficiently close maximal pairs, and no pair needs to be verified against
the text.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sluice.functions.columns import ColumnOrName
from sluice.llm.arrays import (
    Batches,
    RangeHasher,
    mix_hashes,
    sizes_to_offsets,
    owners,
    rebatch,
    split_words,
)
from sluice.llm.corpus import null_to_empty
from sluice.llm.maximal_pairs import find_maximal_pairs
from sluice.schemas import LONG, STRING, record

_BATCH_BYTES = 1 << 19
_RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_length`` words and ``min_repeats`` full periods."""

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_length < 2 or self.min_repeats < 2:
            raise ValueError("A run has at least two words and two periods")

    @property
    def min_overlap(self) -> int:
        """The minimum number of words after the first period of a run."""
        return math.ceil(self.min_length * (self.min_repeats - 1) / self.min_repeats)

    def periods(self, overlap: int) -> range:
        """Return the distances at which two occurrences of ``overlap`` words form a run."""
        return range(
            max(self.min_length - overlap, 1), overlap // (self.min_repeats - 1) + 1
        )


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return each row's ``doc_id``, ``runs``, ``collapsed`` text and ``n_dropped`` word count.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Each run has a
    ``start``, a ``length`` and its smallest ``period``. Runs may overlap or nest, and are sorted by
    start, then period. The collapsed text drops every word after the first period of any run and
    joins the remaining words with single spaces.

    Rows are processed independently, without a shuffle. Duplicate rows are preserved, ids may be
    null or non-unique, and other columns are ignored. A null or blank text has no runs and
    collapses to an empty string. Texts are never truncated, and memory use is linear in their word
    count. Empty input produces empty output.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    output_fields = {
        "runs": from_arrow_type(pa.list_(_RUN_TYPE)),
        "collapsed": STRING,
        "n_dropped": LONG,
    }
    return texts.mapInArrow(
        partial(_collapse_runs, rule=rule), record(texts.schema[:1], **output_fields)
    )


def most_repeated_run(runs: ColumnOrName) -> Column:
    """Return the run with the highest length-to-period ratio (first on ties), or null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.reduce(runs, F.get(runs, 0), pick_more_repeated)


def _collapse_runs(batches: Batches, rule: RunRule) -> Batches:
    hash_ranges = RangeHasher()
    for batch in rebatch(batches, "text", _BATCH_BYTES):
        words, offsets = split_words(batch["text"])
        # Give each document its own range of word ids to prevent matches across documents.
        word_ids = (
            owners(offsets) * len(words) + words.dictionary_encode().indices.to_numpy()
        )
        starts, lengths, periods = _runs(word_ids, rule, hash_ranges).T
        keep_mask = ~_is_covered(starts + periods, starts + lengths, len(words))
        retained_offsets = sizes_to_offsets(keep_mask)[offsets]
        retained_words = pa.ListArray.from_arrays(
            retained_offsets, words.filter(keep_mask)
        )
        run_offsets = np.searchsorted(starts, offsets)
        fields = starts - offsets[owners(run_offsets)], lengths, periods
        runs = pa.StructArray.from_arrays(fields, type=_RUN_TYPE)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "runs": pa.ListArray.from_arrays(run_offsets, runs),
                "collapsed": pc.binary_join(retained_words, pa.scalar(" ", words.type)),
                "n_dropped": np.diff(offsets - retained_offsets),
            }
        )


def _runs(word_ids: np.ndarray, rule: RunRule, hash_ranges: RangeHasher) -> np.ndarray:
    """Return the start, length and period of each run, sorted by start and period."""
    # LCP intervals shallower than the minimum overlap contain no runs, so build the tree only from
    # words that may lie in a deep enough interval. Each gap is replaced by one unique sentinel.
    is_candidate = np.append(
        _repeat_candidate_mask(word_ids, rule.min_overlap, hash_ranges), False
    )
    positions = np.flatnonzero(is_candidate | np.roll(is_candidate, 1))
    sequence = np.where(
        is_candidate[positions], np.append(word_ids, 0)[positions], -1 - positions
    )
    min_periods: dict[tuple[int, int], int] = {}
    for start, distance, overlap in find_maximal_pairs(
        sequence, rule.min_overlap, rule.periods
    ):
        span = start, distance + overlap
        min_periods[span] = min(distance, min_periods.get(span, distance))
    runs = [
        (positions[start], length, period)
        for (start, length), period in min_periods.items()
    ]
    return np.array(sorted(runs, key=lambda run: run[::2]), np.int64).reshape(-1, 3)


def _repeat_candidate_mask(
    word_ids: np.ndarray, width: int, hash_ranges: RangeHasher
) -> np.ndarray:
    """Flag words in a repeated ``width``-word n-gram. Hash collisions only add false positives."""
    hashes = hash_ranges(
        mix_hashes(word_ids.view(np.uint64)), slice(None, -width), slice(width, None)
    )
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    starts = order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    return _is_covered(starts, starts + width, len(word_ids))


def _is_covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    start_counts, end_counts = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0
