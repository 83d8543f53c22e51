"""PII detection and masking with a weakly supervised span classifier that needs no labelled spans.

Validated base patterns match plain emails, IP addresses, card numbers and international phone
numbers, which are always reported. Broader patterns generate more candidates: obfuscated emails,
IPv6 addresses, card numbers among other digits, national phone numbers and names. Labelers vote on
all candidates, expectation-maximisation estimates each labeler's accuracy from their agreement, and
the resulting soft labels train the final classifier.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from sluice.functions.columns import ColumnOrName, as_column, alias_columns
from sluice.llm.arrays import Batches, rebatch
from sluice.llm.corpus import bounded_sample, store
from sluice.llm.pii_labelers import (
    ANY_CANDIDATE,
    PII_TYPES,
    LABELER_FAMILIES,
    LABELERS,
    Candidate,
    candidates,
    traits,
    votes,
)
from sluice.llm.weak_supervision import (
    LabelModel,
    fit_label_model,
    fit_trait_weights,
    sigmoid,
)
from sluice.operators.joins import union_all
from sluice.storage.scratch import temporary_scratch

log = logging.getLogger(__name__)

_BATCH_BYTES = 1 << 20
_PII_TYPE_IDS = {name: type_id for type_id, name in enumerate(PII_TYPES)}
_OFFSET_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_SPAN_TYPE = pa.struct({"kind": pa.string(), **_OFFSET_FIELDS, "is_base": pa.bool_()})
_EDIT_TYPE = pa.struct({**_OFFSET_FIELDS, "replacement": pa.string()})
_VOTES_SCHEMA = pa.schema(
    {"kind": pa.int32(), "votes": pa.list_(pa.int8()), "traits": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class SpanClassifier:
    """Scores spans by combining accuracy-weighted labeler votes with feature weights."""

    labels: LabelModel
    weights: Mapping[str, float]

    @property
    def reliabilities(self) -> dict[str, float]:
        """The estimated accuracy of each labeler."""
        return dict(zip(LABELERS, self.labels.accuracies.tolist()))

    def probability(self, span: Candidate) -> float:
        """Return the probability that the span is PII."""
        log_odds = self.labels.log_odds(_PII_TYPE_IDS[span.kind], np.array(votes(span)))
        return sigmoid(
            log_odds + sum(self.weights.get(feature, 0.0) for feature in traits(span))
        )


def fit_span_classifier(docs: DataFrame, max_examples: int = 4_000) -> SpanClassifier:
    """Fit a span classifier using only the documents' unlabelled ``text``.

    Labeler accuracies are estimated from the votes on every candidate in the corpus, aggregated by
    vote pattern (at most 512 per PII type). The classifier is fitted on a hash-based sample of at
    most ``max_examples`` distinct candidates per type, each with at least one vote. If there are
    none, the result is an equally weighted vote of the labelers.
    """
    with temporary_scratch():
        votes_df = docs.select("text").mapInArrow(
            _apply_labelers, from_arrow_schema(_VOTES_SCHEMA)
        )
        votes_df = store(votes_df.groupBy(*votes_df.columns).count(), "voted-spans")
        aggregates = alias_columns(count=F.sum("count"), n_distinct=F.count("*"))
        patterns = votes_df.groupBy("kind", "votes").agg(*aggregates).collect()

        def sample_examples(type_id: int) -> DataFrame:
            labelled = votes_df.where(
                f"kind = {type_id} AND exists(votes, vote -> vote != 0)"
            )
            n_rows = sum(
                row.n_distinct
                for row in patterns
                if row.kind == type_id and any(row.votes)
            )
            return bounded_sample(
                labelled, max_examples, "votes", "traits", n_rows=n_rows
            )

        examples = union_all(map(sample_examples, _PII_TYPE_IDS.values())).collect()

    patterns, examples = sorted(patterns), sorted(examples)
    counts = np.array([pattern["count"] for pattern in patterns], float)
    label_model = fit_label_model(*_to_vote_arrays(patterns), counts, len(PII_TYPES))
    type_ids, vote_matrix = _to_vote_arrays(examples)
    ablation_masks = [
        [name not in family for name in LABELERS]
        for family in LABELER_FAMILIES.values()
    ]
    ablated_log_odds = np.array(
        [label_model.log_odds(type_ids, vote_matrix * mask) for mask in ablation_masks]
    )
    targets = sigmoid(label_model.log_odds(type_ids, vote_matrix))
    weights = fit_trait_weights(
        [example.traits for example in examples], targets, ablated_log_odds
    )
    classifier = SpanClassifier(label_model, weights)
    log.info(
        "Reliabilities from %d candidates: %s", counts.sum(), classifier.reliabilities
    )
    return classifier


def detect_pii_spans(text: ColumnOrName, classifier: SpanClassifier | None) -> Column:
    """Return all PII spans in a text as an array of ``kind``, ``start``, ``end`` and ``is_base``.

    Offsets are in code points with an exclusive end, and spans are ordered by type and start. Base
    spans of different types may overlap; spans added by the classifier never overlap another span.
    Among overlapping candidates, the most probable is added, with ties broken by type and position.
    Without a classifier, only base spans are returned. Null or empty text has no spans. Rows are
    processed independently, so ids, duplicates and other columns have no effect. Texts may be of
    any length, and the input may be empty.
    """
    return _apply_list_udf(
        text, partial(_find_spans, classifier=classifier), _SPAN_TYPE
    )


def build_masking_edits(
    text: ColumnOrName, classifier: SpanClassifier | None
) -> Column:
    """Build ``start, end, replacement`` edits that replace each span with a tag like ``<EMAIL>``.

    Overlapping spans are merged into one edit, which uses the first span's tag.
    """
    return _apply_list_udf(
        text, partial(_build_edits, classifier=classifier), _EDIT_TYPE
    )


def mask_pii(text: ColumnOrName, classifier: SpanClassifier | None) -> Column:
    """Return the text with the edits from ``build_masking_edits`` applied, preserving nulls."""

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        masked_texts = [None] * len(texts)
        for row_index, content in _iter_candidate_texts(texts):
            if edits := _build_edits(content, classifier):
                offsets = [0, *(end for _, end, _ in edits)]
                parts = (
                    content[pos:start] + tag
                    for pos, (start, _, tag) in zip(offsets, edits)
                )
                masked_texts[row_index] = "".join(parts) + content[offsets[-1] :]
        return pa.array(masked_texts, pa.string())

    return F.coalesce(mask_batch(as_column(text)), as_column(text))


def _apply_list_udf(
    text: ColumnOrName, func: Callable[[str], list], item_type: pa.DataType
) -> Column:
    @F.arrow_udf(from_arrow_type(pa.list_(item_type)))
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [[]] * len(texts)
        for row_index, content in _iter_candidate_texts(texts):
            results[row_index] = func(content)
        return pa.array(results, pa.list_(item_type))

    return process_batch(as_column(text))


def _to_vote_arrays(rows: list) -> tuple[np.ndarray, np.ndarray]:
    vote_matrix = np.array([row.votes for row in rows], int).reshape(-1, len(LABELERS))
    return np.array([row.kind for row in rows], int), vote_matrix


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, ANY_CANDIDATE)
    ).to_pylist():
        yield row_index, texts[row_index].as_py()


def _apply_labelers(batches: Batches) -> Batches:
    for batch in rebatch(batches, "text", _BATCH_BYTES):
        rows = [
            {
                "kind": _PII_TYPE_IDS[span.kind],
                "votes": votes(span),
                "traits": traits(span),
            }
            for _, text in _iter_candidate_texts(batch["text"])
            for span in candidates(text)
        ]
        yield pa.RecordBatch.from_pylist(rows, _VOTES_SCHEMA)


def _find_spans(
    text: str, classifier: SpanClassifier | None
) -> list[tuple[str, int, int, bool]]:
    candidate_spans = list(candidates(text, base_only=classifier is None))
    selected = []
    is_covered = np.zeros(len(text), bool)
    for span in candidate_spans:
        if span.is_base:
            selected.append(span)
            is_covered[span.start : span.end] = True
    spans_to_score = [
        span for span in candidate_spans if classifier and not span.is_base
    ]
    scored = [(classifier.probability(span), span) for span in spans_to_score]
    for probability, span in sorted(scored, reverse=True):
        if probability > 0.5 and not is_covered[span.start : span.end].any():
            selected.append(span)
            is_covered[span.start : span.end] = True
    selected.sort(key=lambda span: (_PII_TYPE_IDS[span.kind], span.start))
    return [(span.kind, span.start, span.end, span.is_base) for span in selected]


def _build_edits(
    text: str, classifier: SpanClassifier | None
) -> list[tuple[int, int, str]]:
    edits = []
    for kind, start, end, _ in sorted(
        _find_spans(text, classifier), key=lambda span: span[1]
    ):
        if edits and start < edits[-1][1]:
            prev_start, prev_end, tag = edits[-1]
            edits[-1] = prev_start, max(prev_end, end), tag
        else:
            edits.append((start, end, f"<{kind.upper()}>"))
    return edits
