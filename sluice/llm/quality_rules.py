"""Quality filtering with two fixed rules and a decision list learned from labelled documents.

The corpus is filtered in a single scan, using only built-in expressions and no shuffle.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import evaluate_once, let, alias_columns, struct_of
from sluice.llm.corpus import bounded_sample
from sluice.llm.decision_list import DecisionList, learn_decision_list
from sluice.llm.text_statistics import text_counts, text_features

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_HOLDOUT_MODULUS = 3


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rejection rules from ``labels`` with ``doc_id`` and ``quality`` columns (0 is bad).

    The rules are fitted on at most ``max_examples`` labelled documents, sampled by id hash so the
    result does not depend on partitioning. Labels with a null id or quality, or with no matching
    document, are ignored. Conflicting labels resolve to the lowest quality, and rows are
    deduplicated. Without bad examples, the decision list is empty and rejects nothing.
    """
    id_hash = F.xxhash64("doc_id")
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
    )
    sample = bounded_sample(doc_labels, max_examples, "doc_id")
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features = text_features(F.col("counts"))
    examples = (
        evaluate_once(labelled, counts=text_counts("text"))
        .select("doc_id", "is_bad", *alias_columns(**features))
        .distinct()
        .orderBy(id_hash, *features)
        .limit(max_examples)
        .select("is_bad", F.pmod(id_hash, F.lit(_HOLDOUT_MODULUS)) == 0, *features)
    )
    example_matrix = np.array(examples.collect(), float).reshape(
        -1, len(examples.columns)
    )
    is_bad, is_held_out, *feature_values = example_matrix.T
    rules = learn_decision_list(
        dict(zip(features, feature_values)), is_bad > 0, is_held_out > 0
    )
    log.info(
        "Rules learned from %d labelled documents:\n%s", len(example_matrix), rules
    )
    return rules


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, main counts, ``base_failed``, ``kept`` and learned ``rule``.

    The base rules reject texts with fewer than 50 words (including null or empty texts) or with
    over half their words in repeated windows. A text is kept if it passes the base rules and
    matches no learned rule. Each row is evaluated independently on its full text, regardless of
    id; other columns are ignored. Duplicates are preserved, and empty input produces empty output.
    """
    return docs.select("doc_id", F.inline(F.array(_build_quality_result(rules))))


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter to the rows that ``evaluate_quality`` marks as ``kept``, preserving all columns."""
    return docs.filter(_build_quality_result(rules)["kept"])


def _build_quality_result(rules: DecisionList) -> Column:
    def apply_rules(counts: Column) -> Column:
        n_words = counts["n_words"]
        is_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        base_failed = (n_words < MIN_WORDS) | is_repetitive
        matched_rule = rules.first_match(text_features(counts))
        return struct_of(
            **{name: counts[name] for name in _REPORTED_COUNTS},
            base_failed=base_failed,
            kept=~base_failed & matched_rule.isNull(),
            rule=matched_rule,
        )

    return let(text_counts("text"), apply_rules)
