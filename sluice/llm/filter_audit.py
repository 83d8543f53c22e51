"""Audit how document filters overlap and how their order affects per-filter removal counts.

Each filter is evaluated once per document. The audit then only needs the number of documents per
group that fail each combination of filters, so filter orders are simulated on that small aggregate.
"""

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import alias_columns
from sluice.llm.corpus import null_to_empty, store
from sluice.llm.term_matrix import build_term_matrix
from sluice.operators.joins import lookup

# Failure condition for each filter, as a SQL predicate over the ``document_facts`` columns.
STANDARD_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbol",
    "E": "is_copy",
}
# Seven filters have 5,040 permutations, which produce 35,280 rows per group.
_MAX_FILTERS = 7


def document_facts(docs: DataFrame, group_col: str = "lang") -> DataFrame:
    """Compute filter features for each row of ``docs``, with its ``doc_id`` and group (``part``).

    ``n_words`` and ``n_distinct_words`` are the row sums and nonzero counts of the document-term
    matrix. ``n_chars`` counts code points and ``n_capitals`` counts the letters A to Z.
    ``has_symbol`` is true if the text contains any of ``#$%&*|``. ``is_copy`` is true if a document
    with a smaller id, in any group, has the same text.
    """
    text = null_to_empty("text")
    matrix = build_term_matrix(
        docs,
        part=null_to_empty(F.col(group_col).cast("string")),
        n_chars=F.length(text).cast("long"),
        n_capitals=F.octet_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long"),
        has_symbol=text.rlike("[#$%&*|]"),
        digest=F.unhex(F.sha2(text, 256)),
    )
    features = store(matrix.row_totals(), "document-facts")
    id_bounds = features.groupBy("digest").agg(
        *alias_columns(first_id=F.min("doc_id"), last_id=F.max("doc_id"))
    )
    with_first_id = lookup(
        features, id_bounds.filter("first_id < last_id").drop("last_id"), ["digest"]
    )
    is_duplicate = F.expr("(first_id < doc_id) IS TRUE")
    return with_first_id.withColumn("is_copy", is_duplicate).drop("digest", "first_id")


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    group_col: str = "lang",
) -> DataFrame:
    """Return document counts for each group (``part``), ``filter_order`` and ``step``.

    ``filters`` maps a letter to a SQL predicate over ``document_facts`` that is true when a
    document fails. The output counts documents that remain after the step (``kept``), are removed
    by it (``removed``), fail it but were removed earlier (``redundant``), fail only its filter
    (``unique_fails``), and are removed by it while labeled high quality (``good_lost``) or toxic
    (``toxic_lost``). ``shapley`` sums the filter's removals over all orders, which equals its
    Shapley value times the number of orders.

    A null text or group is treated as empty, and a predicate that evaluates to null passes. Texts
    are never truncated. Duplicate rows are all counted, and rows with equal or null ids are not
    flagged as copies of each other. A document has a label if any of its rows in ``labels`` sets
    it. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < len(filters) <= _MAX_FILTERS or not all(map(_is_letter, filters)):
        raise ValueError(f"Give 1 to {_MAX_FILTERS} filters, each named by one letter")
    doc_labels = labels.groupBy("doc_id").agg(
        *alias_columns(
            is_good=F.expr("bool_or(quality = 1)"),
            is_toxic=F.expr("bool_or(toxic = 1)"),
        )
    )
    failure_bits = (
        F.when(F.expr(predicate), 1 << i).otherwise(0)
        for i, predicate in enumerate(filters.values())
    )
    failure_masks = document_facts(docs, group_col).select(
        "doc_id", "part", sum(failure_bits).alias("failed")
    )
    failure_counts = (
        lookup(failure_masks, doc_labels, ["doc_id"])
        .groupBy("part", "failed")
        .agg(
            *alias_columns(
                n=F.count("*"),
                n_good=F.count_if("is_good"),
                n_toxic=F.count_if("is_toxic"),
            )
        )
    )
    return _simulate_filter_orders(failure_counts, "".join(filters))


def _is_letter(name: str) -> bool:
    return len(name) == 1 and name.isalpha()


def _simulate_filter_orders(failure_counts: DataFrame, filter_names: str) -> DataFrame:
    def filter_bit_sql(step: str) -> str:
        return f"shiftleft(1, instr('{filter_names}', substr(filter_order, {step}, 1)) - 1)"

    def sum_if(condition: str, count_col: str = "n") -> Column:
        return F.expr(f"sum(if({condition}, {count_col}, 0))")

    orders = " ".join(map("".join, permutations(filter_names)))
    steps = (
        failure_counts.withColumn(
            "filter_order", F.explode(F.split(F.lit(orders), " "))
        )
        .selectExpr("*", f"explode(sequence(1, {len(filter_names)})) AS step")
        .selectExpr(
            "*",
            f"{filter_bit_sql('step')} AS own",
            f"reduce(sequence(1, step), 0, (bits, at) -> bits | {filter_bit_sql('at')}) AS applied",
        )
    )
    is_removed = "(failed & applied) = own"
    counts = steps.groupBy("part", "filter_order", "step", "own").agg(
        *alias_columns(
            kept=sum_if("(failed & applied) = 0"),
            removed=sum_if(is_removed),
            redundant=sum_if(f"(failed & own) = own AND NOT {is_removed}"),
            unique_fails=sum_if("failed = own"),
            good_lost=sum_if(is_removed, "n_good"),
            toxic_lost=sum_if(is_removed, "n_toxic"),
        )
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
    return counts.withColumn("shapley", shapley).drop("own")
