import re
from collections import Counter
from itertools import permutations

import pytest

from sluice.llm.corpus import CORPUS_TABLES
from sluice.llm.duckdb_sql import FILTER_ORDER_AUDIT
from sluice.llm.filter_audit import audit_filters
from sluice.llm.jobs import filter_order_audit
from sluice.llm.term_matrix import Csr, build_term_matrix
from tests.helpers import assert_rows, make_df, collect_rows
from tests.llm.corpora import (
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_audit(rows, labels):
    """Compute the expected audit by applying the filters to the documents in every order."""

    def get_failed_filters(doc_id, text):
        words, text = split_words(text), text or ""
        duplicate_ids = [
            other_id
            for other_id, other_text, _ in rows
            if (other_text or "") == text and other_id is not None
        ]
        fails_filter = {
            "A": len(words) < 200,
            "B": 2 * len(set(words)) < len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": not set(text).isdisjoint("#$%&*|"),
            "E": doc_id is not None and min(duplicate_ids) < doc_id,
        }
        return {filter_id for filter_id in fails_filter if fails_filter[filter_id]}

    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    result = []
    for language in {lang or "" for *_, lang in rows}:
        docs = [
            (doc_id, get_failed_filters(doc_id, text))
            for doc_id, text, lang in rows
            if (lang or "") == language
        ]
        audit_rows, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining_docs = docs
            for step, filter_id in enumerate(order, start=1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining_docs if filter_id in failed
                ]
                remaining_docs = [
                    doc for doc in remaining_docs if filter_id not in doc[1]
                ]
                n_redundant = sum(filter_id in failed for _, failed in docs) - len(
                    removed_ids
                )
                n_unique = sum(failed == {filter_id} for _, failed in docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (high_quality_ids, toxic_ids)
                ]
                counts = (
                    len(remaining_docs),
                    len(removed_ids),
                    n_redundant,
                    n_unique,
                    *removed_by_label,
                )
                audit_rows.append(
                    (filter_id, (language, "".join(order), step, *counts))
                )
                shapley[filter_id] += len(removed_ids)
        result += [
            (*audit_row, shapley[filter_id]) for filter_id, audit_row in audit_rows
        ]
    return result


def tables(spark, rows, labels):
    docs_df = make_df(spark, rows, "doc_id long, text string, lang string").coalesce(3)
    conflicting_df = docs_df.selectExpr(
        "*", "0 AS part", "0 AS n_words", "0 AS toxic", "0 AS failed"
    )
    return with_conflicting_columns(conflicting_df), make_df(
        spark, labels, CORPUS_TABLES["labels"]
    )


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_term_matrix_stores_all_counts_with_shared_dictionary(
    spark, uncoalesced, shard_bytes
):
    rows = [*make_edge_case_rows(), *((n, generate_prose(40, n)) for n in range(30))]
    matrix = build_term_matrix(documents(spark, rows), shard_bytes)
    vocabulary = sorted({word for _, text in rows for word in split_words(text)})
    assert_rows(
        matrix.dictionary, [(word, term_id) for term_id, word in enumerate(vocabulary)]
    )

    decoded = []
    for row_metadata, *arrays in collect_rows(matrix.shards):
        shard = Csr.unpack(*arrays)
        term_counts = [
            (vocabulary[term_id], int(count))
            for term_id, count in zip(shard.terms, shard.counts)
        ]
        row_ranges = zip(row_metadata, shard.indptr, shard.indptr[1:])
        decoded += [
            (row["doc_id"], term_counts[start:stop]) for row, start, stop in row_ranges
        ]
    assert_rows(
        decoded,
        [(doc_id, sorted(Counter(split_words(text)).items())) for doc_id, text in rows],
    )
    totals = [
        (doc_id, len(split_words(text)), len(set(split_words(text))))
        for doc_id, text in rows
    ]
    assert_rows(matrix.row_totals(), totals)


def test_audit_matches_brute_force(spark, uncoalesced):
    unique_words = [f"w{n}" for n in range(200)]
    boundary_texts = [
        " ".join(unique_words),
        " ".join(unique_words[1:]),
        " ".join(unique_words[:100] * 2),
        " ".join(unique_words[:100] * 2 + ["w0"]),
        "ABC" + "😀" * 97,
        "ABCÉ" + "x" * 95,
        " ".join(unique_words) + " |",
        "BUY NOW $ " * 100,
    ]
    text_rows = [*make_edge_case_rows(), *enumerate(boundary_texts * 3)]
    rows = [
        (*row, ["en", "de", None, "", "en"][n % 5]) for n, row in enumerate(text_rows)
    ]
    labels = [(n, n % 2, n % 3 % 2) for n in range(20)]
    labels += [
        (1, 1, 1),
        (2, 1, None),
        (999, 1, 1),
        (None, 1, 1),
        (77, 1, 1),
        (1000, None, 1),
    ]
    assert_rows(
        audit_filters(*tables(spark, rows, labels)), brute_force_audit(rows, labels)
    )


def test_audit_with_custom_filters(spark):
    rows = [(1, "a", "en"), (2, "a", "en"), (3, "b c d", "en"), (4, "b c d", "en")]
    filters = {"S": "n_words < 2", "X": "is_copy"}
    audit_df = audit_filters(*tables(spark, rows, [(2, 1, 0), (4, 0, 1)]), filters)
    expected = [
        ("en", "SX", 1, 2, 2, 0, 1, 1, 0, 3),
        ("en", "SX", 2, 1, 1, 1, 1, 0, 1, 3),
        ("en", "XS", 1, 2, 2, 0, 1, 1, 1, 3),
        ("en", "XS", 2, 1, 1, 1, 1, 0, 0, 3),
    ]
    assert_rows(audit_df, expected)


def test_handles_empty_and_blank_input_and_rejects_invalid_filters(spark):
    assert audit_filters(*tables(spark, [], [])).isEmpty()
    blank_rows = [(1, None, None), (2, "", None), (3, " ", None)]
    assert_rows(
        audit_filters(*tables(spark, blank_rows, [])), brute_force_audit(blank_rows, [])
    )
    with pytest.raises(ValueError):
        audit_filters(*tables(spark, [], []), {"short": "n_words < 2"})


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, FILTER_ORDER_AUDIT)
    result_df = filter_order_audit(spark, sample_dir)
    assert result_df.columns == expected.schema.names
    assert_rows(result_df, collect_rows(expected))
