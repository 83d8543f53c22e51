"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from sluice.llm.corpus import read_corpus_table
from sluice.llm.jobs import personal_data_spans
from sluice.llm.pii import fit_span_classifier, mask_pii, detect_pii_spans
from sluice.llm.pii_labelers import candidates, votes
from sluice.llm.weak_supervision import fit_label_model
from tests.helpers import assert_rows, collect_rows, table_rows
from tests.llm.corpora import documents, make_edge_case_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted = (
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(product - 9 * (product > 9) for product in weighted) % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda v: max(map(int, v.split("."))) < 256,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: 9 <= len(extract_digits(v)) <= 15,
    ),
}


def find_baseline_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(
            pattern, text if text and re.search("[0-9@]", text) else ""
        )
        if is_valid(match[0])
    ]


def test_preserves_baseline_spans_when_trained_on_noisy_rows(spark):
    rng = random.Random(7)
    fragments = [
        *"...@@+ -()aé😀",
        "1",
        "25",
        "256",
        "007",
        "x.org",
        "4111 1111 1111 1111",
        "1.2.3",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1_500)
    ]
    rows = [*enumerate(random_texts), *make_edge_case_rows(5_000)]
    docs_df = documents(spark, rows)
    detected = collect_rows(
        docs_df.select("text", detect_pii_spans("text", fit_span_classifier(docs_df)))
    )
    baseline_rows = [
        (text, [tuple(s.values())[:3] for s in spans if s["is_base"]])
        for text, spans in detected
    ]
    assert {span[0] for _, spans in baseline_rows for span in spans} == set(
        BASELINE_DETECTORS
    )
    assert_rows(baseline_rows, [(text, find_baseline_spans(text)) for _, text in rows])


MASKING_CASES = {
    "Write to jo.doe [at] mail [dot] example [dot] com today": "Write to <EMAIL> today",
    "Please call (555) 010-4477 or +44 20 7946 0000.": "Please call <PHONE> or <PHONE>.",
    "The client was 2001:db8::8a2e:370:7334 then": "The client was <IP> then",
    "Paid by card 4111 1111 1111 1111 12 times": "Paid by card <CARD> 12 times",
    "Both +1 (555) 010-4477 4111111111111111 ran together": "Both <PHONE> <CARD> ran together",
    "We met Dr. Maria Quintero there": "We met Dr. <NAME> there",
    "Contact Priyanka Raghunathan today": "Contact <NAME> today",
    "Signed by Oluwaseun Adeyemi": "Signed by <NAME>",
    "It rained, Tevita Fonoti said.": "It rained, <NAME> said.",
    "Both at once: +4222222222222 here": "Both at once: <PHONE> here",
    "x" * 200_000
    + " @ a@b.test "
    + "1" * 50_000: "x" * 200_000
    + " @ <EMAIL> "
    + "1" * 50_000,
    None: None,
}
NON_PII_TEXTS = [
    "Order 555-010-4477 left on 2024-03-05 at 10:30:15 with 4111 1111 1111 1112 parts",
    "Under the Apache License, from New York, at 999.1.1.1, ISBN 978-3-16-148410-1",
    "Contact Customer Service, as signed by The Board",
    "Pi is 3.14159265358 and the years 1990-2000 2010 saw 1234567890 grains in std::vector",
]


def test_classifier_masks_additional_spans_without_false_positives(spark, sample_dir):
    classifier = fit_span_classifier(read_corpus_table(spark, sample_dir, "documents"))
    expected = [*MASKING_CASES.items(), *zip(NON_PII_TEXTS, NON_PII_TEXTS)]
    docs_df = documents(spark, enumerate(text for text, _ in expected))
    assert_rows(docs_df.select("text", mask_pii("text", classifier)), expected)


def test_classifier_generalizes_to_spans_where_all_labelers_abstain(spark):
    known_names = [
        f"{first} {last}"
        for first in ("Anna", "Juan", "Peter")
        for last in ("Ek", "Oy", "Ulm")
    ]
    texts = [
        f"it was drawn by {name} today" for name in [*known_names, "Zorvan Ek"]
    ] + ["in Lower Dale"]
    assert not any(any(votes(span)) for text in texts[-2:] for span in candidates(text))
    docs_df = documents(spark, enumerate(texts))
    masked_df = docs_df.select(
        mask_pii("text", fit_span_classifier(docs_df))
    ).distinct()
    assert_rows(masked_df, [("it was drawn by <NAME> today",), ("in Lower Dale",)])


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((40_000, 1)) < 0.25, 1, -1)
    label_matrix = np.where(
        rng.random((40_000, 4)) < accuracies, true_labels, -true_labels
    )
    patterns, counts = np.unique(
        label_matrix * (rng.random(label_matrix.shape) < 0.7),
        axis=0,
        return_counts=True,
    )
    model = fit_label_model(
        np.zeros(len(counts), int), patterns, counts.astype(float), 1
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.shares == pytest.approx([0.25], abs=0.02)


def test_label_model_treats_labeler_without_conflicts_as_reliable():
    patterns = np.array([[1, 0], [0, -1], [0, 0]])
    counts = np.array([1e6, 1e7, 1e7])
    model = fit_label_model(np.zeros(3, int), patterns, counts, 1)
    assert model.log_odds(0, patterns[0]) > 0 > model.log_odds(0, patterns[2])


def test_job_preserves_baseline_spans_and_adds_cards_adjacent_to_other_numbers(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in table_rows(sample_dir, "documents")}
    result, added_spans = collect_rows(personal_data_spans(spark, sample_dir)), []
    assert sorted(row[0] for row in result) == sorted(texts)
    for doc_id, *counts, digest, serialized_spans in result:
        baseline_spans = find_baseline_spans(texts[doc_id])
        serialized_baseline = ",".join(
            ":".join(map(str, span)) for span in baseline_spans
        )
        assert counts == [
            sum(span[0] == kind for span in baseline_spans)
            for kind in BASELINE_DETECTORS
        ]
        assert digest == hashlib.sha256(serialized_baseline.encode()).hexdigest()
        spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", serialized_spans)
        ]
        assert [span for span in spans if span in baseline_spans] == baseline_spans
        added_spans += [
            (kind, texts[doc_id][start:end])
            for kind, start, end in set(spans) - set(baseline_spans)
        ]
    assert added_spans and all(
        kind == "card" and passes_luhn(value) for kind, value in added_spans
    )
