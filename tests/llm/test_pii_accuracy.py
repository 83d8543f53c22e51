"""Test the precision and recall of classifier-added PII spans on held-out documents.

All names, addresses and numbers are synthetic, and none of them match a baseline pattern.
"""

import random
from collections import Counter

from sluice.llm.pii import fit_span_classifier, detect_pii_spans
from tests.helpers import collect_rows
from tests.llm.corpora import documents, generate_prose

# Sentence templates for each kind of PII. The last one in each list has no context cues.
PII_TEMPLATES = {
    "email": [
        "write to {} soon",
        "my email is {} now",
        "you can reach {} daily",
        "see {} too",
    ],
    "ip": [
        "the client {} left",
        "from address {} at noon",
        "on server {} again",
        "see {} too",
    ],
    "card": [
        "paid by card {} today",
        "visa {} was declined",
        "tarjeta {} vale",
        "see {} too",
    ],
    "phone": ["call {} soon", "my mobile is {} now", "tel: {} daily", "see {} too"],
    "name": [
        "Contact {} soon",
        "signed by {} today",
        "ask Dr. {} first",
        "it rained, {} said",
        "then {} left",
    ],
}
HARD_NEGATIVE_TEMPLATES = [
    "order {n3}-{n3}-{n4} was sent",
    "invoice {n4}{n4}{n3} is due",
    "it ran on 2024-03-15 {n3} times",
    "pi is not 3.{n4}{n4}{n3} here",
    "we drove to Lake {Word} then",
    "the {Word} Foundation said no",
    "Contact Customer Service soon",
    "sales of {Word} {Word} rose",
    "in a statement, {Word} Motors said no",
]


def word(rng):
    return "".join(rng.choices("ka lu mo ne ri sha tev ol yan zu bi dor".split(), k=3))


def generate_card_number(rng):
    digits = [4, *rng.choices(range(10), k=14)]
    luhn_sum = sum(
        sum(divmod(digit * (2 - pos % 2), 10)) for pos, digit in enumerate(digits)
    )
    number = "".join(map(str, [*digits, -luhn_sum % 10]))
    return ".".join(number[start : start + 4] for start in range(0, 16, 4))


def generate_pii_value(kind, rng, given_names):
    randrange = rng.randrange
    return {
        "email": f"{word(rng)} [at] {word(rng)} [dot] {rng.choice(['com', 'org', 'example'])}",
        "ip": f"2001:db8:{randrange(1 << 16):x}::{randrange(1, 1 << 16):x}",
        "card": generate_card_number(rng),
        "phone": f"({randrange(200, 999)}) 555-01{randrange(100):02d}",
        "name": f"{rng.choice([*given_names, word(rng)])} {word(rng)}".title(),
    }[kind]


def generate_labelled_documents(count, seed, given_names=()):
    """Return documents with one PII span and one hard negative each, and the ground-truth spans."""
    rng = random.Random(seed)
    rows = []
    true_spans = set()
    for doc_id in range(count):
        kind = rng.choice(list(PII_TEMPLATES))
        value = generate_pii_value(kind, rng, given_names)
        prefix, suffix = rng.choice(PII_TEMPLATES[kind]).split("{}")
        prefix = f"{generate_prose(8, rng.random())} {prefix}"
        hard_negative = rng.choice(HARD_NEGATIVE_TEMPLATES).replace(
            "{Word}", word(rng).title(), 1
        )
        hard_negative = hard_negative.format(
            n3=rng.randrange(100, 999),
            n4=rng.randrange(1000, 9999),
            Word=word(rng).title(),
        )
        rows.append(
            (
                doc_id,
                f"{prefix}{value}{suffix}. {generate_prose(8, rng.random())} {hard_negative}",
            )
        )
        true_spans.add((kind, doc_id, len(prefix), len(prefix) + len(value)))
    return rows, true_spans


def test_precision_and_recall_per_pii_kind_on_held_out_documents(spark):
    train_rows, _ = generate_labelled_documents(3_000, seed=1, given_names=["Maria"])
    test_rows, true_spans = generate_labelled_documents(2_000, seed=2)
    spans_col = detect_pii_spans(
        "text", fit_span_classifier(documents(spark, train_rows))
    )
    predicted_spans = {
        (span["kind"], doc_id, span["start"], span["end"])
        for doc_id, spans in collect_rows(
            documents(spark, test_rows).select("doc_id", spans_col)
        )
        for span in spans
        if not span["is_base"]
    }
    true_positives, predicted_counts, support = (
        Counter(s[0] for s in spans)
        for spans in (predicted_spans & true_spans, predicted_spans, true_spans)
    )
    precision = {
        kind: true_positives[kind] / max(predicted_counts[kind], 1)
        for kind in PII_TEMPLATES
    }
    recall = {kind: true_positives[kind] / support[kind] for kind in PII_TEMPLATES}
    print(f"precision {precision}, recall {recall}")

    # Names have lower thresholds because, without context cues, they look like product names.
    assert precision.pop("name") > 0.9 and recall.pop("name") > 0.7
    assert min(precision.values()) > 0.95 and min(recall.values()) > 0.9


def test_organizations_and_locations_are_not_detected_as_person_names(spark):
    train_rows, _ = generate_labelled_documents(1_000, seed=3, given_names=["Maria"])
    expected_by_text = {
        "on Monday, Zubi Airlines said no": [],
        "signed by Kalu Mone Holdings today": [],
        "according to Fort Shatev records": [],
        "signed by Kalu Mone\nInternational office": ["Kalu Mone"],
        "on Monday, Zubi Olyan said no": ["Zubi Olyan"],
    }
    spans_col = detect_pii_spans(
        "text", fit_span_classifier(documents(spark, train_rows))
    )
    detected = collect_rows(
        documents(spark, list(enumerate(expected_by_text))).select("text", spans_col)
    )
    assert {
        text: [text[s["start"] : s["end"]] for s in spans] for text, spans in detected
    } == expected_by_text
