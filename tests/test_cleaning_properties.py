"""Property tests for cleaning random records with many nulls, placeholders and duplicate keys."""

import random

import pytest

from sluice.functions.dates import utc_date
from sluice.operators.cleaning import audit_cleaning
from sluice.plans.feed.cleaning import (
    RENAMES,
    TRADE_TIME_COLUMN,
    clean_feed,
    drop_conditions,
)
from sluice.schemas import LOAN_RECORD_SCHEMA
from tests.awkward_tables import NAN, record
from tests.helpers import assert_rows, at, business_days, make_df, collect_rows


@pytest.fixture(scope="module")
def records(spark):
    choose = random.Random(4).choice
    days = [None, *business_days("2024-01-01", 20)]
    values = (
        [None, 1, 2, 3],
        days,
        [None, "A", "a", "B"],
        [None, NAN, 1.0, 0.5],
        [None, 1, 2],
    )
    ingest_times = [at("2024-02-01T00:00"), at("2024-02-02T00:00")]
    rows = [
        record(*map(choose, values), n, choose("xy"), choose(ingest_times))
        for n in range(600)
    ]
    return make_df(spark, rows, LOAN_RECORD_SCHEMA)


@pytest.fixture(scope="module")
def cleaned(records):
    return collect_rows(clean_feed(records))


def test_cleaning_is_invariant_to_duplication_and_repartitioning(records, cleaned):
    assert_rows(clean_feed(records.union(records).repartition(5)), cleaned)


def test_cleaning_is_idempotent(records, cleaned):
    quotes = clean_feed(records).withColumn(
        TRADE_TIME_COLUMN, utc_date(TRADE_TIME_COLUMN)
    )
    loan_records = quotes.withColumnsRenamed({new: old for old, new in RENAMES.items()})
    assert_rows(clean_feed(loan_records), cleaned)


def test_retained_and_dropped_counts_sum_to_input_count(records, cleaned):
    steps = audit_cleaning(records, drop_conditions(), list(RENAMES)).collect()
    assert all(step.rows_dropped > 0 for step in steps)
    assert sum(step.rows_dropped for step in steps) + len(cleaned) == 600
