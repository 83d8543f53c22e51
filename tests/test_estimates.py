"""Sketches meet their error bounds, and models beat their baselines without target leakage."""

import bisect
import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from sluice.models.anomalies import fit, learned_feed_anomalies
from sluice.models.company_tagger import learned_company_tagger
from sluice.models.measures import learned_measure_forecast, learned_measure_imputation
from sluice.models.paper_country import learned_paper_country
from sluice.plans.feed import metrics
from sluice.plans.feed.duckdb_sql import CLEAN_FEED
from sluice.plans.papers.duckdb_sql import CURRENT_AUTHORS, EMAIL_COUNTRIES
from tests import awkward_tables
from tests.awkward_tables import author, make_paper, parsed, record
from tests.brute_force.news import NewsReference
from tests.helpers import (
    assert_rows,
    at,
    business_days,
    make_df,
    read_report,
    collect_rows,
    run_sql,
    write_tables,
)

CUTOFF = at("2024-02-01T00:00")
BASELINES_SQL = f"""{CLEAN_FEED}
SELECT broker, stock_id, trading_datetime, measure_one,
       lag(measure_one IGNORE NULLS) OVER (PARTITION BY broker, stock_id ORDER BY date)
FROM feed"""


def make_market_rows(overrides: dict) -> list[tuple]:
    """Generate quotes from six brokers for three stocks, with a level shift in all on day 30."""
    rng, rows = random.Random(1), []
    for n, day in enumerate(business_days("2023-12-01", 60)):
        for stock in range(3):
            level = stock + rng.gauss(0, 0.2) + 5 * (n >= 30)
            for offset, broker in enumerate("BCDEFG"):
                quote = level + 0.1 * offset + rng.gauss(0, 0.02), round(
                    rng.gauss(5000, 30)
                )
                rows.append(
                    record(
                        stock, day, broker, *overrides.get((broker, stock, n), quote)
                    )
                )
    return rows


def test_percentiles_are_within_rank_error(spark, mixed_dir):
    sql = f"""{CLEAN_FEED} SELECT broker, measure, list(measure_value ORDER BY measure_value)
        FROM measured WHERE measure_value IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in collect_rows(run_sql(mixed_dir, sql))}
    estimates = collect_rows(metrics.approx_measure_quantiles(spark, mixed_dir))
    assert len(estimates) == len(groups) * len(metrics.PERCENTILES)
    for broker, measure, percentile, n, estimate in estimates:
        values = groups[broker, measure]
        first = bisect.bisect_left(values, estimate) + 1
        last = bisect.bisect(values, estimate)
        assert n == len(values) and first <= last
        assert first - (0.001 * n + 1) <= n * percentile / 100 <= last + (0.001 * n + 1)


def test_approx_distinct_stocks_are_within_five_percent(spark, tmp_path):
    days = business_days("2024-01-01", 40)[::5]
    rows = [
        record(k, d, "B", 0.5, 1)
        for n, d in enumerate(days)
        for k in range(n, n * n * 900)
    ]
    rows += awkward_tables.loan_records()
    stocks = defaultdict(list)
    for stock, day, broker, *_ in (row for row in rows if None not in row[:3]):
        stocks[broker, day].append(stock)
    input_dir = write_tables(tmp_path, loan_records=rows)
    actual = collect_rows(metrics.approx_distinct_stocks(spark, input_dir))
    assert {row[:3] for row in actual} == {
        (*key, len(ids)) for key, ids in stocks.items()
    }
    for broker, day, _, daily_count, trailing_count in actual:
        recent = {
            k
            for lag in range(28)
            for k in stocks.get((broker, day - timedelta(lag)), ())
        }
        assert daily_count == pytest.approx(len(set(stocks[broker, day])), rel=0.05)
        assert trailing_count == pytest.approx(len(recent), rel=0.05)


@pytest.mark.parametrize("job", [learned_measure_forecast, learned_measure_imputation])
def test_measure_models_beat_forward_fill_baseline(spark, mixed_dir, tmp_path, job):
    feed = collect_rows(run_sql(mixed_dir, BASELINES_SQL))
    if job is learned_measure_forecast:
        expected = [row for row in feed if row[2] >= CUTOFF and None not in row]
    else:
        expected = [row for row in feed if row[2] >= CUTOFF or row[3] is None]
    rows = collect_rows(job(spark, mixed_dir, tmp_path))
    assert_rows([row[:5] for row in rows], expected)
    assert all(math.isfinite(row[5]) for row in rows)

    holdout = [row[3:] for row in rows if None not in row]
    mae, baseline_mae = (
        sum(abs(r[k] - r[0]) for r in holdout) / len(holdout) for k in (2, 1)
    )
    assert len(holdout) > 1000 and mae < 0.9 * baseline_mae
    expected_metrics = {
        "test_rows": len(holdout),
        "model_mae": mae,
        "baseline_mae": baseline_mae,
    }
    assert read_report(tmp_path, "evaluation") == pytest.approx(expected_metrics)
    assert list(tmp_path.glob("*__model/metadata"))
    if job is learned_measure_imputation:
        estimates = {row[:3]: row[5] for row in rows if row[3] is None}
        imputed_df = spark.read.parquet(str(tmp_path / "imputation__imputed"))
        assert_rows(
            imputed_df.select(*imputed_df.columns[:4], "is_estimated"),
            [
                (*row[:3], estimates.get(row[:3], row[3]), row[3] is None)
                for row in feed
            ],
        )


@pytest.mark.parametrize("job", [learned_measure_forecast, learned_measure_imputation])
def test_target_does_not_leak_into_its_own_prediction(spark, tmp_path, job):
    first_test_day = business_days("2023-12-01", 60).index(CUTOFF.date())
    predictions = []
    for value in (6.0, 6.3):
        rows = make_market_rows({("C", 1, first_test_day): (value, 5000)})
        result = collect_rows(
            job(spark, write_tables(tmp_path / str(value), loan_records=rows))
        )
        predictions += [row[5] for row in result if row[:3] == ("C", 1, CUTOFF)]
    assert predictions[0] == pytest.approx(predictions[1], rel=1e-12)


def test_injected_outliers_get_highest_anomaly_scores(spark, tmp_path):
    outliers = {
        ("B", 0, 10): (3.0, 5000),
        ("C", 1, 20): (None, 9000),
        ("D", 2, 45): (0.0, 100),
    }
    rows = make_market_rows(outliers | {("E", 0, 5): (None, None)})
    rows.append(record(99, rows[0][1], "lone", 0.5, 1))
    scored_df = learned_feed_anomalies(spark, write_tables(tmp_path, loan_records=rows))
    ranked = collect_rows(
        scored_df.select("anomaly_score", "is_anomaly", "broker", "cause")
    )
    ranked.sort(reverse=True, key=lambda row: row[0])
    assert len(ranked) == len(rows) and all(math.isfinite(row[0]) for row in ranked)
    causes = dict(row[2:] for row in ranked[:3])
    assert causes == {"B": "measure_one", "C": "measure_two", "D": "both"}
    assert 3 <= sum(row[1] for row in ranked) <= 6


def test_broker_scale_is_stable_when_one_quote_is_added(spark):
    brokers = {"few": (199, 5.0), "more": (200, 5.0), "many": (2_000, 1.0)}
    rows = [(name, x, x) for name, (n, x) in brokers.items() for _ in range(n)]
    residuals_df = make_df(
        spark, rows, "broker string, residual_one double, residual_two double"
    )
    scale = dict(collect_rows(fit(residuals_df).select("broker", "scale_one")))
    assert scale[None] * 3 < scale["few"] < scale["more"] < scale["few"] * 1.01


def test_paper_country_model_beats_majority_class_baseline(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.1")
    labels_sql = f"""
        SELECT paper_id, CASE WHEN count(DISTINCT country_code) = 1 THEN min(country_code) END,
               min(meta_ingested_at) < TIMESTAMPTZ '2024-01-01 00:00:00+00'
        FROM ({CURRENT_AUTHORS}) LEFT JOIN ({EMAIL_COUNTRIES}) USING (paper_id, author_pos)
        GROUP BY paper_id"""
    expected = [
        (
            paper_id,
            "unlabelled" if label is None else "train" if before_cutoff else "test",
            label,
        )
        for paper_id, label, before_cutoff in collect_rows(
            run_sql(input_dir, labels_sql)
        )
    ]
    rows = collect_rows(learned_paper_country(spark, input_dir, tmp_path))
    assert_rows([row[:3] for row in rows], expected)
    assert {row[3] for row in rows} <= {row[2] for row in rows if row[1] == "train"}

    is_correct = [row[2] == row[3] for row in rows if row[1] == "test"]
    report = read_report(tmp_path, "evaluation")
    assert report["model_accuracy"] == pytest.approx(sum(is_correct) / len(is_correct))
    assert report["model_accuracy"] > report["baseline_accuracy"] + 0.3


def test_paper_without_text_gets_the_only_training_label(spark, tmp_path):
    # Synthetic papers.
    labelled_paper = parsed(
        make_paper("known", authors=[author("Ann Lee", "ann@gn.test")])
    )
    empty_paper = parsed(make_paper("mute", None, texts=[]))
    tables = awkward_tables.build() | {"parsed_papers": [labelled_paper, empty_paper]}
    result_df = learned_paper_country(spark, write_tables(tmp_path, **tables))
    assert_rows(
        result_df,
        [("known", "train", "YAA", "YAA"), ("mute", "unlabelled", None, "YAA")],
    )


def test_tagger_beats_accept_all_baseline(spark, sample_dir, tmp_path):
    news = NewsReference(sample_dir)
    expected = [
        (key, org, org in news.stories[key] if key in news.stories else None)
        for key, entity_type, org in news.tags
        if entity_type == "company" and news.articles[key]["received_at"] >= CUTOFF
    ]
    rows = collect_rows(learned_company_tagger(spark, sample_dir, tmp_path))
    assert_rows([row[:3] for row in rows], expected)
    assert all(
        0 <= prob <= 1 and accepted == (prob >= 0.5) for *_, prob, accepted in rows
    )

    holdout = [
        (label, accepted) for _, _, label, _, accepted in rows if label is not None
    ]
    f1 = 2 * holdout.count((True, True)) / sum(map(sum, holdout))
    report = read_report(tmp_path, "evaluation")
    assert report["model_f1"] == pytest.approx(f1) and f1 > report["baseline_f1"] + 0.03
