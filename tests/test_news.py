"""Compare the news jobs with a reference that reads articles and tagger responses sequentially."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from sluice.plans.feed.duckdb_sql import CLEAN_FEED
from sluice.plans.news import coverage, history, lines, master, tagging
from sluice.streaming import news as streams
from sluice.streaming.deadlines import stream_unanswered_articles
from tests.brute_force.news import NewsReference
from tests.helpers import assert_rows, collect_rows, run_sql, table_rows

DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def news(mixed_dir):
    return NewsReference(mixed_dir)


@pytest.fixture(scope="module")
def daily_articles(news):
    dated = (
        (news.articles[key]["received_at"].date(), orgs)
        for key, orgs in news.stories.items()
    )
    return Counter((org, day) for day, orgs in dated for org in orgs)


def read_output_text(folder) -> str:
    return "".join(
        part.read_text() for part in sorted(folder.glob("articles*__lines/part-*"))
    )


def test_article_bodies(spark, mixed_dir, news, tmp_path):
    assert_rows(tagging.article_bodies(spark, mixed_dir, tmp_path), news.bodies.items())
    quarantine_df = spark.read.parquet(str(tmp_path / "bodies__quarantine"))
    assert_rows(
        quarantine_df.select("article_id", "xml", "stage", "reason"),
        [
            (key, a["xml"], "body", a["reason"])
            for key, a in news.articles.items()
            if "reason" in a
        ],
    )


def test_companies_come_from_latest_responses(spark, mixed_dir, news):
    expected = [
        (key, position, *company, response["response_id"], response["fetched_at"])
        for key, response in news.latest.items()
        for position, company in enumerate(response["companies"], 1)
    ]
    assert_rows(tagging.tagger_companies(spark, mixed_dir), expected)


def test_rejects(spark, mixed_dir, news):
    assert len({reason for _, reason, _ in news.rejects.values()}) == 5
    expected = [(key, *rejection) for key, rejection in news.rejects.items()]
    assert_rows(tagging.article_rejects(spark, mixed_dir), expected)


def test_entity_tags(spark, mixed_dir, news):
    expected = [
        (*tag, len(offsets), min(offsets)) for tag, offsets in news.tags.items()
    ]
    assert_rows(tagging.article_entity_tags(spark, mixed_dir), expected)


def test_company_lines(spark, mixed_dir, news, tmp_path):
    expected = [
        (key, *line)
        for key in sorted(news.stories)
        for line in news.lines(news.latest[key]["companies"])
    ]
    assert_rows(lines.article_company_lines(spark, mixed_dir, tmp_path), expected)
    assert read_output_text(tmp_path) == "".join(f"{row[-1]}\n" for row in expected)


def test_company_lines_by_alias(spark, mixed_dir, news, tmp_path):
    profiles = defaultdict(list)
    matches = defaultdict(list)
    for row in news.aliases:
        profiles[row["entity_type"], row["org_perm_id"]].append(tuple(row.values())[2:])
    for key, kind, org in news.tags:
        if kind == "company":
            matches[key].append(
                min(profiles[kind, org], key=lambda p: [(v is None, v) for v in p])
            )
    expected = [
        (key, *line) for key in sorted(matches) for line in news.lines(matches[key])
    ]
    assert_rows(
        lines.article_company_lines_by_alias(spark, mixed_dir, tmp_path), expected
    )
    assert read_output_text(tmp_path) == "".join(f"{row[-1]}\n" for row in expected)


def test_history(spark, mixed_dir, news):
    assert_rows(history.company_history_merge(spark, mixed_dir), news.history())


def test_coverage(spark, mixed_dir, news, daily_articles):
    days = [
        news.articles[key]["received_at"].date()
        for key, orgs in news.stories.items()
        if orgs
    ]
    expected = [
        (
            org,
            day,
            n,
            n / days.count(day),
            sum(daily_articles[org, day - lag * DAY] for lag in range(7)),
            1 + sum(d == day and other > n for (_, d), other in daily_articles.items()),
        )
        for (org, day), n in daily_articles.items()
    ]
    assert_rows(coverage.company_news_coverage(spark, mixed_dir), expected)


def test_co_mentions(spark, mixed_dir, news):
    totals = Counter(org for orgs in news.stories.values() for org in orgs)
    expected = [
        (
            a,
            b,
            len(keys),
            len(keys) / (totals[a] + totals[b] - len(keys)),
            max(news.articles[key]["received_at"] for key in keys),
        )
        for (a, b), keys in news.pairs.items()
    ]
    assert_rows(coverage.company_co_mentions(spark, mixed_dir), expected)


def test_pagerank_is_close_to_exact_solution(spark, mixed_dir, news):
    orgs = sorted({org for pair in news.pairs for org in pair})
    weights = np.zeros((len(orgs), len(orgs)))
    for (a, b), keys in news.pairs.items():
        weights[orgs.index(a), orgs.index(b)] = len(keys)
    weights += weights.T
    coefficients = np.eye(len(orgs)) - 0.85 * weights / weights.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(orgs), 0.15 / len(orgs)))
    expected = [
        (org, int(np.count_nonzero(row)), int(row.sum()), float(score))
        for org, row, score in zip(orgs, weights, exact)
    ]
    ranked = collect_rows(coverage.company_news_rank(spark, mixed_dir))
    assert_rows(ranked, expected, rel=1e-3)
    assert sum(row[-1] for row in ranked) == pytest.approx(1, abs=1e-9)


def test_lookup_backlog(spark, mixed_dir, news):
    backlog = Counter(
        org
        for key in news.stories
        for org in {
            company[0] for company in news.latest[key]["companies"] if company[3]
        }
        if news.ipo_dates.get(org) is None
    )
    expected = []
    for priority, org in enumerate(
        sorted(backlog, key=lambda org: (-backlog[org], org)), 1
    ):
        codes = [
            row["status_code"] for row in news.lookups if row["org_perm_id"] == org
        ]
        reason = "no_date" if 200 in codes else "all_failed" if codes else "never_asked"
        expected.append((org, backlog[org], len(codes), reason, priority))
    assert_rows(coverage.ipo_lookup_backlog(spark, mixed_dir), expected)


def test_alias_agreement(spark, mixed_dir, news):
    tagger, alias = defaultdict(set), defaultdict(set)
    for key, orgs in news.stories.items():
        for org in orgs:
            tagger[org].add(key)
    for key, kind, org in news.tags:
        if kind == "company" and key in news.stories:
            alias[org].add(key)
    expected = []
    for org in {*tagger, *alias}:
        overlap, totals = len(tagger[org] & alias[org]), (
            len(tagger[org]),
            len(alias[org]),
        )
        rates = [overlap / total if total else None for total in reversed(totals)]
        expected.append((org, overlap, *(total - overlap for total in totals), *rates))
    assert_rows(coverage.tagger_alias_agreement(spark, mixed_dir), expected)


def test_news_loan_activity(spark, mixed_dir, daily_articles):
    lending_sql = f"""{CLEAN_FEED} SELECT stock_id, date, org_perm_id, count(*), avg(measure_one)
        FROM feed LEFT JOIN securities USING (stock_id) GROUP BY ALL"""
    expected = []
    for stock, day, org, *metrics in collect_rows(run_sql(mixed_dir, lending_sql)):
        daily_count, *prior_counts = (
            daily_articles[org, day - lag * DAY] for lag in range(4)
        )
        expected.append((stock, day, org, *metrics, daily_count, sum(prior_counts)))
    assert_rows(coverage.news_loan_activity(spark, mixed_dir), expected)


def test_streamed_lines(spark, mixed_dir, news):
    assert_rows(
        streams.stream_article_company_lines(spark, mixed_dir), news.timely_lines()
    )


def test_streamed_windows(spark, mixed_dir, news):
    assert_rows(
        streams.stream_company_mention_windows(spark, mixed_dir), news.mention_windows()
    )


def test_unanswered_articles_are_queued_after_deadline(spark, sample_dir):
    news = NewsReference(sample_dir)
    timeout = timedelta(hours=1)
    received = {key: article["received_at"] for key, article in news.articles.items()}
    fetched = [
        (response["article_id"], response["fetched_at"]) for response in news.answers
    ]
    attempt_times = [
        row["fetched_at"] for row in table_rows(sample_dir, "tagger_responses")
    ]
    max_event_time = max(*received.values(), *attempt_times)
    expected = [
        (key, start)
        for key, start in received.items()
        if start + timeout < max_event_time
        and not any(
            resp_key == key and start <= ts <= start + timeout
            for resp_key, ts in fetched
        )
    ]
    assert expected
    assert_rows(stream_unanswered_articles(spark, sample_dir), expected)


def test_company_master(spark, mixed_dir, news):
    securities = table_rows(mixed_dir, "securities")
    companies = {
        row["org_perm_id"]: ("securities", None, None, None) for row in securities
    }
    alias_profiles = [
        [
            row[name]
            for name in ("org_perm_id", "org_name", "ticker_symbol", "is_public")
        ]
        for row in news.aliases
        if row["entity_type"] == "company"
    ]
    alias_profiles.sort(
        key=lambda row: [(value is None, value) for value in row], reverse=True
    )
    companies |= {org: ("dictionary", *profile) for org, *profile in alias_profiles}
    companies |= {version[0]: ("tagger", *version[2:5]) for version in news.history()}
    companies.pop(None, None)
    expected = []
    for org, (origin, name, ticker, is_public) in companies.items():
        active = [
            s for s in securities if s["org_perm_id"] == org and not s["delisted_on"]
        ]
        mismatched = [s for s in active if s["ticker_symbol"] not in (None, ticker)]
        n_conflicts = 0 if ticker is None else len(mismatched)
        ipo_date = news.ipo_dates.get(org) if is_public else None
        expected.append(
            (org, origin, name, ticker, is_public, ipo_date, len(active), n_conflicts)
        )
    assert {row[1] for row in expected} == {"tagger", "dictionary", "securities"}
    assert_rows(master.company_master(spark, mixed_dir), expected)
