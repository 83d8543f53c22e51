"""Test jobs on small synthetic tables against hand-computed results."""

import hashlib
from datetime import date
from math import sqrt

import pytest

from sluice.plans import deliveries
from sluice.plans.feed import anomalies, cleaning, features, metrics
from sluice.plans.news import tagging
from sluice.plans.papers import affiliations, geography, releases
from tests.awkward_tables import author, make_paper, parsed, record
from tests.helpers import assert_rows, at, business_days, collect_rows, write_tables


def day(n):
    return date(2024, 3, n)


def noon(n):
    return at(f"{day(n)}T12:00")


def start(n):
    return at(f"{day(n)}T00:00")


CITING_BODY_TEXT = [
    {
        "text": "See.",
        "cite_spans": [{"ref_id": "B1"}, {"ref_id": "B1"}, {"ref_id": "B9"}],
    }
]
BIB_ENTRIES = {
    "B1": {
        "title": "Old",
        "venue": "V",
        "year": 1999,
        "other_ids": {"DOI": ["10.1/AB", "x"]},
    },
    "B2": {"year": "99"},
    "B3": "not an object",
}
COAUTHORS = [
    author("A A", "a@uni.xa.test"),
    author("B B", "b@uni.xa.test"),
    author("C C", "c@ya.test"),
]

# March 4, 2024 is a Monday.
TABLES = {
    "loan_records": [
        record(1, day(4), "B", 0.5, 10, 1, "f1", noon(5)),
        record(1, day(4), "B", 0.7, 10, 1, "f2", noon(6)),
        record(1, day(7), "B", None, 30, 2, "f2", noon(6)),
        record(1, day(8), "B", 1.0, 20, 1, "f3", noon(9)),
        record(1, day(5), "B", 1.5, 20, 1, "f4", noon(11)),
        record(2, day(6), "X", 2.0, 5, 1, "f5", noon(7)),
    ],
    "brokers": [("B", "Broker B")],
    "securities": [(1, "9", "T", day(5), None)],
    "feed_schedules": [(7, "B", "b", day(1), None, 60)],
    "feed_archives": [
        ("in/B_20240304.ZIP", noon(5), b"same"),
        ("again/b_20240304.csv", noon(6), b"same"),
        ("b_2024.zip", noon(4), b"other"),
    ],
    "paper_archives": [("p.zip", noon(9), b"same")],
    "countries": [
        ("XA", "Xland", [], ["xa.test"]),
        ("YA", "Yland", None, ["ya.test"]),
        ("ZA", "Zland", [], []),
    ],
    "entity_aliases": [
        ("Acme", "company", "1", "Acme", "AC", True),
        ("Acme Works", "company", "1", "Acme", "AC", True),
        ("ACME", "company", "2", "Other", None, False),
        ("--", "company", "3", "Dash", None, False),
        (None, "company", "3", "Dash", None, True),
    ],
    "parsed_papers": [
        parsed(
            make_paper(
                "P1",
                "In Xland",
                COAUTHORS,
                body_text=CITING_BODY_TEXT,
                bib_entries=BIB_ENTRIES,
            )
        ),
        parsed(make_paper("P2", authors=[])),
        parsed(
            make_paper("P2", authors=[author("D D", "d@art.xa.test")]),
            "2023-08-01T00:00",
        ),
        parsed(make_paper("P3", texts=["About Yland."]), "2023-07-01T00:00"),
        parsed(
            make_paper("P4", authors=[author("E E", "e@far.test")]), "2023-07-01T00:00"
        ),
    ],
}

SUMMARIES = {
    "B": [
        (4, 1, 0.25, 1.0, sqrt(1 / 6), 0.5, 1.5),
        (4, 1, 0.0, 20.0, sqrt(50), 10.0, 30.0),
    ],
    "X": [(1, 1, 0.0, 2.0, 0.0, 2.0, 2.0), (1, 1, 0.0, 5.0, 0.0, 5.0, 5.0)],
    "ALL": [
        (5, 2, 0.2, 1.25, sqrt(0.3125), 0.5, 2.0),
        (5, 2, 0.0, 17.0, sqrt(76), 5.0, 30.0),
    ],
}
GRAINS = [
    *(("broker_month", broker, "2024-03") for broker in "BX"),
    *(("broker", broker, "ALL") for broker in "BX"),
    ("month", "ALL", "2024-03"),
    ("total", "ALL", "ALL"),
]
DIGEST = hashlib.sha1(b"same").hexdigest()

EXPECTED = {
    anomalies.check_chronology: [
        ("B", 1, start(7), "future", -1, "f2"),
        ("B", 1, start(5), "out_of_order", 6, "f4"),
    ],
    anomalies.check_reference_values: [
        ("B", 1, "outside_listing", 1, day(4), day(4)),
        ("X", 2, "unknown_broker", 1, day(6), day(6)),
        ("X", 2, "unknown_stock", 1, day(6), day(6)),
    ],
    anomalies.feed_gap_causes: [("B", day(6), 1, 0, 1, "broker_outage")],
    cleaning.feed_duplicate_conflicts: [("B", 1, start(4), 2, 2, 0.5, 10, 0.7, 10)],
    features.feed_gap_fill: [
        ("B", 1, start(4), 0.5, 10, False, 0),
        ("B", 1, start(5), 1.5, 20, False, 0),
        ("B", 1, start(6), 1.5, 20, True, 1),
        ("B", 1, start(7), 1.5, 30, False, 2),
        ("B", 1, start(8), 1.0, 20, False, 0),
        ("X", 2, start(6), 2.0, 5, False, 0),
    ],
    features.feed_model_features: [
        ("B", 1, start(4), 0.5, 10, 0, None, None, None, None),
        ("B", 1, start(5), 1.5, 20, 1, 0.5, 1, 0.5, 1.0),
        ("B", 1, start(7), None, 30, 3, 1.5, 2, 1.0, 1.0),
        ("B", 1, start(8), 1.0, 20, 4, None, 1, 1.0, 0.5),
        ("X", 2, start(6), 2.0, 5, 2, None, None, None, None),
    ],
    metrics.broker_quality_scorecard: [
        ("B", "2024-03", 5, 4, 1, 0, 1, 1, 0.8),
        ("X", "2024-03", 1, 1, 0, 0, 0, 0, 1.0),
    ],
    metrics.feed_metrics_rollup: [
        (*grain, measure, *stats)
        for grain in GRAINS
        for measure, stats in zip(cleaning.MEASURES, SUMMARIES[grain[1]])
    ],
    deliveries.check_unexpected_files: [
        ("again/b_20240304.csv", "b_20240304.csv", "changed_format", 7),
        ("b_2024.zip", "b_2024.zip", "unknown_name", None),
    ],
    deliveries.archive_redeliveries: [
        ("feed", "again/b_20240304.csv", DIGEST, 2, "in/B_20240304.ZIP", noon(5))
    ],
    releases.paper_bibliography: [
        ("P1", "B1", "Old", "V", 1999, "10.1/ab", 2),
        ("P1", "B2", None, None, None, None, 0),
    ],
    geography.research_by_country: [
        ("XA", "Xland", 2, 1, 2, 0.5, 1),
        ("YA", "Yland", 2, 1, 1, 0.5, 1),
        ("ZA", "Zland", 0, 0, 0, 0.0, 3),
    ],
    geography.research_by_country_month: [
        ("XA", "2023-06", 2, 1.0, 2),
        ("XA", "2023-07", 0, 0.0, 2),
        ("YA", "2023-06", 1, 0.5, 1),
        ("YA", "2023-07", 1, 0.5, 2),
        ("ZA", "2023-06", 0, 0.0, 0),
        ("ZA", "2023-07", 0, 0.0, 0),
    ],
    geography.country_top_institutions: [
        ("XA", 1, "art.xa.test", 1, 1),
        ("XA", 2, "uni.xa.test", 1, 2),
        ("YA", 1, "ya.test", 1, 1),
    ],
    geography.unmapped_email_domains: [("far.test", 1, 1)],
    tagging.alias_dictionary_issues: [
        ("company", "2", 1, 1, 1, "only_shared_aliases"),
        ("company", "3", 0, 0, 2, "no_alias, conflicting_profiles"),
    ],
}


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_rows(results, job):
    assert_rows(collect_rows(results[job].result()), EXPECTED[job])


def test_country_links_job_stores_each_current_paper_once(spark, input_dir, tmp_path):
    geography.paper_country_links(spark, input_dir, tmp_path)
    stored = spark.read.parquet(str(tmp_path / "papers__current")).select(
        "paper_id", "full_text"
    )
    texts = {"P1": "See.", "P2": "Some text.", "P3": "About Yland.", "P4": "Some text."}
    assert_rows(stored, texts.items())


def test_detects_outliers_and_volume_drop(spark, tmp_path):
    days = business_days("2024-01-01", 62)
    spike_records = [
        record(1, d, "B", x, 5) for d, x in zip(days, [0.0, 2.0] * 30 + [21.0, 1001.0])
    ]
    outage_records = [record(2, d, "C", 0.5, 5) for d in days[:10] + days[11:12]]
    data_dir = write_tables(tmp_path, loan_records=spike_records + outage_records)
    small_spike_key, large_spike_key = (
        ("B", 1, at(f"{d}T00:00"), "measure_one") for d in days[60:]
    )

    def z_score(value, n, total, sum_of_squares):
        return (value - total / n) / sqrt(sum_of_squares / n - (total / n) ** 2)

    assert_rows(
        anomalies.feed_rolling_outliers(spark, data_dir),
        [
            (*small_spike_key, 21.0, 1.0, 20.0),
            (*large_spike_key, 1001.0, 2.05, z_score(1001, 20, 41, 481)),
        ],
    )
    assert_rows(
        anomalies.feed_clipped_outliers(spark, data_dir),
        [
            (*large_spike_key, 1001.0, 1, z_score(1001, 62, 1082, 1_002_562)),
            (*small_spike_key, 21.0, 2, z_score(21, 61, 81, 561)),
        ],
    )
    assert_rows(anomalies.feed_volume_drops(spark, data_dir), [("C", days[10], 0, 1.0)])


def test_broker_bias_is_relative_to_other_brokers(spark, tmp_path):
    quotes = [
        record(1, day(4), broker, x, 5) for broker, x in zip("BCD", (2.0, 4.0, 9.0))
    ]
    bias = metrics.feed_broker_bias(spark, write_tables(tmp_path, loan_records=quotes))
    diffs = {"B": -4.5, "C": -1.5, "D": 6.0}
    assert_rows(
        bias,
        [(broker, "2024-03", 1, diff, abs(diff)) for broker, diff in diffs.items()],
    )


COUNTRIES = [
    ("XA", "Xland", None, ["xa.test"]),
    ("YA", "Yland", ["Y Isles"], ["ya.test"]),
]


def test_infers_author_country_by_strict_majority_within_institution(spark, tmp_path):
    cases = [
        ("a@xa.test", {"institution": " Uni É\u00a0"}, "uni é", "XA", "email"),
        ("b@xa.test", {"institution": "UNI é"}, "uni é", "XA", "email"),
        ("c@ya.test", {"institution": "uni é"}, "uni é", "YA", "email"),
        ("d@unknown.test", {"institution": "uni é"}, "uni é", "XA", "affiliation"),
        (None, {"institution": "uni e"}, "uni e", None, None),
        ("e@xa.test", {"institution": "tied"}, "tied", "XA", "email"),
        ("f@ya.test", {"institution": "tied"}, "tied", "YA", "email"),
        (None, {"institution": "tied"}, "tied", None, None),
        ("g@xa.test", "uni é", None, "XA", "email"),
        *(
            (None, invalid, None, None, None)
            for invalid in ({"institution": " "}, {"institution": 1}, [])
        ),
    ]
    authors = [
        author("A A", email) | {"affiliation": affiliation}
        for email, affiliation, *_ in cases
    ]
    papers = [parsed(make_paper("P", authors=authors))] * 2 + [
        parsed(make_paper("Q", authors=authors[3:4]))
    ]
    data_dir = write_tables(tmp_path, parsed_papers=papers, countries=COUNTRIES)
    expected = [("P", n, *row[2:]) for n, row in enumerate(cases, 1)] + [
        ("Q", 1, *cases[3][2:])
    ]
    assert_rows(
        affiliations.paper_affiliation_countries(spark, data_dir, tmp_path), expected
    )
    institutions = spark.read.parquet(
        str(tmp_path / "tables" / affiliations.INSTITUTION_TABLE)
    )
    assert_rows(
        institutions, [("uni é", "XA", 2), ("uni e", None, 1), ("tied", None, 1)]
    )


def test_research_terms_exclude_rare_words_and_country_names(spark, tmp_path):
    texts = [
        "Xland ice ice snow",
        "Xland Ice snow rare",
        "Y Isles snow",
        "Y Isles snow",
        "ice",
    ]
    papers = [
        parsed(make_paper(f"P{n}", None, texts=[text])) for n, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, parsed_papers=papers, countries=COUNTRIES)
    expected = [("XA", 1, "ice", 2, 3, 2 / 3), ("XA", 2, "snow", 2, 4, 0.5)]
    expected.append(("YA", 1, "snow", 2, 4, 0.5))
    assert_rows(
        geography.country_research_terms(spark, data_dir, min_papers=2), expected
    )
