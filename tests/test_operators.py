"""Tests for the cleaning, quality, ordering and profiling operators on small, generic inputs."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sluice.operators import cleaning, ordering, profiling, quality, series
from sluice.operators.phrases import find_phrases, phrase_dictionary
from tests.helpers import assert_rows, at, make_df, collect_rows

MONDAY = at("2024-01-01T00:00")


def make_daily_series(spark, **values_by_key):
    rows = [
        (key, MONDAY + timedelta(days=n), value)
        for key, values in values_by_key.items()
        for n, value in enumerate(values)
    ]
    return make_df(spark, rows, "k string, t timestamp, v double")


def test_cleaning_filters_drop_only_invalid_rows(spark):
    rows = [
        ("a", "A", 1.0),
        ("b", "A", None),
        ("c", None, 1.0),
        ("", "B", 2.0),
        (None, "B", 2.0),
    ]
    df = make_df(spark, rows, "id string, source string, v double")
    assert_rows(cleaning.drop_blank(df, "id"), rows[:3])
    assert_rows(cleaning.drop_sentinel(df, {"source": "A", "v": 1.0}), rows[1:])
    assert_rows(cleaning.drop_null_keys(df, ["id", "source"]), [*rows[:2], rows[3]])
    assert cleaning.conform_columns(df, {"id": "key"}, ["v", "key"]).columns == [
        "v",
        "key",
    ]


@pytest.mark.parametrize(("keep", "winner"), [("first", 1), ("last", 9)])
def test_upsert_selects_only_new_or_superseding_rows(spark, keep, winner):
    existing_df = make_df(spark, [("a", 5), ("b", 5)], "k string, n int")
    batch_df = make_df(
        spark, [("a", 1), ("a", 9), ("b", 5), ("c", 7)], "k string, n int"
    )
    upserts_df = cleaning.select_upsert_rows(batch_df, existing_df, ["k"], ["n"], keep)
    assert_rows(upserts_df, [("a", winner, True), ("c", 7, False)])


def test_low_volume_detection_requires_five_other_groups(spark):
    # With four other groups of equal size, the small group is always exactly on the threshold.
    counts = [(f"{k}x{n}", n) for k in (4, 5) for n in range(2, 300) for _ in range(k)]
    counts += [(f"{k}x{n}", 1) for k in (4, 5) for n in range(2, 300)]
    result = quality.find_low_volume_groups(
        make_df(spark, counts, "s string, n_rows long"), scope=["s"]
    )
    assert_rows(result.drop("threshold"), [(f"5x{n}", 1) for n in range(2, 300)])


@pytest.mark.parametrize(
    ("policy", "keys"), [("propagate", ["long"]), ("omit", ["long", "holed"])]
)
def test_outlier_detection_requires_enough_rows(spark, policy, keys):
    spiked = [1.0] * 26 + [9.0]
    df = make_daily_series(
        spark,
        long=spiked,
        short=spiked[2:],
        holed=[None, *spiked],
        flat=[0.1] * 40,
        a=[1],
    )
    result = quality.check_outliers(df, ["k"], ["v"], null_policy=policy)
    assert_rows(
        result.select("k", "measure_value", "z_score"),
        [(k, 9.0, 26**0.5) for k in keys],
    )


def test_values_that_overflow_when_squared_are_not_outliers(spark):
    df = make_daily_series(spark, huge=[1.7e308, -1.7e308] * 20)
    assert quality.check_outliers(df, ["k"], ["v"]).isEmpty()


def test_finds_missing_weekdays_in_random_series(spark):
    rng, rows, expected = random.Random(2), [], []
    for key in range(150):
        start, span = rng.randint(-21_000, 300), rng.choice([1, 3, 10, 63, 64, 400])
        offsets = {
            start + rng.randrange(span) for _ in range(rng.choice([1, 2, 5, 80]))
        }
        rows += [
            (key, MONDAY + timedelta(days=n, hours=hour))
            for n in offsets
            for hour in (0, 23)
        ]
        missing = (
            n
            for n in range(min(offsets), max(offsets))
            if n not in offsets and n % 7 < 5
        )
        expected += [(key, MONDAY.date() + timedelta(days=n)) for n in missing]
    df = make_df(spark, [*rows, (0, None)], "k int, t timestamp")
    assert_rows(quality.check_missing_weekdays(df, ["k"], "t"), expected)


def test_primary_key_counts_null_keys_as_rows_but_not_as_groups(spark):
    rows = [("a", 1)] * 3 + [("b", None)] * 2 + [(None, None), ("c", 1)]
    result = quality.check_primary_key(
        make_df(spark, rows, "x string, y int"), ["x", "y"]
    )
    assert result.columns == [
        "x_nulls",
        "y_nulls",
        "duplicate_rows",
        "duplicate_groups",
    ]
    assert_rows(result, [(1, 3, 5, 1)])


def test_flags_values_outside_allowed_list(spark):
    df = make_df(spark, [(1, "A"), (2, "a"), (3, None)], "n int, code string")
    allowed_df = make_df(spark, [("A",), ("A",)], "code string")
    assert_rows(
        quality.check_allowed_values(df, "code", allowed_df), [(2, "a"), (3, None)]
    )


def test_nulls_end_stale_runs(spark):
    df = make_daily_series(
        spark, a=[1, 1, 1, None, 1, 1, 2, 2, 2, 3, 3, 3], b=[None] * 5
    )
    runs = series.check_stale_values(df, ["k"], "t", ["v"], min_run=3)
    assert_rows(
        runs.select(F.day("first_date"), "n_rows", "v"),
        [(1, 3, 1), (7, 3, 2), (10, 3, 3)],
    )


def test_consensus_computes_group_and_leave_one_out_medians(spark):
    rng = random.Random(3)
    rows = [
        (g, n, rng.choice([None, 1.0, 2.0, 4.0, 8.0]))
        for g in range(80)
        for n in range(g % 8)
    ]

    def median(group, exclude=None):
        values = [
            v for g, n, v in rows if g == group and n != exclude and v is not None
        ]
        return statistics.median(values) if values else None

    result = profiling.with_consensus(
        make_df(spark, rows, "g int, n int, v double"), ["g"], "v"
    )
    assert_rows(
        result.drop("n_values"),
        [(g, n, v, median(g), median(g, n)) for g, n, v in rows],
    )


def test_frequent_values_threshold_is_inclusive(spark):
    # In each group, 50 values each account for exactly 1% of the rows; the rest are unique.
    groups = [
        spark.range(size).selectExpr(
            f"{size} g", "id", "double(if(id % 2 = 0, id % 100, id)) v"
        )
        for size in (200, 3_000, 100_000)
    ]
    df = groups[0].union(groups[1]).union(groups[2])
    result = profiling.frequent_values(df, ["g"], ["v"], "id").select(
        "g", "measure_value", "share"
    )
    assert_rows(
        result, [(g, 2.0 * v, 0.01) for g in (200, 3_000, 100_000) for v in range(50)]
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "id * 7919 % 300000 AS n", "sha1(string(id)) AS pad"
    )
    numbered_df = ordering.with_row_number(df, [F.desc("n")], "place")
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter("place + n = 300000").count() == 300_000


def test_find_phrases_drops_nested_matches_and_keeps_partial_overlaps(spark):
    entries = [
        ("a b c", 1),
        ("B", 2),
        ("c-d", 3),
        ("a b", 4),
        ("d", 5),
        ("b c", 6),
        ("x y z", 7),
    ]
    dictionary = phrase_dictionary(
        make_df(spark, entries, "text string, id int"), "text", ["id"]
    )
    texts = make_df(
        spark, [(1, "A, b c d. d x y")] * 2 + [(2, None)], "doc int, text string"
    )
    result = find_phrases(texts, ["doc"], "text", dictionary, words_after=1)
    assert sorted(collect_rows(result.select("id", "start", "excerpt"))) == [
        (1, 1, ["A", "b", "c", "d"]),
        (3, 3, ["c", "d", "d"]),
        (5, 5, ["d", "x"]),
    ]
