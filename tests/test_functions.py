"""Test column expressions on hand-picked values."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.functions import dates, numbers, text
from sluice.functions.json import json_string, iter_object_members, parse_json_columns
from tests.helpers import at, make_df, collect_rows


def check(spark, column_fn, data_type: str, expected: dict):
    df = make_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert dict(collect_rows(df.select("value", column_fn(F.col("value"))))) == expected


def test_normalize_iso_date_preserves_local_date(spark):
    expected = {
        "1999-05-03T23:00:00-05:00": "1999-05-03",
        "1999-05-03 00:30+14:00": "1999-05-03",
        "1999-05-03T01:02:03.456789Z": "1999-05-03",
        "": None,
        None: None,
    }
    invalid = [
        "1999-02-30T00:00",
        "1999-05-03T24:00",
        "1999-05-03Z",
        "1999-05-03\n",
        "spring 1999",
    ]
    check(
        spark,
        dates.normalize_iso_date,
        "string",
        expected | {value: value for value in invalid},
    )


def test_timestamps_are_interpreted_in_utc(spark):
    late = at("1969-12-31T23:59:59.5")
    early = at("2023-11-05T04:00")
    check(
        spark,
        dates.utc_date,
        "timestamp",
        {late: date(1969, 12, 31), early: date(2023, 11, 5)},
    )
    check(
        spark, dates.utc_hour, "timestamp", {late: at("1969-12-31T23:00"), early: early}
    )
    check(spark, dates.utc_text, "timestamp", {early: "2023-11-05 04:00:00+00:00"})
    check(
        spark, dates.midnight_utc, "date", {date(2024, 3, 10): at("2024-03-10T00:00")}
    )


def test_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(1)
    values = [
        7.0,
        -12.345,
        0.1 + 0.2,
        1e7,
        1e-5,
        0.001,
        2e23,
        1e22,
        1e300,
        1e-300,
        100.0,
        -0.0,
    ]
    values += [round(rng.uniform(-1, 1), rng.randint(1, 15)) for _ in range(200)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 12) for _ in range(500)]
    expected = {
        value: np.format_float_positional(value, trim="0") for value in set(values)
    }
    check(spark, numbers.plain_decimal, "double", expected)


def test_two_decimals_rounds_half_to_even(spark):
    expected = {5.125: "5.12", 5.375: "5.38", 6.0: "6.00", 1234.5: "1234.50"}
    check(spark, numbers.two_decimals, "double", expected)


def test_email_domains(spark):
    # Synthetic addresses.
    expected = {
        "a@b@ Lab.TEST..\xa0": "lab.test",
        "a@. ": None,
        "lab.test": None,
        None: None,
    }
    check(spark, text.email_domain, "string", expected)


MALFORMED_JSON = [
    '{"a": "x"} y',
    '{"a": "x"},1',
    '{"a": "x"}]',
    "{'a': 'x'}",
    '{"a": NaN}',
    "",
]


def test_json_must_be_exactly_one_value(spark):
    expected = dict.fromkeys([*MALFORMED_JSON, None], (False, False, None)) | {
        ' {"a": "x"}\n': (True, True, "x"),
        '{"a": 1, "a": "y"}': (True, True, "y"),
        '{"a": [1.5]}': (True, True, None),
        '{"a": null}': (True, True, None),
        '{"A": "x"}': (True, False, None),
        '{"b": ' + "7" * 5_000 + ', "a": "x"}': (True, True, "x"),
    }
    documents_df = make_df(
        spark, [(value, value) for value in expected], "raw string, doc string"
    )
    parsed_df = parse_json_columns(documents_df, doc="struct<a: variant>").select(
        "raw", F.isnotnull("doc"), F.isnotnull("doc.a"), json_string("doc.a")
    )
    assert {row[0]: row[1:] for row in collect_rows(parsed_df)} == expected
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_fallback_json_parser_matches_primary_parser(spark):
    values = ['"x"', '"\\ud800"', "null", "-12", "1.5", "true", "[]"]
    values += ['[{"v": 1}, 2]', '{"k": null}']
    bodies = [", ".join(f'"{key}": {value}' for key in "abcd") for value in values]
    # A duplicate key routes the document to the fallback parser.
    rows = [(f"{{{body}}}", f'{{"z": 1, "z": 2, {body}}}') for body in bodies]
    schema = "struct<a: variant, b: array<struct<v: variant>>, c: map<string, variant>, d: string>"
    parsed_df = parse_json_columns(
        make_df(spark, rows, "x string, y string"), x=schema, y=schema
    )
    for primary, fallback in collect_rows(parsed_df):
        assert primary == fallback is not None


def test_object_members_preserve_source_text():
    members = iter_object_members(' { "a" : [1e400 , 2] ,"b":null}\n')
    assert [(key, source) for key, _, source in members] == [
        ("a", "[1e400 , 2]"),
        ("b", "null"),
    ]
    for doc in [
        *MALFORMED_JSON,
        "[]",
        '{"a": 1,}',
        '{"a": 1 "b": 2}',
        "{1: 2}",
        '{,"a": 1}',
        "{",
    ]:
        with pytest.raises(ValueError):
            list(iter_object_members(doc))
