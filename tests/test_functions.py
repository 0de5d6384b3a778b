"""Tests for the strict value parsers and the path and time expressions."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest

from shelflife.functions import clock, paths, values
from shelflife.session import create_local_df


def evaluate(spark, build_expr, inputs: list) -> dict:
    df = create_local_df(spark, [(text,) for text in inputs], "text string").selectExpr(
        "text", build_expr("text")
    )
    return dict(zip(*(column.to_pylist() for column in df.toArrow().columns)))


PARSER_CASES = {
    values.as_number: {
        "202601": 202601,
        "007": 7,
        "2147483647": 2147483647,
        **dict.fromkeys(["2147483648", "-1", "+1", " 1", "1\n", "1.0", "１", "", None]),
    },
    values.as_date: {
        "2024-02-29": date(2024, 2, 29),
        "20240229": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-0229", "202402-29", "2024-2-9", "2024-02-29 "]
        ),
        **dict.fromkeys(["202640", "00000101", None]),
    },
    values.as_iso_date: {
        "2026-03-18": date(2026, 3, 18),
        **dict.fromkeys(["20260318", "2026-03-18T00:00", "2026"]),
    },
    values.as_catalog_time: {
        "Mon Jan 05 14:03:09 UTC 2026": datetime(2026, 1, 5, 14, 3, 9, tzinfo=UTC),
        "Sun Dec 31 23:59:59 UTC 2025": datetime(2025, 12, 31, 23, 59, 59, tzinfo=UTC),
        "Mon Jan 05 14:03:09 CET 2026": None,
        "Mon Feb 30 14:03:09 UTC 2026": None,
        "Mon Jan 05 24:00:00 UTC 2026": None,
        "Mon Jan 05 23:59:60 UTC 2026": None,
        "Mon jan 05 14:03:09 UTC 2026": None,
        "Mon Jan 5 14:03:09 UTC 2026": None,
    },
    values.unescaped: {
        "a%2Fb%3a": "a/b:",
        "%252F": "%2F",
        "a+b%": "a+b%",
        "%zz%4": "%zz%4",
        "%E9": "é",
        "%00": "\0",
    },
    paths.directory_of: {
        "a/b/c": "a/b/",
        "a/b/": "a/b/",
        "c": "",
        "é😀/ü": "é😀/",
        "a//": "a//",
        "": "",
    },
    paths.bucket_folder: {
        "gs://b/x//": "gs://b/x",
        "gs://b//x": "gs://b//x",
        **dict.fromkeys(
            ["gs://b", "gs://b/", "gs://b//", "gs:///x", "hdfs://b/x", "GS://b/x", None]
        ),
    },
    paths.dataset_root: {
        "gs://b/x/y/week=1/store=2/": "gs://b/x/y",
        "gs://b/x/scores_202601/": "gs://b/x",
        "gs://b/x/2026/03/": "gs://b/x",
        "gs://b/x/v1/": "gs://b/x/v1",
    },
}


@pytest.mark.parametrize(
    "function", PARSER_CASES, ids=lambda function: function.__name__
)
def test_parsers_return_exact_value_or_null(spark, function):
    assert (
        evaluate(spark, function, list(PARSER_CASES[function]))
        == PARSER_CASES[function]
    )


def test_strip_prefix_uses_byte_length(spark):
    expected = {"é😀/ü/x": "ü/x", "é😀/": "", "é": "", None: None}
    assert (
        evaluate(
            spark,
            lambda column: paths.strip_prefix(column, "'é😀'", "'/'"),
            list(expected),
        )
        == expected
    )


def test_ceil_days_between_rounds_up_partial_days(spark):
    expected = {
        "2026-01-03 00:00:00Z": 1,
        "2026-01-03 00:00:00.000001Z": 2,
        "2025-12-31 12:00:00Z": -1,
        None: None,
    }
    start = clock.timestamp_literal(datetime(2026, 1, 2))
    assert (
        evaluate(
            spark,
            lambda column: clock.ceil_days_between(start, f"timestamp({column})"),
            list(expected),
        )
        == expected
    )


def test_iso_week_handles_year_boundaries(spark):
    expected = {"2026-01-01": 202601, "2027-01-01": 202653, "2024-12-30": 202501}
    assert (
        evaluate(
            spark, lambda column: values.iso_week(f"date({column})"), list(expected)
        )
        == expected
    )


def test_date_and_hour_truncation_uses_utc(spark):
    timestamps = ["2026-03-18 23:59:59Z", "1969-12-31 23:30:00Z"]
    days = evaluate(
        spark, lambda column: clock.utc_date(f"timestamp({column})"), timestamps
    )
    hours = evaluate(
        spark, lambda column: clock.utc_hour(f"timestamp({column})"), timestamps
    )
    assert list(days.values()) == [date(2026, 3, 18), date(1969, 12, 31)]
    assert list(hours.values()) == [
        datetime(2026, 3, 18, 23, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]


def test_run_stamp_uses_utc_date():
    assert (
        clock.run_stamp(datetime(2026, 3, 19, 1, tzinfo=timezone(timedelta(hours=5))))
        == "260318"
    )
    assert clock.run_stamp(datetime(2026, 1, 2)) == "260102"
