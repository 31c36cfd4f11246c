"""Tests for type parsing, date arithmetic and random number generation."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, transform

from shoplore.functions import dates, draws
from shoplore.functions.csv_lines import split_fields, unquote
from shoplore.functions.parsing import parse_amount, parse_integer, parse_time
from tests.comparing import assert_rows_equal

# Synthetic export values, many of them intentionally malformed.
TIMESTAMP_CASES = {
    "2018-03-09 14:05:31": datetime(2018, 3, 9, 14, 5, 31),
    "  2018-03-09 14:05:31 ": datetime(2018, 3, 9, 14, 5, 31),
    "2018-03-09T14:05:31Z": datetime(2018, 3, 9, 14, 5, 31),
    "2018-03-09T23:05:31.5-03:00": datetime(2018, 3, 10, 2, 5, 31, 500_000),
    "2018-03-09 14:05:31.1234569": datetime(2018, 3, 9, 14, 5, 31, 123_456),
    "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    "2016-02-29": datetime(2016, 2, 29),
    # This hour falls in a DST gap in the session time zone.
    "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
    "2017-10-15": datetime(2017, 10, 15),
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            "2018",
            "now",
            "14:05:31",
            "09/03/2018 14:05",
            "2018-02-29",
            "２０１８-03-09",
        ]
    ),
    **dict.fromkeys(
        [
            "2018-03-09 24:00:00",
            "2018-03-09 14:05:60",
            "2018-13-01 10:00:00",
            "2018-03-09 14:05:31\n",
        ]
    ),
    **dict.fromkeys(["2018-03-09 14:05:31+25:00", "2018-03-09 14:05:31 soon"]),
}
AMOUNT_CASES = {
    **{
        "12.5": 12.5,
        " -3 ": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1.5E2": 150.0,
        "16777217": 16777216.0,
        "1e-60": 0.0,
    },
    **dict.fromkeys(
        [
            None,
            "",
            ".",
            "12,5",
            "$9",
            "NaN",
            "inf",
            "-Infinity",
            "1e39",
            "1f",
            "1d",
            "0x1p3",
            "٣",
            "1\t",
        ]
    ),
}
INTEGER_CASES = {
    **{"7": 7, " 007 ": 7, "+7": 7, "-2147483648": -(2**31)},
    **dict.fromkeys([None, "", "2147483648", "7.0", "1e2", "7L", "seven"]),
}
CSV_LINE_CASES = {
    "a,,c": ["a", "", "c"],
    ",": ["", ""],
    '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
    'a 5" screen,b': ['a 5" screen', "b"],
    f'"{"x" * 200_000}",b': ["x" * 200_000, "b"],
    **dict.fromkeys(['a,"open', '"a""']),
}


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


@pytest.mark.parametrize(
    "rule, cases",
    [
        (parse_time, TIMESTAMP_CASES),
        (parse_amount, AMOUNT_CASES),
        (parse_integer, INTEGER_CASES),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_accept_only_supported_formats(spark, configure, ansi, rule, cases):
    configure("spark.sql.ansi.enabled", ansi)
    assert_rows_equal(
        create_text_df(spark, cases).select("text", rule("text").alias("typed")),
        cases.items(),
    )


def test_split_fields_parses_csv_and_rejects_unclosed_quotes(spark):
    fields = transform(split_fields(col("text")), unquote)
    assert_rows_equal(
        create_text_df(spark, CSV_LINE_CASES).select("text", fields),
        CSV_LINE_CASES.items(),
    )


def test_date_functions_use_utc_instead_of_session_timezone(spark):
    timestamp = parse_time("text")
    date_columns = [
        dates.utc_date(timestamp),
        dates.hour_start(timestamp),
        dates.week_start(timestamp),
        dates.month_start(timestamp),
    ]
    assert_rows_equal(
        create_text_df(spark, ["2018-01-01 00:59:59", "1969-12-31 23:30:00"]).select(
            *date_columns, dates.PartitionGranularity.MONTH.of(timestamp)
        ),
        [
            (
                date(2018, 1, 1),
                datetime(2018, 1, 1),
                date(2018, 1, 1),
                date(2018, 1, 1),
                "2018-01",
            ),
            (
                date(1969, 12, 31),
                datetime(1969, 12, 31, 23),
                date(1969, 12, 29),
                date(1969, 12, 1),
                "1969-12",
            ),
        ],
    )


def test_random_draws_are_uniform_and_independent_across_salts(spark):
    digits = [
        draws.integer_between(draws.uniform(salt, 42, "id"), 1, 4)
        for salt in ("one", "other")
    ]
    joint_counts = spark.range(32_000).groupBy(digits).count().collect()
    assert {row[:2] for row in joint_counts} == {
        (x, y) for x in range(1, 5) for y in range(1, 5)
    }
    assert all(abs(row["count"] - 2000) < 4 * math.sqrt(2000) for row in joint_counts)
