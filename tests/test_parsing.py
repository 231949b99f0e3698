"""Test number and timestamp parsing for till exports. The malformed values are synthetic."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tendertill.functions import parsing
from tendertill.runtime import create_local_dataframe, settings
from tests.support import assert_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def assert_parses(parser, cases):
        df = create_local_dataframe(
            spark, [(text,) for text in cases], "text string"
        ).repartition(1)
        assert_rows(df.withColumn("value", parser(F.col("text"))), list(cases.items()))

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_parses


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_to_decimal_rounds_half_away_from_zero_and_returns_null_if_invalid(check):
    valid = {
        " 1.005\t": "1.01",
        "-1.005": "-1.01",
        "+.5": "0.5",
        "5.": "5",
        "1.5E2": "150",
        "9999999999.99": "9999999999.99",
        "0" * 50 + "7": "7",
        "0e999": "0",
        "1e-999999999999": "0",
        "\N{NO-BREAK SPACE}2\r\n": "2",
    }
    invalid = [
        None,
        "",
        ".",
        "n/a",
        "12,50",
        "1 2",
        "NaN",
        "1d",
        "0x1F",
        "٣",
        "1e",
        "--1",
    ]
    out_of_range = ["9999999999.995", "1e10", "1e999999999999", "9" * 60]
    check(
        lambda text: parsing.to_decimal(text, "decimal(12,2)"),
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid + out_of_range),
    )


def test_to_whole_number_accepts_integral_values_and_rejects_fractions(check):
    valid = {
        "3": 3,
        "03": 3,
        "3.0": 3,
        " -30 ": -30,
        "25e2": 2500,
        "300e-2": 3,
        "0.0": 0,
    }
    invalid = [None, "x", "3.5", "0.4", "3." + "0" * 45 + "1", "1e-99999", str(2**63)]
    check(
        parsing.to_whole_number,
        valid | {str(2**63 - 1): 2**63 - 1} | dict.fromkeys(invalid),
    )


def test_to_instant_detects_format_per_value_and_parses_as_utc(check):
    equivalent_timestamps = [
        "2024-02-03T19:03:51",
        "2024-02-03 19:03:51",
        "\t03-02-2024 19:03:51 ",
        "1706987031",
    ]
    invalid = [
        None,
        "--:--",
        "2024-02-30T10:00:00",
        "2024-02-03T24:00:00",
        "2024-02-03 10:00:60",
        "0000-01-01 00:00:00",
        "03-02-2024T19:03:51",
        "2024-02-03T19:03:51Z",
        "2024-2-3 19:03:51",
        "2024-02-03",
        "1718000000000",
        "9223372036.5",
    ]
    epochs = {
        "1.2345678": parse_utc("1970-01-01 00:00:01.234567"),
        "-1.5e0": parse_utc("1969-12-31 23:59:58.500"),
        "9223372036": parse_utc("2262-04-11 23:47:16"),
    }
    check(
        parsing.to_instant,
        dict.fromkeys(equivalent_timestamps, parse_utc("2024-02-03 19:03:51"))
        | epochs
        | dict.fromkeys(invalid),
    )


def test_trim_removes_only_leading_and_trailing_whitespace(check):
    check(
        parsing.trim,
        {"\t P 1\n2\r\n": "P 1\n2", "  ": "", "": "", "x": "x", None: None},
    )
