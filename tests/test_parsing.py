"""Parsers convert raw strings to typed values and return null for invalid input."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tillbook.functions import arithmetic, parsing
from tillbook.operators.frames import create_literal_df

NOON = datetime(2025, 3, 1, 12)

CASES = {
    parsing.as_text: {
        " a b\t\r\n": "a b",
        "\u00a0\u2003a\u3000\u0085": "a",
        "  ": "",
        "a\u00a0": "a",
        "\u00e0": "\u00e0",
        "\u200ba": "\u200ba",
        None: None,
    },
    parsing.as_lower: {"TÜLLE ": "tülle"},
    parsing.as_upper: {" café": "CAFÉ"},
    parsing.as_time: {
        "2025-03-01T12:00:00Z": NOON,
        " 2025-03-01 12:00:00\n": NOON,
        "2025-03-01T17:30:00+05:30": NOON,
        "2025-03-01T07:00:00-0500": NOON,
        "2025-03-01T12:00Z": NOON,
        "2025-03-01T12:00:00.25Z": NOON.replace(microsecond=250_000),
        "2025-03-01": NOON.replace(hour=0),
        **dict.fromkeys(
            [
                "2025-02-30T00:00:00",
                "2025-03-01T25:00:00",
                "2025",
                "2025-3-1",
                "12:00:00",
                "now",
                "",
            ]
        ),
        "2025-03-01 12:00:00 Europe/Paris": None,
    },
    parsing.as_date: {
        "2024-02-29": date(2024, 2, 29),
        "2025-03-01T23:30:00-05:00": date(2025, 3, 1),
        **dict.fromkeys(
            ["2025-02-29", "2025-03-01Tlate", "2025-03-01T99:00:00", "01/03/2025"]
        ),
    },
    parsing.as_number: {
        "-1.5": -1.5,
        "+.5e1": 5.0,
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "1d", "0x10", "12,40", "٣", "1 000"]
        ),
    },
    parsing.as_money: {
        "1.005": Decimal("1.01"),
        "-2.345": Decimal("-2.35"),
        "-0.004": Decimal("0.00"),
        "1005e-3": Decimal("1.01"),
        "999999999999.99": Decimal("999999999999.99"),
        "1e-999999999": Decimal("0.00"),
        "0e99": Decimal("0.00"),
        **dict.fromkeys(["999999999999.995", "1e999999999", "n/a", ".", "-"]),
    },
    parsing.as_whole_number: {
        "2.0": 2,
        "+3": 3,
        "25e1": 250,
        "9007199254740993.0": 9007199254740993,
        **dict.fromkeys(["2.5", "1.000000000000000001", "9223372036854775808", "two"]),
    },
}


@pytest.mark.parametrize("parser", CASES, ids=lambda parser: parser.__name__)
def test_parser(spark, parser):
    raw_df = create_literal_df(
        spark, [{"raw": text} for text in CASES[parser]], "raw STRING"
    )
    assert (
        dict(raw_df.selectExpr("raw", parser(parsing.trim_whitespace("raw"))).collect())
        == CASES[parser]
    )


def test_quoted_string_literal_round_trips(spark):
    text = 'it\'s \\n\n"${spark.app.name}" -- /*'
    assert spark.range(1).selectExpr(parsing.quoted(text)).first()[0] == text


def test_ratios_round_half_away_from_zero(spark):
    ratios_df = spark.range(1).selectExpr(
        arithmetic.rounded_ratio("1", "32"),
        arithmetic.rounded_ratio("-2.01", "2", digits=2),
        arithmetic.rounded_ratio("1", "0"),
        arithmetic.rate("1", "0"),
    )
    assert tuple(ratios_df.first()) == (Decimal("0.0313"), Decimal("-1.01"), None, 0)
