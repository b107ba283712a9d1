"""Tests for string parsing and calendar functions. The malformed inputs are synthetic."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest

from coldlane.functions import dates, decimals, parsing


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Assert an expression's result per ``value``, in both SQL modes and an unusual time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")

    def assert_column_values(column, expected: dict):
        df = session.createDataFrame(pa.table({"value": list(expected)}))
        assert dict(df.select("value", column).collect()) == expected

    return assert_column_values


def test_parse_number(check):
    valid = {
        " 12.5 ": "12.5",
        "+3": "3",
        "-.5": "-0.5",
        "7.": "7",
        "007": "7",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "1." + "4" * 60: "1.444444",
        "999999999999.999999": "999999999999.999999",
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "1e3",
        "$1",
        "1,5",
        "1.2.3",
        "1 2",
        "\t1",
        "1\n",
        "NaN",
        "٣",
    ]
    too_large = ["1000000000000", "999999999999.9999995", "9" * 60]
    expected = {text: Decimal(number) for text, number in valid.items()}
    column = parsing.parse_number("value", decimals.PRICE)
    check(column, expected | dict.fromkeys(invalid + too_large))


def test_parse_money_strips_sign_and_formatting(check):
    expected = {
        "-$1,234.50": Decimal("1234.5"),
        "($90.00)": Decimal(90),
        "USD 0.00005": Decimal("0.0001"),
        **dict.fromkeys([None, "", "$ -", "TBD", "n.a.", ".", "2.450.00", "9" * 15]),
    }
    check(parsing.parse_money("value", decimals.FREIGHT), expected)


def test_parse_date(check):
    expected = {
        " 2024-3-5 ": date(2024, 3, 5),
        "2024-02-29 any\ntext": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
        **dict.fromkeys(
            [None, "", "2024", "2024-3", "2023-02-29", "0000-01-01", "3/5/2024"]
        ),
        **dict.fromkeys(
            ["2024-03-05T10:00", "2024-03-05\n", "12024-03-05", "2024-003-05"]
        ),
    }
    check(parsing.parse_date("value"), expected)


def test_parse_timestamp_date(check):
    expected = {
        " 1/5/2024 7:03 ": date(2024, 1, 5),
        "02/29/2024 23:59": date(2024, 2, 29),
        "12/30/2011 12:00": date(2011, 12, 30),
        **dict.fromkeys([None, "", "1/5/2024", "1/5/2024 7:03:00", "2024-01-05 07:03"]),
        **dict.fromkeys(
            ["1/5/24 7:03", "2/30/2024 1:00", "13/1/2024 1:00", "1/5/2024 24:00"]
        ),
        **dict.fromkeys(
            ["1/5/2024 7:60", "1/5/2024 7:3", "1/5/2024  7:03", "1/5/2024 7:03\n"]
        ),
    }
    check(parsing.parse_timestamp_date("value"), expected)


def generate_typos(*texts: str) -> set[str]:
    """Return random variants of each text with up to two characters deleted, replaced or added."""
    rng = random.Random(6)
    variants = set()
    for text in texts * 1500:
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            typo = rng.choice(["", *"0123456789 +-./:eE,\n"])
            text = text[:position] + typo + text[position + rng.randint(0, 1) :]
        variants.add(text)
    return variants


def test_parse_number_matches_python_on_fuzzed_input(check):
    def reference_parse(text):
        text = text.strip(" ")
        digits = text[1:] if text.startswith(("+", "-")) else text
        if not digits.replace(".", "", 1).isdigit():
            return None
        number = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return number if abs(number) < 10**6 else None

    texts = generate_typos("-12.34565", "999999.9999", "5")
    check(
        parsing.parse_number("value", decimals.WEIGHT),
        {text: reference_parse(text) for text in texts},
    )


def test_parse_timestamp_date_matches_python_on_fuzzed_input(check):
    def reference_parse(text):
        text = text.strip(" ")
        if text.count(" ") != 1 or "\n" in text or text[-3] != ":":
            return None
        try:
            return datetime.strptime(text, "%m/%d/%Y %H:%M").date()
        except ValueError:
            return None

    texts = generate_typos("2/29/2024 7:03", "12/31/1000 23:59")
    check(
        parsing.parse_timestamp_date("value"),
        {text: reference_parse(text) for text in texts},
    )


def test_parse_serial_date_rounds_half_to_even(check):
    expected = {
        45000.25: date(2023, 3, 15),
        45000.75: date(2023, 3, 16),
        45000.5: date(2023, 3, 15),
        45001.5: date(2023, 3, 17),
        -693593.0: date.min,
        2958465.0: date.max,
        **dict.fromkeys([None, -693594.0, 2958466.0, 1e300, float("inf")]),
    }
    check(parsing.parse_serial_date("value"), expected)


def test_parse_month_list(check):
    expected = {
        "Oct, nov ,OCT": [10, 11],
        "October,Jan": [1],
        "all year": [],
        "": [],
        None: [],
    }
    check(dates.parse_month_list("value"), expected)


@pytest.mark.parametrize(
    ("start_month", "month", "expected"),
    [
        (10, 9, (2024, 4, 12)),
        (10, 10, (2025, 1, 1)),
        (10, 1, (2024, 2, 4)),
        (1, 1, (2024, 1, 1)),
        (1, 12, (2024, 4, 12)),
        (2, 2, (2025, 1, 1)),
    ],
)
def test_fiscal_year_is_labelled_by_end_year(spark, start_month, month, expected):
    df = spark.sql(f"SELECT 2024 AS calendar_year, {month} AS calendar_month")
    assert tuple(df.select(*dates.fiscal_columns(start_month)).first()) == expected


def test_amount_arithmetic_preserves_ten_decimal_places(spark):
    df = spark.sql(
        f"SELECT CAST(0.0000000001 AS {decimals.AMOUNT}) AS tiny,"
        f" CAST(5 AS {decimals.FREIGHT_TOTAL}) AS five"
    )
    results = df.select(
        decimals.add_amounts("tiny", "five"),
        decimals.subtract_amounts("five", "tiny"),
        decimals.add_amounts("NULL", "five"),
        decimals.add_amounts("NULL", "NULL"),
    )
    assert tuple(results.first()) == (
        Decimal("5.0000000001"),
        Decimal("4.9999999999"),
        5,
        None,
    )
