"""Test rounding and the parsing of numbers, currency amounts, dates and periods."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, struct

from salesmix.functions import dates, numbers


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, cases: dict, data_type: str = "string") -> dict:
        input_df = session.createDataFrame(
            [(value,) for value in cases], f"cell {data_type}"
        ).coalesce(1)
        return dict(input_df.select("cell", expression).collect())

    return evaluate_expression


def test_parse_number(evaluate):
    valid = {
        "3": 3.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "4.": 4.0,
        "1E3": 1000.0,
        "2e-1": 0.2,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e",
        "1e",
        "1 2",
        "1,5",
        "--1",
        "20%",
        "$5",
        "5d",
        "5f",
        "0x1p3",
    ]
    non_finite = ["NaN", "inf", "Infinity", "1e999", "-1e999"]
    cases = valid | dict.fromkeys([*invalid, *non_finite, "5\n", "\t5", "٣"])
    assert evaluate(numbers.parse_number("cell"), cases) == cases


def test_parse_money(evaluate):
    valid = {
        "$1,040.00": 1040.0,
        "£12.50": 12.5,
        "-$8.00": -8.0,
        "12,50": 1250.0,
        " $ 7 ": 7.0,
    }
    cases = valid | dict.fromkeys(
        ["$", ",", "€12,50", "EUR 5", "CDN$ 9.99", "($5.00)", "N/A", None]
    )
    assert evaluate(numbers.parse_money("cell"), cases) == cases


def test_parse_integer_truncates_toward_zero_and_returns_null_on_overflow(evaluate):
    cases = {
        "2019.0": 2019,
        "2.9": 2,
        "-1.5": -1,
        "1e2": 100,
        "2147483648": None,
        "x": None,
    }
    assert evaluate(numbers.parse_integer("cell"), cases) == cases
    bigint_cases = {
        "9007199254740993": 9007199254740993,
        "9223372036854775808": None,
        "1e30": None,
    }
    assert (
        evaluate(numbers.parse_integer("cell", "bigint"), bigint_cases) == bigint_cases
    )


def test_parse_date(evaluate):
    valid = [
        "2019-01-05",
        " 2019-1-5 ",
        "2019-01-05 13:22",
        "2019-01-05T23:30:00-08:00",
    ]
    valid += [
        "1/5/2019",
        "01/05/2019",
        "1/5/2019 13:22",
        "1/5/2019T9",
        "2019-01-05 what\never",
    ]
    invalid = [
        None,
        "",
        "2019",
        "2019-01",
        "2019-01 5",
        "2019-02-30",
        "25/01/2019",
        "1/5/19",
        "43470",
    ]
    invalid += [
        "2019-01-055",
        "2019-01-05Z",
        "2019-01-05\n",
        "0000-01-01",
        "+019-01-05",
        "1/5/20190",
    ]
    cases = dict.fromkeys(valid, date(2019, 1, 5)) | dict.fromkeys(invalid)
    cases["2/29/2020"] = date(2020, 2, 29)
    assert evaluate(dates.parse_date("cell"), cases) == cases


def test_date_from_parts(evaluate):
    cases = {(2020, " fEBRUARY ", 29): date(2020, 2, 29), (1, "May", 1): date(1, 5, 1)}
    cases |= dict.fromkeys([(2019, "February", 29), (2019, "Sept", 1), (2019, "7", 1)])
    cases |= dict.fromkeys(
        [(0, "May", 1), (10000, "May", 1), (2019, "May", 0), (None, None, None)]
    )
    date_expr = dates.date_from_parts(col("cell.y"), col("cell.m"), col("cell.d"))
    assert evaluate(date_expr, cases, "struct<y: int, m: string, d: int>") == cases


def test_parse_month_from_filename(evaluate):
    cases = {
        f"{name} 1999": date(1999, n, 1)
        for n, name in enumerate(dates.MONTH_NAMES, start=1)
    }
    cases |= {
        "INVENTORY a+b 2024 MAY s00017.csv": date(2024, 5, 1),
        "INVENTORY dismayed June 12019 20201 x2018x 2017.csv": date(2018, 5, 1),
        "INVENTORY 2019-02.csv": None,
        "INVENTORY February '19.csv": None,
        "INVENTORY Feb 2019.csv": None,
    }
    assert evaluate(dates.parse_month_from_filename("cell"), cases) == cases


def test_report_labels(evaluate):
    cases = {
        date(2019, 2, 3): ("February", "02/03/2019"),
        date(987, 12, 31): ("December", "12/31/0987"),
        None: (None, None),
    }
    labels = struct(dates.month_name("cell"), dates.report_date("cell"))
    assert evaluate(labels, cases, "date") == cases


def test_round_half_even_tolerates_floating_point_error(evaluate):
    cases = {0.5: 0, 1.5: 2, 20.5: 20, -2.5: -2, -3.5: -4, -0.2: 0, None: None}
    cases |= {1.499999: 2, 2.500001: 2, 1.4999: 1, 2.5001: 3}
    rounded = evaluate(numbers.round_half_even("cell"), cases, "double")
    assert rounded == cases
    assert math.copysign(1, rounded[-0.2]) == 1
