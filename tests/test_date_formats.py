"""Test date parsing with declared formats. Inputs are synthetic, many deliberately malformed."""

from __future__ import annotations

from datetime import date

import pytest

from salesmix.functions import dates
from salesmix.queries import cleaning
from salesmix.session import materialize
from tests.builders import order_row, write_tables
from tests.compare import assert_same_rows

FORMATS = (*cleaning.MORE_DATE_FORMATS, "yyyy-d-M", "d$M.yyyy", "M/d/yyyy")
EXPECTED_DATE = date(2019, 1, 25)
VALID_DATES_BY_FORMAT = {
    "yyyy-M-d": [
        " 2019-1-25 ",
        "2019-01-25T",
        "2019-01-25T23:30-08:00",
        "2019-01-25 what\never",
    ],
    "M/d/yyyy": [
        "1/25/2019",
        "01/25/2019 $1 \\",
        "1/25/2019T9\n",
        "1/25/2019 2/26/2020",
    ],
    "d/M/yyyy": ["25/01/2019", "25/1/2019 13:22"],
    "yyyy/M/d": ["2019/1/25 é"],
    "MMM d, yyyy": ["jan 25, 2019", "JANUARY 25, 2019 9:00"],
    "d MMM yyyy": ["25 Jan 2019T"],
    "yyyy-d-M": ["2019-25-01"],
    "d$M.yyyy": ["25$1.2019"],
}
UNPARSEABLE_DATES = [
    None,
    "",
    "43511",
    "2019-01",
    "2019-02-30",
    "0000-01-25",
    "+019-01-25",
    "2019-01-255",
]
UNPARSEABLE_DATES += [
    "2019-01-25\n",
    "\t2019-01-25",
    "13/13/2019",
    "1/25/20190",
    "0/1/2019",
    "Janu 25, 2019",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_uses_first_format_that_yields_valid_date(spark, tmp_path, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = [
        (value, EXPECTED_DATE, fmt)
        for fmt, values in VALID_DATES_BY_FORMAT.items()
        for value in values
    ]
    expected.append(("05/01/2019", date(2019, 5, 1), "M/d/yyyy"))
    lines = [
        order_row(value, value, "$20")
        for value in [*(row[0] for row in expected), *UNPARSEABLE_DATES]
    ]
    input_dir = write_tables(tmp_path, {"order_lines": lines * 2})
    quarantine_dir = f"{tmp_path}/out"
    parsed_df = cleaning.orders_in_declared_date_formats(
        session, input_dir, FORMATS, quarantine_dir
    )
    assert_same_rows(parsed_df.select("asin", "date", "date_format"), expected * 2)
    rejected_df = session.read.parquet(quarantine_dir).select(
        "order_date", "price", "reason"
    )
    assert_same_rows(
        rejected_df, [(value, "$20", "order_date") for value in UNPARSEABLE_DATES] * 2
    )


@pytest.mark.parametrize("field", ["date", "date_format"])
def test_numeric_format_uses_at_most_two_regexes(spark, field):
    input_df = spark.range(1).selectExpr("string(id) AS cell")
    parsed_df = input_df.select(
        dates.parse_date_with_format("cell", ("yyyy-M-d", "d/M/yyyy"))[field].alias(
            "read"
        )
    )
    plan = parsed_df._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("RLIKE"), plan.count("regexp_")) == (2, 1)


def test_generated_parsing_code_fits_jit_method_size_limit(
    spark, example_dir, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return materialize(df)

    monkeypatch.setattr(cleaning, "materialize", capture_plan_and_materialize)
    cleaning.orders_in_declared_date_formats(spark, example_dir)
    debug = getattr(spark._jvm, "org.apache.spark.sql.execution.debug.package")
    stages = debug.codegenStringSeq(plans[0])
    # HotSpot does not JIT-compile methods larger than 8,000 bytes; they stay interpreted.
    assert (
        max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        <= 8_000
    )
