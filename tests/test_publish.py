"""Tests for full pipeline runs, report writers, default limits and the CLI."""

from __future__ import annotations

import csv
import itertools
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesmix import cli
from salesmix.plans import default_limits
from salesmix.plans.flow import SalesPipeline
from salesmix.queries import quality, streams
from salesmix.schemas import InputError
from salesmix.sinks.reports import read_report, write_report
from tests import builders
from tests.builders import EXAMPLE_TABLES
from tests.compare import assert_same_rows, collect_sorted_rows

AUDIT_TABLES = [
    "orders_missing_price",
    "orders_missing_unit_price",
    "orders_missing_limit",
    "unmapped_asins",
    "skus_missing_product",
    "stockout_files_without_period",
]


def read_csv_files(folder: Path) -> list[list[list[str]]]:
    tables = []
    for path in folder.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            tables.append(list(csv.reader(csv_file)))
    return tables


@pytest.mark.parametrize("query", [streams.stream_daily_sales])
def test_query_raises_on_missing_column(spark, tmp_path, query):
    builders.write_tables(tmp_path, EXAMPLE_TABLES)
    (parquet_file,) = (tmp_path / "order_lines.parquet").iterdir()
    pq.write_table(
        pq.read_table(parquet_file).drop_columns(["sales_channel"]), parquet_file
    )
    with pytest.raises(InputError, match="order_lines lacks the columns sales_channel"):
        query(spark, str(tmp_path))


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["publish-tables", "--tables", str(tmp_path), "--output", f"{tmp_path}/o"]
        )
        == 2
    )
    assert "order_lines was not found" in capsys.readouterr().err


def test_csv_round_trips_strings_and_overwrites_existing_files(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "#1",
        "null",
    ]
    values += ["two\nlines", "dos\r\nlines", "mac\rlines", "ends\r", "\n"]
    values += ["茶碗 \U0001f600", "\t", "a\0b"]
    rows = [(brand, 0.1 + 0.2, sku) for brand in values for sku in values]
    report = spark.createDataFrame(rows, "brand string, unit_price double, sku string")
    (tmp_path / "stale.csv").write_text("Brand,Price/Qty,Cin7\nold,1,old\n")

    assert write_report(report, str(tmp_path), "csv").row_count == len(rows)
    reloaded = read_report(spark, str(tmp_path), report.schema, "csv")
    assert collect_sorted_rows(reloaded) == collect_sorted_rows(rows)
    assert (reloaded.count(), reloaded.filter("sku = ''").count()) == (
        len(rows),
        len(values),
    )
    written = read_csv_files(tmp_path)
    assert {tuple(table[0]) for table in written} == {("Brand", "Price/Qty", "Cin7")}
    expected_csv_rows = [
        (brand or "", repr(price), sku or "") for brand, price, sku in rows
    ]
    assert_same_rows([row for table in written for row in table[1:]], expected_csv_rows)


def test_year_partitioned_report_keeps_columns_and_drops_stale_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for years in ([2017, 2018], [2018, 2019]):
        report = session.createDataFrame(
            [(year, 1.5) for year in years], "year int, qty double"
        )
        assert write_report(report, str(tmp_path), "parquet-by-year", "qty").total == 3
    assert sorted(path.name for path in tmp_path.glob("year=*")) == [
        "year=2018",
        "year=2019",
    ]
    assert_same_rows(
        read_report(session, str(tmp_path), report.schema, "parquet-by-year"), report
    )


def test_empty_csv_report_has_header(spark, tmp_path):
    report = spark.createDataFrame([], "sku string, qty double")
    assert not write_report(report, str(tmp_path), "csv")
    assert read_csv_files(tmp_path) == [[["Cin7", "Qty"]]]


def test_quarantine_overwrites_previous_output(spark, example_dir, messy_dir, tmp_path):
    counts = quality.unusable_input_rows(spark, messy_dir, str(tmp_path)).filter(
        "status <> 'ok'"
    )
    quarantined = spark.read.parquet(str(tmp_path))
    assert_same_rows(quarantined.groupBy("table_name", "status").count(), counts)
    assert not quarantined.filter("""record LIKE '%"limit_month":"Sept"%'""").isEmpty()
    quality.orders_missing_price(spark, example_dir, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 2


@pytest.mark.parametrize(
    "start, end, months",
    [
        (date(2017, 1, 1), date(2020, 1, 31), 37),
        (date(2017, 1, 1), date(2020, 1, 1), 36),
        (date(2019, 1, 31), date(2019, 3, 30), 2),
        (date(2017, 1, 1), date(2017, 1, 1), 0),
        (date(2018, 1, 1), date(2017, 1, 2), 0),
    ],
)
def test_default_limits_exclude_end_date_and_load_in_pipeline(
    spark, tmp_path, start, end, months
):
    product_map = builders.make_df(spark, "product_map", EXAMPLE_TABLES["product_map"])
    defaults = default_limits.DefaultLimits(start, end, 10, 0.5)
    destination = f"{tmp_path}/liquidation_limits.parquet"
    written = default_limits.refresh_limits(product_map, destination, defaults)
    assert (written.row_count, bool(written)) == (2 * months, months > 0)
    limits = SalesPipeline.from_folder(spark, str(tmp_path)).price_limits
    assert_same_rows(limits.select("price_limit"), [(5.0,)] * 2 * months)
