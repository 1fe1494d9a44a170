"""Builders for small input tables and files. All data in this module is synthetic."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from salesmix.plans.flow import AttributionRules, SalesPipeline
from salesmix.schemas import EXPORT_TABLES, SHEET_TABLES, TABLE_COLUMNS, table_schema

EXPORTED_AT = datetime(2019, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def order_row(
    day, asin, price, qty=1.0, marketplace="US", channel="Amazon US", **overrides
) -> tuple:
    fields = dict(
        order_date=day,
        marketplace=marketplace,
        asin=asin,
        price=price,
        qty=qty,
        refunded="No",
        sales_channel=channel,
        customer_pays=price,
        file_name="ORDERS.csv",
        exported_at=EXPORTED_AT,
    )
    return tuple((fields | overrides).values())


def ppc_row(
    day,
    asin,
    count,
    marketplace="US",
    file_name="SALESPERDAY.xlsx",
    exported_at=EXPORTED_AT,
) -> tuple:
    return (
        date.fromisoformat(day),
        None,
        None,
        None,
        marketplace,
        asin,
        count,
        file_name,
        exported_at,
    )


def stockout_row(file_name, asin, days, marketplace="US") -> tuple:
    return marketplace, asin, days, None, file_name, EXPORTED_AT


# Example data for one seller, small enough to verify every value by hand.
EXAMPLE_TABLES = {
    "order_lines": [
        order_row("2019-01-05", "a1", "$40.00", 2),
        order_row("2019-01-05", "a2", "$15.00"),
        order_row("2019-01-06", "a1", "$98.50", 5, channel=None),
        order_row("2019-01-05", "b1", "$60.00", 2),
        order_row("2019-02-03", "a1", "$41.00", 2),
        order_row("2019-02-03", "b1", "$20.00", 2),
        order_row("2019-01-07", "a1", "£1,000.00", 50, "UK", "Amazon UK"),
        order_row("2019-02-07", "a1", "£200.00", 10, "UK", "Amazon UK"),
        order_row("2019-01-08", "a1", "$10.00", channel="Non-Amazon"),
        order_row("2019-01-09", "zz", "$20.00"),
        order_row("2019-01-09", "c1", "$20.00"),
        order_row("2019-01-09", "a1", None, customer_pays="$20.00"),
        order_row("2019-01-09", "a1", "$0.00", 0),
        order_row("2019-01-09", "a1", "$20.00", customer_pays=None),
    ],
    "ppc_lines": [
        ppc_row("2019-01-05", "a1", 1),
        ppc_row("2019-01-05", "a1", 1),
        ppc_row("2019-01-05", "a2", 1),
        ppc_row("2019-01-05", "b1", 1),
        ppc_row("2019-02-03", "a1", 3),
        ppc_row("2019-02-03", "a1", 5),
        ppc_row("2019-02-07", "a1", 4, "UK"),
    ],
    "stockout_lines": [
        stockout_row("INVENTORY US January 2019 a.csv", "a1", 5),
        stockout_row("INVENTORY US January 2019 a.csv", "a2", 1),
        stockout_row("INVENTORY US january 2019 b.csv", "a1", 3),
    ],
    "asin_map": [("a1", "A"), ("a2", "A"), ("b1", "B"), ("c1", "C")],
    "product_map": [
        (1, "A", "Acme", "Mugs"),
        (2, "B", "Acme", "Mugs"),
        (3, "A", "Other", "Cups"),
    ],
    "liquidation_limits": [
        *((sku, "2019", "January", "20", "0.25") for sku in "ABC"),
        ("A", "2019", "February", "20", "0.25"),
    ],
    "promotion_history": [
        ("A", "US", "2019", "January", "6", "1", "5"),
        ("A", "US", "2019", "January", "20", "3", "7"),
    ],
    "shopify_history": [
        ("A", "US", "2019", "January", "10", "1", "10"),
        ("A", "US", "2019", "January", "11", "3", "30"),
    ],
    "wholesale_history": [("B", "US", "2019", "February", "1", "100", "8")] * 2,
}

# Expected summary: sales type, channel, SKU, country, month, units, stock-out days, price, revenue.
EXAMPLE_SUMMARY = [
    ("Liquidations", "Amazon", "A", "US", "January", 1, 3, 15, 15),
    ("Promotions", "Amazon", "A", "US", "January", 4, 3, 6, 24),
    ("Non-Amazon", "Amazon", "A", "US", "January", 1, 3, 10, 10),
    ("PPC", "Amazon", "A", "UK", "January", 0, 0, 20, 0),
    ("PPC", "Amazon", "A", "UK", "February", 4, 0, 20, 80),
    ("PPC", "Amazon", "A", "US", "January", 2, 3, 19, 38),
    ("PPC", "Amazon", "A", "US", "February", 5, 0, 20, 100),
    ("PPC", "Amazon", "B", "US", "January", 0, 0, 30, 0),
    ("PPC", "Amazon", "B", "US", "February", 3, 0, 10, 30),
    ("Organic", "Amazon", "A", "UK", "January", 0, 0, 20, 0),
    ("Organic", "Amazon", "A", "UK", "February", 6, 0, 20, 120),
    ("Organic", "Amazon", "A", "US", "January", 4, 3, 19, 76),
    ("Organic", "Amazon", "A", "US", "February", -3, 0, 20, -60),
    ("Organic", "Amazon", "B", "US", "January", 2, 0, 30, 60),
    ("Organic", "Amazon", "B", "US", "February", -1, 0, 10, -10),
    ("Shopify", "Non-Amazon", "A", "US", "January", 4, 3, 20, 80),
    ("Wholesale", "Non-Amazon", "B", "US", "February", 100, 0, 8, 800),
]


def select_summary_columns(summary: DataFrame) -> DataFrame:
    """Select the summary columns that appear in `EXAMPLE_SUMMARY`."""
    key_cols = ["sales_type", "sales_channel", "sku", "country", "month"]
    return summary.select(
        *key_cols, "sales_qty", "out_of_stock_days", "avg_sale_price", "revenue"
    )


def make_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_COLUMNS[table].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_rows(folder: str | Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a table under `folder` as a new Parquet file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(folder: str | Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the given tables, plus an empty table for each of the nine inputs not provided."""
    for table in {*EXPORT_TABLES, *SHEET_TABLES, *tables}:
        append_rows(folder, table, tables.get(table, ()))
    return str(folder)


def make_df(spark: SparkSession, table: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table_schema(table))


def make_pipeline(
    spark: SparkSession, rules: AttributionRules = AttributionRules(), **tables
) -> SalesPipeline:
    """Build a pipeline from rows keyed by table name. Omitted tables are empty."""
    names = EXPORT_TABLES + SHEET_TABLES
    return SalesPipeline(
        spark, {n: make_df(spark, n, tables.get(n, ())) for n in names}, rules
    )


def make_files_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    return make_df(
        spark,
        "export_files",
        [(name, EXPORTED_AT, data) for name, data in files.items()],
    )


def csv_bytes(rows: Iterable[Sequence], encoding: str = "latin-1", **dialect) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode(encoding)


def workbook_bytes(
    sheets: Mapping[str, Sequence[Sequence] | str],
    shared_strings: bool = True,
    settings: str = "",
) -> bytes:
    """Build an XLSX workbook from each sheet's rows or raw row XML. None cells are omitted."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, date):
            value = (value - date(1899, 12, 30)).days
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'

    def render_row(row_num: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_num}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_num}">{"".join(cells)}</row>'

    parts, sheets_xml, rels_xml = {}, "", ""
    # Number the parts in reverse so that the first sheet is not sheet1.xml.
    for part_id, (name, rows) in zip(range(len(sheets) + 1, 1, -1), sheets.items()):
        body = (
            rows
            if isinstance(rows, str)
            else "".join(render_row(*r) for r in enumerate(rows, start=1))
        )
        target = f"worksheets/sheet{part_id}.xml"
        parts[target] = (
            f'<worksheet xmlns="{main_ns}"><sheetData>{body}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{part_id}" r:id="r{part_id}"/>'
        )
        rels_xml += f'<Relationship Id="r{part_id}" Type="{rels_ns}/worksheet" Target="{target}"/>'
    if strings:
        parts["strings.xml"] = f'<sst xmlns="{main_ns}">{"".join(strings)}</sst>'
        rels_xml += f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/strings.xml"/>'
    parts["workbook.xml"] = (
        f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}">'
        f"{settings}<sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()
