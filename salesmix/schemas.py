"""Input table schemas, grouping keys and output labels."""

from __future__ import annotations

from collections.abc import Mapping

DAY_KEY = ["sku", "marketplace", "date"]
MONTH_KEY = ["sku", "marketplace", "month_start"]
SERIES_KEY = ["sku", "marketplace"]
PRODUCT_KEY = ["brand", "product_group"]
GROUP_KEY = ["marketplace", "month_start", "brand", "product_group"]

# Maps each of the summary's seven sales types to its column prefix in wide tables.
SALES_TYPES = {
    "Liquidations": "liquidations",
    "Promotions": "promotions",
    "Non-Amazon": "non_amazon",
    "PPC": "ppc",
    "Organic": "organic",
    "Shopify": "shopify",
    "Wholesale": "wholesale",
}

# Maps each manually maintained history table to its sales type. All of these tables are optional.
HISTORY_TABLES = {
    "promotion_history": "Promotions",
    "shopify_history": "Shopify",
    "wholesale_history": "Wholesale",
}
EXPORT_TABLES = ("order_lines", "ppc_lines", "stockout_lines")
SHEET_TABLES = ("product_map", "asin_map", "liquidation_limits", *HISTORY_TABLES)

_EXPORT_METADATA_COLUMNS = {"file_name": "string", "exported_at": "timestamp_ntz"}
_HISTORY_COLUMNS = dict.fromkeys(
    ("sku", "marketplace", "sale_year", "sale_month", "sale_day", "qty", "unit_price"),
    "string",
)

TABLE_COLUMNS: Mapping[str, Mapping[str, str]] = {
    "order_lines": {
        "order_date": "string",
        "marketplace": "string",
        "asin": "string",
        "price": "string",
        "qty": "double",
        "refunded": "string",
        "sales_channel": "string",
        "customer_pays": "string",
        **_EXPORT_METADATA_COLUMNS,
    },
    "ppc_lines": {
        "report_date": "date",
        "report_year": "int",
        "report_month": "string",
        "report_day": "int",
        "marketplace": "string",
        "asin": "string",
        "ppc_orders": "bigint",
        **_EXPORT_METADATA_COLUMNS,
    },
    "stockout_lines": {
        "marketplace": "string",
        "asin": "string",
        "out_of_stock_days": "bigint",
        "end_date": "string",
        **_EXPORT_METADATA_COLUMNS,
    },
    "asin_map": {"asin": "string", "sku": "string"},
    "product_map": {
        "map_order": "bigint",
        "sku": "string",
        "brand": "string",
        "product_group": "string",
    },
    "liquidation_limits": dict.fromkeys(
        ("sku", "limit_year", "limit_month", "normal_price", "liquidation_limit"),
        "string",
    ),
    **dict.fromkeys(HISTORY_TABLES, _HISTORY_COLUMNS),
    "ad_campaigns": {
        "campaign_id": "bigint",
        "marketplace": "string",
        "asin": "string",
        "start_date": "date",
        "stop_date": "date",
        "daily_spend": "double",
    },
    "export_files": {**_EXPORT_METADATA_COLUMNS, "file_bytes": "binary"},
    "input_workbooks": {
        "file_name": "string",
        "saved_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
}


class InputError(ValueError):
    """Raised when a required input or one of its columns is missing."""


def table_schema(table: str) -> str:
    """Return the declared schema of an input table as DDL."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_COLUMNS[table].items()
    )
