"""Parse and validate raw order lines, and separate valid lines from rejected ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesmix.functions.dates import DATE_FORMATS, parse_date
from salesmix.functions.numbers import parse_money
from salesmix.operators.sharing import with_columns_evaluated_once

PARSE_ERROR_REASONS = ("price", "customer_pays", "order_date")
INVALID_QTY_REASONS = ("missing_qty", "zero_qty")

_QTY_IS_MISSING = "qty IS NULL OR isnan(qty) OR abs(qty) = double('inf')"
_REJECTION_REASON_SQL = f"""
    CASE
        WHEN line_price IS NULL THEN 'price'
        WHEN amount_paid IS NULL THEN 'customer_pays'
        WHEN date IS NULL THEN 'order_date'
        WHEN {_QTY_IS_MISSING} THEN 'missing_qty'
        WHEN qty = 0 THEN 'zero_qty'
    END
"""


def validate_orders(
    order_lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Add `date`, `line_price`, `amount_paid`, `unit_price` and a nullable rejection `reason`."""
    parsed = with_columns_evaluated_once(
        order_lines,
        date=parse_date("order_date", date_formats),
        line_price=parse_money("price"),
        amount_paid=parse_money("customer_pays"),
    )
    return parsed.selectExpr(
        "*",
        "try_divide(line_price, qty) AS unit_price",
        f"{_REJECTION_REASON_SQL} AS reason",
    )


def clean_orders(
    order_lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the order lines with valid amounts, date and quantity, and add the unit price.

    Returns and refunded orders are kept. Lines are not deduplicated, because the exports have no
    key to distinguish a duplicate from a second identical order.
    """
    return filter_accepted_orders(validate_orders(order_lines, date_formats))


def filter_accepted_orders(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid lines in the `clean_orders` schema, with `extra_columns` after `date`."""
    return validated.filter("reason IS NULL").selectExpr(
        "date",
        *extra_columns,
        "marketplace",
        "asin",
        "line_price AS price",
        "qty",
        "unit_price",
        "refunded",
        "sales_channel",
        "amount_paid AS customer_pays",
        "file_name",
        "exported_at",
    )


def filter_rejected_orders(validated: DataFrame) -> DataFrame:
    """Return the raw lines that `clean_orders` drops, each with its first rejection reason."""
    return _select_raw_rejects(validated, PARSE_ERROR_REASONS + INVALID_QTY_REASONS)


def orders_missing_price(validated: DataFrame) -> DataFrame:
    """Return the lines whose price, paid amount or date cannot be parsed."""
    return _select_raw_rejects(validated, PARSE_ERROR_REASONS)


def orders_missing_unit_price(validated: DataFrame) -> DataFrame:
    """Return the lines that have a price but a missing or zero quantity."""
    # The qty-only predicate is pushed down below the parsing, so few lines need to be parsed.
    return _select_raw_rejects(
        validated.filter(f"{_QTY_IS_MISSING} OR qty = 0"), INVALID_QTY_REASONS
    )


def split_channels(orders: DataFrame) -> DataFrame:
    """Add `channel`: Non-Amazon if `sales_channel` is exactly that, else Amazon (even if null)."""
    return orders.selectExpr(
        "*", "if(sales_channel <=> 'Non-Amazon', 'Non-Amazon', 'Amazon') AS channel"
    )


def _select_raw_rejects(validated: DataFrame, reasons: tuple[str, ...]) -> DataFrame:
    return validated.filter(col("reason").isin(*reasons)).selectExpr(
        "order_date",
        "marketplace",
        "asin",
        "price",
        "if(reason = 'missing_qty', NULL, qty) AS qty",
        "sales_channel",
        "customer_pays",
        "file_name",
        "reason",
    )
