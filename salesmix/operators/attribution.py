"""Split each SKU's monthly net units into advertising (PPC) orders and organic orders.

An ad for one product often drives sales of related products, so PPC orders are pooled per
marketplace, month, brand and product group, then allocated to SKUs by their share of sales.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from salesmix.functions.numbers import round_half_even, snap_to_zero
from salesmix.operators.partitioning import partition_if_large
from salesmix.operators.skew import attach_group_totals, compute_group_totals
from salesmix.schemas import GROUP_KEY, MONTH_KEY, PRODUCT_KEY, SERIES_KEY

# How to attribute the units of a group with no reported advertising.
MissingPpc = Literal["unattributed", "organic"]


def aggregate_group_sales(net_sales: DataFrame) -> DataFrame:
    """Sum net units into `group_qty` per marketplace, month, brand and product group.

    Fractions that cancel out leave an order-dependent floating-point error, which is snapped to 0.
    """
    return compute_group_totals(
        net_sales, GROUP_KEY, "sku", snap_to_zero(F.sum("net_qty")).alias("group_qty")
    )


def attach_ppc_totals(group_totals: DataFrame, ppc_totals: DataFrame) -> DataFrame:
    """Add `ppc_total` to a table with one row per group; null if no advertising was reported."""
    return group_totals.join(ppc_totals, GROUP_KEY, "left")


def compute_sku_portions(net_sales: DataFrame, group_totals: DataFrame) -> DataFrame:
    """Add the `aggregate_group_sales` columns and `portion`, the SKU's share of group net units.

    Portions are not clamped, so they may be negative or above 1. They are 0 if the group nets to 0.
    """
    joined = attach_group_totals(net_sales, group_totals, GROUP_KEY, "sku")
    return joined.selectExpr(
        "*", "coalesce(try_divide(net_qty, group_qty), 0) + 0D AS portion"
    )


def smooth_portions(portions: DataFrame, window_rows: int = 2) -> DataFrame:
    """Add `smoothed_portion`, the rolling mean over a series' last `window_rows` months with sales."""
    if window_rows < 1:
        raise ValueError(f"window_rows must be at least 1, not {window_rows}")
    rolling_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("month_start")
        .rowsBetween(1 - window_rows, 0)
    )
    partitioned = partition_if_large(portions, *SERIES_KEY)
    return partitioned.withColumn(
        "smoothed_portion", avg("portion").over(rolling_window)
    )


def allocate_ppc(
    smoothed_portions: DataFrame, missing_ppc: MissingPpc = "unattributed"
) -> DataFrame:
    """Allocate `ppc_total` to SKUs by smoothed portion; the remaining net units are organic.

    Units and price are rounded to whole numbers independently, so PPC plus organic orders may differ
    from `product_sum` by 1. Both are null if `ppc_total` is null, unless `missing_ppc` is "organic".
    """
    total_sql_by_policy = {
        "unattributed": "ppc_total",
        "organic": "coalesce(ppc_total, 0)",
    }
    if missing_ppc not in total_sql_by_policy:
        raise ValueError(
            f"missing_ppc must be one of {list(total_sql_by_policy)}, not {missing_ppc!r}"
        )
    ppc_sql = f"{total_sql_by_policy[missing_ppc]} * smoothed_portion"
    unrounded = smoothed_portions.selectExpr(
        "*", f"{ppc_sql} AS ppc", f"net_qty - {ppc_sql} AS organic"
    )
    return unrounded.select(
        *MONTH_KEY,
        *PRODUCT_KEY,
        "ppc_total",
        round_half_even("net_qty").try_cast("bigint").alias("product_sum"),
        round_half_even("avg_sale_price").alias("avg_sale_price"),
        round_half_even("ppc").try_cast("bigint").alias("ppc_orders"),
        round_half_even("organic").try_cast("bigint").alias("organic_orders"),
    )


def split_allocation(allocation: DataFrame) -> DataFrame:
    """Unpivot each allocated row into a PPC row and an Organic row, with units in `sales_qty`."""
    return allocation.selectExpr(
        *MONTH_KEY,
        *PRODUCT_KEY,
        "stack(2, 'PPC', ppc_orders, 'Organic', organic_orders) AS (sales_type, sales_qty)",
        "avg_sale_price",
        "ppc_total IS NOT NULL AS has_ppc_total",
    )
