"""Price elasticity of demand per brand and product group.

The slope is fitted with fixed effects for each series (SKU and marketplace), so that differences
between expensive and cheap products are not mistaken for a price effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, when

from salesmix.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from salesmix.models.panel import aggregate_monthly_activity
from salesmix.operators.catalog import require_product
from salesmix.schemas import PRODUCT_KEY, SERIES_KEY


def price_elasticity(daily_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the percent change in monthly Amazon units per percent change in price.

    `elasticity` is null for groups with no price variation.
    """
    sxx = F.sum("price_spread")
    sxy = F.sum("covariation")
    series_moments = (
        aggregate_monthly_activity(daily_sales)
        .filter(f"qty > {ZERO_TOLERANCE}D AND price > {ZERO_TOLERANCE}D")
        .groupBy(*SERIES_KEY)
        .agg(
            expr("count(*) AS months"),
            expr("regr_sxx(ln(qty), ln(price)) AS price_spread"),
            expr("regr_sxy(ln(qty), ln(price)) AS covariation"),
        )
    )
    slope = when(sxx >= ZERO_TOLERANCE, snap_to_zero(try_divide(sxy, sxx)))
    return (
        require_product(series_moments, products)
        .groupBy(*PRODUCT_KEY)
        .agg(
            expr("sum(months) AS observations"),
            expr("count(*) AS series"),
            slope.alias("elasticity"),
        )
    )
