"""Manually maintained lookup tables: listing (ASIN) to SKU, and SKU to brand and product group.

Both grow with the catalogue, so neither is broadcast without a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesmix.operators.skew import hash_join_lookup


def build_listing_lookup(asin_map: DataFrame) -> DataFrame:
    """Return the distinct non-null (asin, sku) pairs in the listing map."""
    return (
        asin_map.select("asin", "sku")
        .filter("asin IS NOT NULL AND sku IS NOT NULL")
        .distinct()
    )


def map_asin_to_sku(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `sku` from `build_listing_lookup`, dropping unmatched rows.

    A row whose listing maps to several SKUs is duplicated in full for each SKU.
    """
    return hash_join_lookup(df, listings, ["asin"])


def product_lookup(product_map: DataFrame) -> DataFrame:
    """Return the brand and product group from each SKU's first sheet row, even if they are blank."""
    return (
        product_map.filter("sku IS NOT NULL")
        .groupBy("sku")
        .agg(expr("min(struct(map_order, brand, product_group)) AS first_row"))
        .selectExpr("sku", "first_row.brand", "first_row.product_group")
    )


def attach_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add brand and product group from `product_lookup`, keeping unmatched rows."""
    return df.join(products, "sku", "left")


def require_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add brand and product group from `product_lookup`, dropping rows that lack either."""
    return df.join(
        products.filter("brand IS NOT NULL AND product_group IS NOT NULL"), "sku"
    )
