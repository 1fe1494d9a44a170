"""Tests that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from salesmix.queries import analytics
from salesmix.queries.crosschecks import crosscheck_sql
from tests.compare import connect_duckdb


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_root, messy_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "sample" else messy_dir


def run_exact_query(folder: str, sql: str) -> list[tuple]:
    connection = connect_duckdb(folder)
    for name in ("clean_orders", "sku_orders", "product_lookup"):
        connection.sql(f"CREATE VIEW exact_{name} AS {crosscheck_sql(name)}")
    return connection.sql(sql).fetchall()


def test_active_listings(spark, folder):
    exact_rows = run_exact_query(
        folder,
        """
        SELECT marketplace, period, count(*), count(DISTINCT asin)
        FROM (
            SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
            FROM exact_clean_orders
        )
        WHERE marketplace IS NOT NULL AND asin IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = sorted(analytics.approx_active_listings(spark, folder).collect())
    for estimate, (*exact_fields, listing_count) in zip(
        estimates, sorted(exact_rows), strict=True
    ):
        assert list(estimate[:3]) == exact_fields
        assert abs(estimate.listings - listing_count) <= 0.03 * listing_count


def test_best_sellers(spark, folder):
    exact_rows = run_exact_query(
        folder,
        """
        SELECT marketplace, asin, count(*), sum(count(*)) OVER (PARTITION BY marketplace)
        FROM exact_clean_orders
        WHERE marketplace IS NOT NULL AND asin IS NOT NULL
        GROUP BY marketplace, asin
        """,
    )
    estimates = {
        row[:2]: row for row in analytics.approx_best_sellers(spark, folder).collect()
    }
    for marketplace, asin, line_count, total in exact_rows:
        if estimate := estimates.pop((marketplace, asin), None):
            assert line_count >= 0.003 * total and estimate.marketplace_lines == total
            assert abs(estimate.estimated_lines - line_count) <= 0.001 * total
        else:
            assert line_count < 0.005 * total
    assert not estimates


def test_price_quantiles(spark, folder):
    exact_rows = run_exact_query(
        folder,
        """
        SELECT marketplace, product_group, year(date), list(unit_price ORDER BY unit_price)
        FROM exact_sku_orders JOIN exact_product_lookup USING (sku)
        WHERE channel = 'Amazon' AND marketplace IS NOT NULL AND product_group IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = sorted(analytics.approx_price_quantiles(spark, folder).collect())
    for estimate, (*group_key, prices) in zip(
        estimates, sorted(exact_rows), strict=True
    ):
        assert list(estimate[:4]) == [*group_key, len(prices)]
        for quantile, price in zip((0.1, 0.5, 0.9), estimate[4:], strict=True):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert min_rank <= max_rank
            assert min_rank <= (quantile + 0.01) * len(prices) + 1
            assert max_rank >= (quantile - 0.01) * len(prices) - 1
