"""Spend and attributed sales per advertising campaign."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from salesmix.functions.numbers import snap_to_zero
from salesmix.operators.advertising import LISTING_DAY
from salesmix.operators.skew import join_skewed

_MEASURES = ("ppc_orders", "sold_qty", "receipts")


def campaign_returns(
    campaigns: DataFrame, listing_ppc: DataFrame, orders: DataFrame, report_date: date
) -> DataFrame:
    """Compare each campaign's spend with the PPC orders, units and receipts on its active days.

    A listing's daily measures are split equally among its active campaigns. To avoid a range join,
    campaign totals are the difference between the cumulative sums at its end and start boundaries.
    """
    end_date = least("stop_date", lit(report_date))
    active_days = greatest(datediff(end_date, "start_date") + 1, lit(0))
    intervals = campaigns.withColumn("days", active_days)
    boundaries = intervals.filter(
        "days > 0 AND marketplace IS NOT NULL AND asin IS NOT NULL"
    ).selectExpr(
        "campaign_id",
        "marketplace",
        "asin",
        "stack(2, start_date, 1, date_add(start_date, days), -1) AS (date, starts)",
    )
    campaign_totals = (
        join_skewed(
            boundaries,
            _cumulative_shares_before(boundaries, listing_ppc, orders),
            LISTING_DAY,
        )
        .groupBy("campaign_id")
        .agg(*(snap_to_zero(expr(f"sum(-starts * {m})")).alias(m) for m in _MEASURES))
    )
    return intervals.join(campaign_totals, "campaign_id", "left").selectExpr(
        "campaign_id",
        "marketplace",
        "asin",
        "days",
        "if(abs(daily_spend) < double('inf'), days * daily_spend + 0D, NULL) AS spend",
        *(f"coalesce({measure}, 0) AS {measure}" for measure in _MEASURES),
        "if(ppc_orders > 0, spend / ppc_orders, NULL) AS cost_per_order",
    )


def _cumulative_shares_before(
    boundaries: DataFrame, listing_ppc: DataFrame, orders: DataFrame
) -> DataFrame:
    """Sum the per-campaign share of each measure over all days before each boundary date."""
    amazon_sales = orders.filter("channel = 'Amazon'").selectExpr(
        *LISTING_DAY, "qty AS sold_qty", "price AS receipts"
    )
    listing_window = Window.partitionBy("marketplace", "asin").orderBy("date")
    preceding_window = listing_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_shares = {
        m: zeroifnull(F.sum(try_divide(m, "running")).over(preceding_window))
        for m in _MEASURES
    }
    return (
        boundaries.unionByName(amazon_sales, allowMissingColumns=True)
        .unionByName(listing_ppc, allowMissingColumns=True)
        .groupBy(*LISTING_DAY)
        .agg(
            *(expr(f"sum(double({name})) AS {name}") for name in ("starts", *_MEASURES))
        )
        .withColumn("running", F.sum("starts").over(listing_window))
        .withColumns(cumulative_shares)
        .filter("starts IS NOT NULL")
        .select(*LISTING_DAY, *_MEASURES)
    )
