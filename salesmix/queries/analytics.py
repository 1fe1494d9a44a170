"""Analytical queries on sales, liquidation limits, stock-outs and attribution results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmix.analytics import (
    allocations,
    availability,
    campaigns,
    demand,
    families,
    liquidations,
    mix,
    reconciliation,
    sketches,
)
from salesmix.operators.catalog import map_asin_to_sku
from salesmix.operators.sales import preaggregate_orders
from salesmix.operators.sharing import mark_for_exchange_reuse
from salesmix.plans.flow import SalesPipeline
from salesmix.session import new_scratch_path
from salesmix.sinks.reports import overwrite_table


def unit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ordered units per marketplace and month as attributed, excluded or dropped."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    order_aggs = mark_for_exchange_reuse(
        preaggregate_orders(pipeline.clean_orders, by_price=True)
    )
    pipeline.resume_from(sku_tallies=map_asin_to_sku(order_aggs, pipeline.listings))
    return reconciliation.unit_reconciliation(
        order_aggs,
        pipeline.listings,
        pipeline.monthly_ledger,
        pipeline.products,
        pipeline.ppc_totals,
    )


def ppc_allocation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's reported PPC orders with the total allocated to its SKUs."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return reconciliation.ppc_allocation_gap(pipeline.allocation, pipeline.ppc_totals)


def promotions_beyond_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotion entries that exceed the units available from that day's orders."""
    ledger = SalesPipeline.from_folder(spark, data_dir).daily_ledger
    return reconciliation.promotions_beyond_sales(ledger)


def revenue_against_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue in the daily reports with actual order line amounts, by month."""
    daily_df = SalesPipeline.from_folder(spark, data_dir).daily_channel_sales
    return reconciliation.revenue_against_receipts(daily_df)


def campaign_returns(
    spark: SparkSession, data_dir: str, report_day: date = date(2020, 2, 29)
) -> DataFrame:
    """Compare each campaign's cost with the PPC orders, units and receipts in its date range."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    campaigns_df = pipeline.tables["ad_campaigns"]
    return campaigns.campaign_returns(
        campaigns_df, pipeline.listing_ppc, pipeline.clean_orders, report_day
    )


def refund_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunded units and amounts still counted in the reports, per SKU and month."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return reconciliation.refund_exposure(pipeline.clean_orders, pipeline.listings)


def order_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure order export lag in months, showing how long late-arriving data affects a month."""
    return reconciliation.order_arrival_lag(
        SalesPipeline.from_folder(spark, data_dir).clean_orders
    )


def observed_normal_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the most common price paid per SKU and month with the configured normal price."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return liquidations.observed_normal_prices(
        pipeline.clean_orders, pipeline.listings, pipeline.price_limits
    )


def liquidations_with_carried_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly liquidation units, forward-filling missing limits."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return liquidations.liquidations_with_carried_limits(
        pipeline.clean_orders, pipeline.listings, pipeline.price_limits
    )


def liquidation_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the units that would be liquidations under uniform limits from 5% to 50%."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return liquidations.liquidation_limit_sensitivity(
        pipeline.clean_orders, pipeline.listings, pipeline.price_limits
    )


def liquidation_episodes(
    spark: SparkSession, data_dir: str, max_gap_days: int = 14
) -> DataFrame:
    """Sessionize each SKU's liquidation days into episodes with duration, units and lowest price."""
    daily_df = SalesPipeline.from_folder(spark, data_dir).daily_sales
    return liquidations.liquidation_episodes(daily_df, max_gap_days)


def sales_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly totals per sales type to product group, brand and country level."""
    return mix.sales_mix_rollup(
        SalesPipeline.from_folder(spark, data_dir).monthly_sales
    )


def sales_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot units for all seven sales types into one row per SKU, country and month."""
    return mix.sales_type_pivot(
        SalesPipeline.from_folder(spark, data_dir).monthly_facts
    )


def top_skus_per_group(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the best-selling SKUs per brand, product group, country and year."""
    return mix.top_skus_per_group(
        SalesPipeline.from_folder(spark, data_dir).monthly_sales, top_n
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month and year-on-year unit growth per SKU, country and sales type."""
    return mix.monthly_growth(SalesPipeline.from_folder(spark, data_dir).monthly_sales)


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by order value per marketplace and year, and classify them as A, B or C."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return mix.abc_classes(pipeline.clean_orders, pipeline.listings)


def rolling_sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 28-day net units per SKU and marketplace."""
    return demand.rolling_sales_velocity(
        SalesPipeline.from_folder(spark, data_dir).daily_net_sales
    )


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion day's Amazon units with non-promotion days in the prior four weeks."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return demand.promotion_lift(pipeline.daily_channel_sales, pipeline.promotions)


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's seasonal index per marketplace, brand and product group."""
    return demand.seasonal_index(
        SalesPipeline.from_folder(spark, data_dir).monthly_net_sales
    )


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in daily brand sales, such as those from duplicate or missing exports."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return demand.daily_sales_anomalies(pipeline.daily_channel_sales, pipeline.products)


def intermittent_demand_rate(
    spark: SparkSession, data_dir: str, alpha: float = 0.1
) -> DataFrame:
    """Estimate each SKU's current daily demand rate by smoothing its intermittent sales."""
    daily_df = SalesPipeline.from_folder(spark, data_dir).daily_net_sales
    return demand.intermittent_demand_rate(daily_df, alpha)


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's units lost to stock-outs from its recent sales rate."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return availability.stockout_lost_sales(
        pipeline.monthly_amazon_units, pipeline.sku_stockouts
    )


def stockout_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive months in which a SKU was out of stock for at least one day."""
    return availability.stockout_streaks(
        SalesPipeline.from_folder(spark, data_dir).sku_stockouts
    )


def listing_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs into families: the connected components formed by shared listings."""
    return families.listing_families(
        SalesPipeline.from_folder(spark, data_dir).listings
    )


def capped_ppc_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate PPC orders, capped at each SKU's net units."""
    basis = SalesPipeline.from_folder(spark, data_dir).allocation_basis
    return allocations.capped_ppc_allocation(basis)


def whole_unit_ppc_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate PPC orders in integer units that sum to each group's reported total."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    pipeline.store("monthly_net_sales", "ppc_totals")
    return allocations.whole_unit_ppc_allocation(
        pipeline.monthly_net_sales, pipeline.ppc_totals
    )


def approx_active_listings(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Estimate distinct listings sold per month, year and overall from stored monthly sketches."""
    monthly_sketches = sketches.monthly_listing_sketches(
        SalesPipeline.from_folder(spark, data_dir).clean_orders
    )
    stored_sketches = overwrite_table(
        monthly_sketches, sketch_path or new_scratch_path(spark, "listing_sketches")
    )
    return sketches.active_listings(stored_sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate unit price quantiles per marketplace, product group and year."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return sketches.price_quantiles(
        pipeline.clean_orders, pipeline.listings, pipeline.products
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter listings in each marketplace's order lines, with approximate counts."""
    return sketches.best_sellers(
        SalesPipeline.from_folder(spark, data_dir).clean_orders
    )
