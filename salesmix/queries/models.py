"""Queries that fit models to historical sales data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmix.models import elasticity, forecast, incrementality, risk, segments
from salesmix.plans.flow import SalesPipeline

# Default start of the holdout period for predictive queries.
HELD_OUT_FROM = date(2019, 12, 1)


def demand_forecast(
    spark: SparkSession, data_dir: str, start_month: date = HELD_OUT_FROM
) -> DataFrame:
    """Forecast three months of Amazon units per SKU and marketplace, alongside actuals."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return forecast.forecast_demand(
        pipeline.daily_channel_sales,
        pipeline.sku_stockouts,
        pipeline.products,
        start_month,
    )


def liquidation_risk(
    spark: SparkSession, data_dir: str, month: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the probability that a SKU sells mostly at liquidation prices in the coming month."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return risk.liquidation_risk(
        pipeline.daily_sales, pipeline.sku_stockouts, pipeline.price_limits, month
    )


def sku_mix_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SKUs into five segments by their unit mix across the seven sales types."""
    return segments.sku_mix_segments(
        SalesPipeline.from_folder(spark, data_dir).monthly_sales
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of monthly units per brand and product group."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return elasticity.price_elasticity(pipeline.daily_channel_sales, pipeline.products)


def ppc_incrementality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's incremental PPC orders, net of cannibalized organic orders."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return incrementality.ppc_incrementality(
        pipeline.daily_sales,
        pipeline.sku_ppc,
        pipeline.promotions,
        pipeline.sku_stockouts,
        pipeline.products,
    )
