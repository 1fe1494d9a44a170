"""The end-to-end attribution pipeline, from the nine input tables to the sales summary.

    order_lines     -> clean_orders -> sku_tallies -> daily_ledger -> product_ledger
    ppc_lines       -> listing_ppc -> sku_ppc -> ppc_totals
    stockout_lines  -> listing_stockouts -> sku_stockouts
    history sheets  -> typed_history -> history_types

    product_ledger + ppc_totals                  -> allocation_basis -> allocation
    allocation + product_ledger + history_types  -> monthly_sales
    monthly_sales + sku_stockouts                -> monthly_facts -> sales_summary

Each step is a cached property that builds its DataFrame on first access, so a query reads only the
tables it needs. Steps up to the monthly ledger are lazy. Downstream steps read the ledger more than
once, so accessing one first materializes its monthly inputs. The order lines are then scanned only
once, and executor loss never triggers a rescan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from salesmix.functions.dates import DATE_FORMATS, check_date_formats
from salesmix.operators import (
    advertising,
    attribution,
    catalog,
    history,
    limits,
    orders,
    quality,
    reports,
    sales,
    stockouts,
)
from salesmix.operators.partitioning import partition_by, partition_if_large
from salesmix.schemas import DAY_KEY, HISTORY_TABLES, MONTH_KEY, PRODUCT_KEY
from salesmix.session import materialize, run_concurrently
from salesmix.sources.tables import LazyTables


@dataclass(frozen=True)
class AttributionRules:
    """Attribution settings that can be configured per seller."""

    smoothing_rows: int = 2
    missing_ppc: attribution.MissingPpc = "unattributed"
    date_formats: Sequence[str] = DATE_FORMATS

    def __post_init__(self) -> None:
        check_date_formats(self.date_formats)


class SalesPipeline:
    """Attribution pipeline steps, built from a mapping of named input tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        rules: AttributionRules = AttributionRules(),
    ) -> None:
        self.spark = spark
        self.tables = tables
        self.rules = rules
        self._stored: set[str] = set()

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        rules: AttributionRules = AttributionRules(),
    ) -> SalesPipeline:
        """Create a pipeline from a directory of input tables stored as `<name>.parquet`."""
        return cls(spark, LazyTables(spark, data_dir), rules)

    def store(self, *steps: str) -> None:
        """Materialize the named steps concurrently, skipping any that are already materialized.

        Steps first accessed after this call build on the materialized results.
        """

        def materialize_step(step: str) -> DataFrame:
            return materialize(getattr(self, step))

        if pending := [step for step in steps if step not in self._stored]:
            results = run_concurrently(
                self.spark, [partial(materialize_step, step) for step in pending]
            )
            self.resume_from(**dict(zip(pending, results)))

    def omit(self, step: str, *columns: str) -> None:
        """Drop unused columns from a step before materialization, as Spark cannot prune them."""
        setattr(self, step, getattr(self, step).drop(*columns))

    def resume_from(self, **materialized_steps: DataFrame) -> None:
        """Use already materialized DataFrames for the given steps instead of computing them."""
        for step, df in materialized_steps.items():
            if not isinstance(getattr(type(self), step, None), cached_property):
                raise ValueError(f"the flow has no step called {step}")
            setattr(self, step, df)
            self._stored.add(step)

    # Lookups

    @cached_property
    def listings(self) -> DataFrame:
        return catalog.build_listing_lookup(self.tables["asin_map"])

    @cached_property
    def products(self) -> DataFrame:
        return catalog.product_lookup(self.tables["product_map"])

    @cached_property
    def price_limits(self) -> DataFrame:
        return limits.price_limits(self.tables["liquidation_limits"])

    # Manually maintained history

    @cached_property
    def typed_history(self) -> DataFrame:
        return history.union_and_cast_history(
            {
                sales_type: self.tables[table]
                for table, sales_type in HISTORY_TABLES.items()
            }
        )

    @cached_property
    def promotions(self) -> DataFrame:
        typed_df = history.union_and_cast_history(
            {"Promotions": self.tables["promotion_history"]}
        )
        return history.clean_history(typed_df)

    @cached_property
    def history_types(self) -> DataFrame:
        monthly_history = history.aggregate_monthly_history(
            history.clean_history(self.typed_history)
        )
        return catalog.require_product(monthly_history, self.products)

    # Advertising and stock-outs

    @cached_property
    def listing_ppc(self) -> DataFrame:
        return advertising.dedupe_ppc_exports(self.tables["ppc_lines"])

    @cached_property
    def sku_ppc(self) -> DataFrame:
        return advertising.dedupe_ppc_per_sku(self.listing_ppc, self.listings)

    @cached_property
    def ppc_totals(self) -> DataFrame:
        return advertising.ppc_totals(self.sku_ppc, self.products)

    @cached_property
    def listing_stockouts(self) -> DataFrame:
        return stockouts.min_stockout_per_asin(self.tables["stockout_lines"])

    @cached_property
    def sku_stockouts(self) -> DataFrame:
        return stockouts.stockout_per_sku(self.listing_stockouts, self.listings)

    # Orders

    @cached_property
    def clean_orders(self) -> DataFrame:
        lines = self.tables["order_lines"]
        return orders.split_channels(
            orders.clean_orders(lines, self.rules.date_formats)
        )

    @cached_property
    def sku_orders(self) -> DataFrame:
        mapped_orders = catalog.map_asin_to_sku(self.clean_orders, self.listings)
        return mapped_orders.select(*DAY_KEY, "channel", "qty", "price", "unit_price")

    @cached_property
    def order_exceptions(self) -> DataFrame:
        lines = self.tables["order_lines"]
        formats = self.rules.date_formats
        return quality.order_exceptions(
            lines, self.listings, self.price_limits, formats
        )

    @cached_property
    def sku_tallies(self) -> DataFrame:
        return sales.sku_tallies(self.clean_orders, self.listings, by_price=True)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return sales.daily_sales(sales.label_kinds(self.sku_tallies, self.price_limits))

    @cached_property
    def daily_channel_sales(self) -> DataFrame:
        """The Amazon and Non-Amazon rows of `daily_sales`, computed without the price limits."""
        order_aggs = sales.sku_tallies(self.clean_orders, self.listings)
        return sales.daily_sales(
            partition_if_large(sales.label_channels(order_aggs), *MONTH_KEY)
        )

    @cached_property
    def monthly_amazon_units(self) -> DataFrame:
        return sales.monthly_amazon_units(self.clean_orders, self.listings)

    @cached_property
    def daily_ledger(self) -> DataFrame:
        promotion_aggs = sales.to_promotion_aggregates(self.promotions)
        if "daily_sales" in self._stored:
            promotion_aggs = sales.label_channels(promotion_aggs)
            combined_df = self.daily_sales.unionByName(
                promotion_aggs, allowMissingColumns=True
            )
            # Partial aggregation barely reduces daily rows, so both rollups share one shuffle.
            labelled_df = partition_by(combined_df, *MONTH_KEY)
        else:
            combined_df = self.sku_tallies.unionByName(
                promotion_aggs, allowMissingColumns=True
            )
            labelled_df = sales.label_kinds(combined_df, self.price_limits)
        return sales.daily_ledger(labelled_df)

    @cached_property
    def daily_net_sales(self) -> DataFrame:
        return sales.daily_net_sales(self.daily_ledger)

    @cached_property
    def monthly_ledger(self) -> DataFrame:
        return sales.monthly_ledger(self.daily_ledger)

    @cached_property
    def labelled_ledger(self) -> DataFrame:
        """All rows of `monthly_ledger`, enriched with a nullable brand and product group."""
        return catalog.attach_product(self.monthly_ledger, self.products)

    @cached_property
    def product_ledger(self) -> DataFrame:
        return catalog.require_product(self.monthly_ledger, self.products)

    # Attribution

    @cached_property
    def monthly_net_sales(self) -> DataFrame:
        return sales.monthly_net_sales(self.product_ledger)

    @cached_property
    def portions(self) -> DataFrame:
        net_sales = self._stored_net_sales()
        return attribution.compute_sku_portions(
            net_sales, attribution.aggregate_group_sales(net_sales)
        )

    @cached_property
    def allocation_basis(self) -> DataFrame:
        """Smoothed `portions` with the group's `ppc_total`, added in the same salted join."""
        net_sales = self._stored_net_sales("ppc_totals")
        group_totals = attribution.attach_ppc_totals(
            attribution.aggregate_group_sales(net_sales), self.ppc_totals
        )
        portions = attribution.compute_sku_portions(net_sales, group_totals)
        return attribution.smooth_portions(portions, self.rules.smoothing_rows)

    @cached_property
    def allocation(self) -> DataFrame:
        return attribution.allocate_ppc(self.allocation_basis, self.rules.missing_ppc)

    def _stored_net_sales(self, *extra_steps: str) -> DataFrame:
        """Return monthly net sales, materializing them unless `product_ledger` is materialized."""
        net_sales_steps = (
            () if "product_ledger" in self._stored else ("monthly_net_sales",)
        )
        self.store(*net_sales_steps, *extra_steps)
        return self.monthly_net_sales

    # Monthly sales by type

    @cached_property
    def direct_types(self) -> DataFrame:
        """The five sales types that need no allocation."""
        return sales.select_monthly_order_types(self.product_ledger).unionByName(
            self.history_types
        )

    @cached_property
    def allocated_types(self) -> DataFrame:
        return attribution.split_allocation(self.allocation)

    @cached_property
    def monthly_sales(self) -> DataFrame:
        """Units, price and revenue for all seven sales types."""
        self.store("product_ledger", "ppc_totals", "history_types")
        allocated_sales = self.allocated_types.drop("has_ppc_total")
        return reports.with_revenue(self.direct_types.unionByName(allocated_sales))

    @cached_property
    def monthly_facts(self) -> DataFrame:
        """`monthly_sales` with stock-out days: the sales summary before report formatting."""
        self.store("product_ledger", "ppc_totals", "history_types", "sku_stockouts")
        return reports.monthly_facts(self.monthly_sales, self.sku_stockouts)

    # Reports

    @cached_property
    def sales_summary(self) -> DataFrame:
        return reports.sales_summary(self.monthly_facts)

    @cached_property
    def daily_total_report(self) -> DataFrame:
        """The daily report for both channels, computed directly from the order lines.

        Products are joined to the listing lookup up front, and the daily aggregation is partitioned
        by the stock-out join key, so neither join reshuffles the daily rows.
        """
        listings = catalog.attach_product(self.listings, self.products)
        order_aggs = sales.label_channels(
            sales.sku_tallies(self.clean_orders, listings)
        )
        daily_df = sales.daily_sales(partition_by(order_aggs, *MONTH_KEY), *PRODUCT_KEY)
        return reports.daily_report(daily_df, self.sku_stockouts)

    def daily_report(
        self, daily_df: DataFrame, monthly_df: DataFrame | None = None
    ) -> DataFrame:
        """Build a daily report from a subset of `daily_sales` or `daily_channel_sales`.

        If `monthly_df` holds the matching months from a materialized `labelled_ledger`, the product
        and stock-out joins share one shuffle.
        """
        if monthly_df is not None:
            product_attrs = monthly_df.select(*MONTH_KEY, *PRODUCT_KEY)
            enriched_df = partition_if_large(daily_df, *MONTH_KEY).join(
                product_attrs, MONTH_KEY, "left"
            )
        else:
            enriched_df = catalog.attach_product(daily_df, self.products)
            if "daily_sales" in self._stored:
                # Materialized daily rows need a new shuffle for the stock-out join.
                enriched_df = partition_if_large(enriched_df, *MONTH_KEY)
        return reports.daily_report(enriched_df, self.sku_stockouts)

    def allocation_report(self, sales_type: str) -> DataFrame:
        """Build the monthly allocation report for the "PPC" or "Organic" sales type."""
        if "monthly_facts" in self._stored:
            return reports.build_monthly_report(self.monthly_facts, sales_type)
        self._stored_net_sales("ppc_totals", "sku_stockouts")
        allocated_sales = reports.with_revenue(self.allocated_types)
        facts = reports.monthly_facts(allocated_sales, self.sku_stockouts)
        return reports.build_monthly_report(facts, sales_type)

    # Missing mappings. Callers pass whichever orders DataFrame they have already computed.

    def unmapped_asins(self, orders_df: DataFrame) -> DataFrame:
        """Count rows with no SKU mapping in `orders_df` and the PPC and stock-out feeds."""
        feeds = {
            "orders": orders_df,
            "ppc": self.listing_ppc,
            "stockouts": self.listing_stockouts,
        }
        return quality.unmapped_asins(feeds, self.listings)

    def skus_missing_product(self, sales_df: DataFrame) -> DataFrame:
        """List SKUs from `sales_df`, the PPC feed and history sheets with no product mapping."""
        ppc_asins = (
            advertising.filter_valid_ppc_lines(self.tables["ppc_lines"])
            .select("asin")
            .distinct()
        )
        ppc_skus = catalog.map_asin_to_sku(ppc_asins, self.listings)
        return quality.skus_missing_product(
            [sales_df, ppc_skus, self.typed_history], self.products
        )
