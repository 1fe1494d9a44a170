"""Incrementally maintain the monthly summary from the three streaming export feeds.

Each feed has its own query and table, so feeds progress independently. A fourth stream reads the
load records of these tables and recomputes the affected product groups from the earliest affected
month onward. This covers the other SKUs in a group and the later months affected by smoothing.
Daily data is read only for the affected months. New rows are appended and supersede older versions.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from salesmix.operators import reports
from salesmix.operators.catalog import require_product
from salesmix.operators.partitioning import partition_if_large
from salesmix.operators.screening import screen
from salesmix.plans import loads
from salesmix.plans.flow import AttributionRules, SalesPipeline
from salesmix.plans.restatement import SUMMARY_KEY
from salesmix.schemas import EXPORT_TABLES, MONTH_KEY, PRODUCT_KEY
from salesmix.session import materialize
from salesmix.sinks.monthly_table import MonthlyTable, stream_loads
from salesmix.sources.tables import empty_table
from salesmix.streaming import feeds
from salesmix.streaming.runner import await_all, start_foreach_batch

_FEED_TABLES = {
    "order_lines": loads.daily_sales_table,
    "ppc_lines": loads.ppc_totals_table,
    "stockout_lines": loads.stockouts_table,
}


class SummaryStream:
    """Streaming queries that maintain the summary under `root`. `sheets` are the static inputs."""

    def __init__(
        self,
        spark: SparkSession,
        sheets: Mapping[str, DataFrame],
        root: str,
        rules: AttributionRules = AttributionRules(),
    ) -> None:
        self._spark = spark
        self._root = root
        self._rules = rules
        # Treat a feed with no data yet as an empty table.
        self._tables = ChainMap(
            {t: empty_table(spark, t) for t in EXPORT_TABLES}, sheets
        )
        self._feed_roots = {table: f"{root}/feeds/{table}" for table in EXPORT_TABLES}
        self._sheets = SalesPipeline(spark, self._tables, rules)
        self._feeds = {
            feed: open_table(spark, feeds.result_path(self._feed_roots[feed]))
            for feed, open_table in _FEED_TABLES.items()
        }
        self._ledger = _versioned_table(spark, f"{root}/ledger", MONTH_KEY)
        self._facts = _versioned_table(spark, feeds.result_path(root), SUMMARY_KEY)

    def read(self) -> DataFrame:
        """Read the current summary."""
        return reports.sales_summary(self.monthly_facts())

    def monthly_facts(self) -> DataFrame:
        """Read the monthly facts before report formatting, as the analyses expect them."""
        return self._facts.read().drop("version")

    def catch_up(self, streams: Mapping[str, DataFrame]) -> None:
        """Process all available data in `streams`, keyed by table name, and block until done."""
        self._publish_sheets_alone()
        await_all(self._start_feeds(streams, every=None))
        self._start_refreshing(every=None).awaitTermination()

    def start(
        self, streams: Mapping[str, DataFrame], every: str
    ) -> list[StreamingQuery]:
        """Start the four streaming queries and return them without awaiting termination."""
        self._publish_sheets_alone()
        return [*self._start_feeds(streams, every), self._start_refreshing(every)]

    def _publish_sheets_alone(self) -> None:
        """Parse the sheets once for all refreshes and initialize a new summary with their sales."""
        self._sheets.store("products", "promotions", "history_types")
        sales = reports.with_revenue(self._sheets.history_types)
        _upsert(
            self._facts,
            "sheets",
            reports.monthly_facts(sales, self._sheets.sku_stockouts),
        )

    def _start_feeds(
        self, streams: Mapping[str, DataFrame], every: str | None
    ) -> list[StreamingQuery]:
        pipeline = self._sheets
        date_formats = self._rules.date_formats
        orders, ppc, stockouts = (streams[table] for table in EXPORT_TABLES)
        orders_root, ppc_root, stockouts_root = self._feed_roots.values()
        return [
            feeds.start_daily_sales(
                orders,
                pipeline.listings,
                pipeline.price_limits,
                orders_root,
                every,
                date_formats,
            ),
            feeds.start_ppc_totals(
                ppc, pipeline.listings, pipeline.products, ppc_root, every
            ),
            feeds.start_stockouts(stockouts, pipeline.listings, stockouts_root, every),
        ]

    def _start_refreshing(self, every: str | None) -> StreamingQuery:
        load_records = stream_loads(
            self._spark, feeds.result_path(f"{self._root}/feeds/*")
        )
        return start_foreach_batch(load_records, self._root, self._take_in, every)

    def _take_in(self, load_id: str, batch_df: DataFrame) -> None:
        """Refresh the months and product groups affected by a micro-batch of load records."""
        applied_loads = batch_df.selectExpr(
            "element_at(split(path, '/'), -4)", "load"
        ).collect()
        months, groups = set(), []
        for feed, table in self._feeds.items():
            if feed_load_ids := [
                name for source, name in applied_loads if source == feed
            ]:
                months = months.union(*map(table.touched_by, feed_load_ids))
                df = table.brought_by(feed_load_ids)
                if "sku" in df.columns:
                    df = require_product(
                        df.select("sku").distinct(), self._sheets.products
                    )
                groups.append(df.select(*PRODUCT_KEY))
        if months:
            self._refresh(
                load_id, months, materialize(reduce(DataFrame.union, groups).distinct())
            )

    def _refresh(self, load_id: str, months: set[date], groups: DataFrame) -> None:
        """Recompute the given product groups, filtering each input at the scan.

        The filters allow a few false positives. A false-positive group passes in every table, so it
        is fully recomputed. A false-positive SKU has no product in this pipeline, so it is dropped.
        """

        def filter_by_group(df: DataFrame) -> DataFrame:
            return screen(df, groups, PRODUCT_KEY)[0]

        def filter_by_sku(df: DataFrame) -> DataFrame:
            return screen(df, pipeline.products, ["sku"])[0]

        daily, ppc, stockouts = self._feeds.values()
        pipeline = SalesPipeline(self._spark, self._tables, self._rules)
        pipeline.resume_from(
            products=materialize(filter_by_group(self._sheets.products))
        )
        pipeline.resume_from(
            promotions=filter_by_sku(self._sheets.promotions),
            history_types=filter_by_group(self._sheets.history_types),
        )
        if daily.loads():
            pipeline.resume_from(daily_sales=filter_by_sku(daily.read(months)))
            ledger = pipeline.product_ledger.filter(col("month_start").isin(months))
            _upsert(self._ledger, load_id, ledger)
            pipeline.resume_from(
                product_ledger=filter_by_group(self._ledger.read().drop("version"))
            )
        if ppc.loads():
            pipeline.resume_from(ppc_totals=filter_by_group(ppc.read()))
        if stockouts.loads():
            pipeline.resume_from(sku_stockouts=filter_by_sku(stockouts.read()))
        _upsert(
            self._facts,
            load_id,
            pipeline.monthly_facts.filter(col("month_start") >= min(months)),
        )


def _versioned_table(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> MonthlyTable:
    return MonthlyTable(spark, path, partial(_get_latest_records, keys), keys=keys)


def _upsert(table: MonthlyTable, load_id: str, df: DataFrame) -> None:
    """Append `df`, one row per key, as a newer version. Exports never delete keys."""
    table.merge(
        load_id, df.withColumn("version", lit(len(table.loads()))), distinct_keys=True
    )


def _get_latest_records(keys: Sequence[str], df: DataFrame) -> DataFrame:
    value_struct = struct(*(column for column in df.columns if column not in keys))
    by_key = partition_if_large(df, *keys).groupBy(*keys)
    latest_df = by_key.agg(max_by(value_struct, "version").alias("figures"))
    return latest_df.select(*keys, "figures.*")
