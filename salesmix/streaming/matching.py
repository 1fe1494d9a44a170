"""Match the order stream with the advertising stream per listing and day.

Either side may arrive months after the other, which rules out a stream-stream outer join. Instead,
the streams are unioned and incrementally aggregated into one table holding each side's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from salesmix.operators.advertising import LISTING_DAY, filter_valid_ppc_lines
from salesmix.operators.orders import clean_orders, split_channels
from salesmix.plans.loads import with_month
from salesmix.sinks.monthly_table import MonthlyTable
from salesmix.streaming.feeds import result_path
from salesmix.streaming.runner import start_foreach_batch


def start_orders_with_ppc(
    order_lines: DataFrame,
    ppc_lines: DataFrame,
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the matching query, used to flag days with more advertising orders than units sold."""
    state_table = _match_state_table(order_lines.sparkSession, root)
    return start_foreach_batch(
        _union_orders_and_ppc(order_lines, ppc_lines),
        root,
        state_table.merge,
        trigger_interval,
    )


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    """Return the matches computed from the current state table."""
    return _compute_matches(_match_state_table(spark, root).read())


def _match_state_table(spark: SparkSession, root: str) -> MonthlyTable:
    return MonthlyTable(spark, result_path(root), _aggregate_match_state)


def _union_orders_and_ppc(order_lines: DataFrame, ppc_lines: DataFrame) -> DataFrame:
    orders_df = (
        split_channels(clean_orders(order_lines))
        .filter("channel = 'Amazon' AND marketplace IS NOT NULL AND asin IS NOT NULL")
        .selectExpr("'orders' AS side", *LISTING_DAY, "qty")
    )
    ppc_df = filter_valid_ppc_lines(ppc_lines).selectExpr(
        "'ppc' AS side", *LISTING_DAY, "ppc_orders"
    )
    return with_month(orders_df.unionByName(ppc_df, allowMissingColumns=True))


def _aggregate_match_state(df: DataFrame) -> DataFrame:
    """Sum units sold, deduplicating advertising counts by including them in the grouping key."""
    return df.groupBy("side", *LISTING_DAY, "month_start", "ppc_orders").agg(
        expr("sum(qty) AS qty")
    )


def _compute_matches(state_df: DataFrame) -> DataFrame:
    return (
        state_df.groupBy(*LISTING_DAY, "month_start")
        .agg(
            expr("coalesce(sum(qty), 0) AS sold_qty"),
            expr("coalesce(sum(ppc_orders), 0) AS ppc_orders"),
            expr("""
                CASE
                    WHEN every(side = 'orders') THEN 'orders'
                    WHEN every(side = 'ppc') THEN 'ppc'
                    ELSE 'both'
                END AS found_in
            """),
        )
        .selectExpr("*", "ppc_orders > greatest(sold_qty, 0) AS ppc_exceeds")
    )
