"""Estimate the share of a product group's advertising (PPC) orders that is incremental.

If that share is k, each additional PPC order adds k orders in total. Regressing one count on the
other is biased on sparse sales: a random PPC order also counts as an order, and a demand shock
raises both. Instead, each month is split into odd and even days. One half's advertising intensity
(the PPC share of its orders) is independent of both demand and the noise in the other half, so it
serves as the instrumental variable for that other half.

Each SKU and marketplace is compared with its own mean over baseline months (in stock and not
heavily discounted), then aggregated per group and month. The estimate controls for the market
trend, measured on the marketplace's other groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lead, months_between, nullifzero

from salesmix.analytics.availability import filter_stockout_months
from salesmix.functions.dates import month_start
from salesmix.functions.numbers import snap_to_zero
from salesmix.operators.catalog import require_product
from salesmix.operators.partitioning import partition_if_large
from salesmix.operators.sharing import mark_for_exchange_reuse
from salesmix.operators.skew import attach_group_totals, compute_group_totals
from salesmix.schemas import GROUP_KEY, MONTH_KEY, PRODUCT_KEY, SERIES_KEY

# Months with a higher share of liquidated or promoted units are excluded from the baseline.
MAX_DISCOUNTED_SHARE = 0.2

# Additive smoothing for the market trend, in order lines. Shrinks it toward 1 in small marketplaces.
MARKET_TREND_PRIOR_LINES = 30

_HALVES = {"even": "day(date) % 2 = 0", "odd": "day(date) % 2 = 1"}


def ppc_incrementality(
    daily_sales: DataFrame,
    sku_ppc: DataFrame,
    promotions: DataFrame,
    stockouts: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Split each advertised group's `ppc_orders` into incremental and displaced orders.

    `incremental_share` is clamped to [0, 1]. `sampling_margin` is its 95% margin of error, which is
    large when sales are sparse or advertising barely varied. Both are null only if advertising did
    not vary at all. `observations` counts the group's months across all marketplaces.
    """
    ppc_by_half = (
        F.expr(f"sum(if({condition}, ppc_orders, 0)) AS ppc_{h}")
        for h, condition in _HALVES.items()
    )
    total_ppc_orders = F.expr("coalesce(sum(ppc_orders), 0) AS ppc_orders")
    monthly_ppc = mark_for_exchange_reuse(
        sku_ppc.groupBy(*SERIES_KEY, month_start()).agg(total_ppc_orders, *ppc_by_half)
    )
    baseline_months = _select_baseline_months(
        daily_sales, monthly_ppc, promotions, stockouts
    )
    estimates = _fit_group_regressions(
        _with_market_trend(_aggregate_group_months(baseline_months, products))
    )
    return (
        require_product(monthly_ppc, products)
        .groupBy(*PRODUCT_KEY)
        .agg(total_ppc_orders)
        .join(estimates, PRODUCT_KEY, "left")
        .selectExpr(
            *PRODUCT_KEY,
            "ppc_orders",
            "ppc_orders * incremental_share AS incremental_orders",
            "ppc_orders * (1 - incremental_share) AS displaced_orders",
            "incremental_share",
            "sampling_margin",
            "coalesce(observations, 0) AS observations",
        )
    )


def _select_baseline_months(
    daily_sales: DataFrame,
    monthly_ppc: DataFrame,
    promotions: DataFrame,
    stockouts: DataFrame,
) -> DataFrame:
    """Return each series' baseline months from first to last sale, including zero-sales months."""
    monthly_sales = (
        daily_sales.filter("kind <> 'Non-Amazon'")
        .groupBy(*MONTH_KEY)
        .agg(
            F.expr("sum(if(kind = 'Amazon', qty, 0)) AS qty"),
            F.expr("sum(if(kind = 'Liquidation', qty, 0)) AS liquidation_qty"),
            *(
                F.expr(
                    f"sum(if(kind = 'Amazon' AND {condition}, line_count, 0)) AS lines_{half}"
                )
                for half, condition in _HALVES.items()
            ),
        )
    )
    next_sale = lead("month_start").over(
        Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    )
    measure_cols = [
        column for column in monthly_sales.columns if column not in MONTH_KEY
    ]
    monthly_promotions = promotions.groupBy(*SERIES_KEY, month_start()).agg(
        F.expr("sum(qty) AS promotion_qty")
    )
    return (
        monthly_sales.withColumn(
            "span", months_between(next_sale, "month_start").cast("int")
        )
        .selectExpr("*", "explode(sequence(0, coalesce(span, 1) - 1)) AS idle")
        .selectExpr(
            *SERIES_KEY,
            "add_months(month_start, idle) AS month_start",
            *(f"if(idle = 0, {name}, 0) AS {name}" for name in measure_cols),
        )
        .join(monthly_ppc, MONTH_KEY, "left")
        .join(monthly_promotions, MONTH_KEY, "left")
        .join(filter_stockout_months(stockouts), MONTH_KEY, "left")
        .filter("out_days IS NULL")
        .filter(
            f"liquidation_qty + coalesce(promotion_qty, 0) <= {MAX_DISCOUNTED_SHARE} * qty"
        )
        .withColumns(
            {f"ppc_{half}": F.expr(f"greatest(ppc_{half}, 0)") for half in _HALVES}
        )
    )


def _aggregate_group_months(
    baseline_months: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate each half's counts, series means and excess PPC intensity per group and month."""
    count_cols = [f"{metric}_{half}" for metric in ("lines", "ppc") for half in _HALVES]
    series_means = {
        f"usual_{name}": avg(name).over(Window.partitionBy(*SERIES_KEY))
        for name in count_cols
    }
    agg_exprs = [F.sum(name).alias(name) for name in (*count_cols, *series_means)]
    for h in _HALVES:
        excess_ppc_sql = (
            f"ppc_{h} - lines_{h} * try_divide(usual_ppc_{h}, usual_lines_{h})"
        )
        intensity_sql = (
            f"coalesce(try_divide(sum({excess_ppc_sql}), sum(usual_lines_{h})), 0)"
        )
        agg_exprs.append(F.expr(f"{intensity_sql} AS pressure_{h}"))
    with_means = partition_if_large(baseline_months, *SERIES_KEY).withColumns(
        series_means
    )
    return require_product(with_means, products).groupBy(*GROUP_KEY).agg(*agg_exprs)


def _with_market_trend(group_months: DataFrame) -> DataFrame:
    """Add `swing`, the monthly ratio of actual to mean sales in the marketplace's other groups."""
    market_keys = ["marketplace", "month_start"]
    shared_df = mark_for_exchange_reuse(group_months)
    lines_sql = "(lines_even + lines_odd)"
    mean_lines_sql = "(usual_lines_even + usual_lines_odd)"
    agg_exprs = F.expr(f"sum({lines_sql}) AS all_lines"), F.expr(
        f"sum({mean_lines_sql}) AS all_usual"
    )
    market_totals = compute_group_totals(
        shared_df, market_keys, "product_group", *agg_exprs
    )
    prior = MARKET_TREND_PRIOR_LINES
    return attach_group_totals(
        shared_df, market_totals, market_keys, "product_group"
    ).selectExpr(
        "*",
        f"(all_lines - {lines_sql} + {prior}) / (all_usual - {mean_lines_sql} + {prior}) AS swing",
    )


def _fit_group_regressions(group_months: DataFrame) -> DataFrame:
    def cross_moment_sql(metric: str) -> str:
        even, odd = (
            f"({metric}_{half} / swing - usual_{metric}_{half})" for half in _HALVES
        )
        return f"pressure_odd * {even} + pressure_even * {odd}"

    moments = {"y": "y", "yy": "y * y", "xy": "x * y", "xx": "x * x"}
    return (
        group_months.selectExpr(
            *PRODUCT_KEY,
            f"{cross_moment_sql('ppc')} AS x",
            f"{cross_moment_sql('lines')} AS y",
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.expr("count(*) AS observations"),
            nullifzero(snap_to_zero(F.sum("x"))).alias("x"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in moments.items()),
        )
        .withColumn("slope", F.expr("y / x"))
        .selectExpr(
            *PRODUCT_KEY,
            "observations",
            "if(slope < 0, 0, if(slope > 1, 1, slope)) AS incremental_share",
            "1.96 * sqrt(abs(yy - 2 * slope * xy + slope * slope * xx)) / abs(x)"
            " AS sampling_margin",
        )
    )
