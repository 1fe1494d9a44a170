"""Forecast monthly Amazon units per SKU and marketplace.

Most series are too short and sparse to model individually, so one Poisson regression is fitted
across all of them. Every past month in which a series was active serves as a training origin:
features use the data available at that time, and labels come from the following months.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from salesmix.models.panel import (
    SERIES_WINDOW_SQL,
    LOOKBACK_MONTHS,
    lag_sql,
    fit_and_predict,
    to_month_index,
    aggregate_monthly_activity,
    build_monthly_panel,
    rolling_sql,
)
from salesmix.operators.catalog import attach_product
from salesmix.operators.skew import join_lookup
from salesmix.schemas import SERIES_KEY
from salesmix.session import materialize, materialize_all

# A series is forecast if it had sales within this many months.
ACTIVE_MONTHS = 3

# Beyond this horizon, the same month of the prior year has not been observed yet.
MAX_HORIZON = 12

# A price this far below its recent high is treated as a liquidation, which often precedes delisting.
LIQUIDATION_DISCOUNT = 0.2

# Additive smoothing for seasonal ratios, in order lines. Shrinks small groups' ratios toward 1.
SEASON_PRIOR_LINES = 30

# Demand levels use order lines rather than units, which a single bulk order can distort.
FEATURES = (
    "ln(1 + lines)",
    "ln(0.1 + recent_lines)",
    "ln(0.1 + yearly_lines)",
    "lines = 0",
    "is_new",
    "out_share",
    "previous_out_share",
    "sell_off",
    "sell_off * previous_sell_off",
    "sell_off * previous_sell_off * earlier_sell_off",
    "sell_off * (horizon - 1)",
    "sell_off * previous_sell_off * (horizon - 1)",
    "horizon",
    "coalesce(group_season, 0)",
    "coalesce(overall_season, 0)",
)


def forecast_demand(
    daily_sales: DataFrame,
    stockouts: DataFrame,
    products: DataFrame,
    first_month: date,
    months: int = 3,
) -> DataFrame:
    """Forecast `months` months starting at `first_month`, using only earlier data.

    `actual_qty` holds the units sold; `baseline_qty` is a naive forecast from the last known month.
    """
    if not 1 <= months <= MAX_HORIZON:
        raise ValueError(f"months must be from 1 to {MAX_HORIZON}, not {months}")
    cutoff = to_month_index(first_month) - 1
    activity, stockouts, product_groups = materialize_all(
        aggregate_monthly_activity(daily_sales),
        stockouts,
        products.select("sku", "product_group"),
    )
    history = attach_product(activity.filter(col("t") <= cutoff), product_groups)
    origins = attach_product(
        _build_forecast_origins(
            build_monthly_panel(activity, stockouts, cutoff), months
        ),
        product_groups,
    )
    for keys, feature_name in (
        (["product_group"], "group_season"),
        ([], "overall_season"),
    ):
        seasonality = _prior_year_log_change(history, keys, months, feature_name)
        origins = join_lookup(origins, seasonality, [*keys, "t", "horizon"], "left")
    origins = materialize(origins)

    predictions = fit_and_predict(
        training=origins.filter(f"t + horizon <= {cutoff}"),
        cases=origins.filter(f"t = {cutoff}"),
        features=FEATURES,
        family="poisson",
        fallback=expr("greatest(recent_qty, 0)"),
    )
    first_month_sql = f"DATE '{first_month.replace(day=1).isoformat()}'"
    actuals = activity.filter(f"t > {cutoff}").selectExpr(
        *SERIES_KEY, "month_start", "qty AS actual_qty"
    )
    return (
        predictions.withColumn(
            "month_start", expr(f"add_months({first_month_sql}, horizon - 1)")
        )
        .join(actuals, [*SERIES_KEY, "month_start"], "left")
        .selectExpr(
            *SERIES_KEY,
            "month_start",
            "coalesce(actual_qty, 0) AS actual_qty",
            "qty AS baseline_qty",
            "round(prediction, 4) AS predicted_qty",
        )
    )


def _build_forecast_origins(panel: DataFrame, months: int) -> DataFrame:
    """Build one row per active series, month and horizon; `label` is the target month's units."""
    flagged = panel.selectExpr(
        "*",
        f"int(coalesce(price <= {1 - LIQUIDATION_DISCOUNT} * {rolling_sql('max(price)', 6)}, false))"
        " AS sell_off",
    )
    labels_sql = ", ".join(
        f"lead(qty, {h}) OVER ({SERIES_WINDOW_SQL})" for h in range(1, months + 1)
    )
    return (
        flagged.selectExpr(
            *SERIES_KEY,
            "t",
            "lines",
            "qty",
            "out_share",
            "sell_off",
            f"{rolling_sql('avg(lines)', ACTIVE_MONTHS)} AS recent_lines",
            f"{rolling_sql('avg(qty)', ACTIVE_MONTHS)} AS recent_qty",
            f"{rolling_sql('avg(lines)', LOOKBACK_MONTHS)} AS yearly_lines",
            f"row_number() OVER ({SERIES_WINDOW_SQL}) = 1 AS is_new",
            f"{lag_sql('out_share', 1)} AS previous_out_share",
            f"{lag_sql('sell_off', 1)} AS previous_sell_off",
            f"{lag_sql('sell_off', 2)} AS earlier_sell_off",
            f"array({labels_sql}) AS later_qty",
        )
        .filter("recent_lines > 0")
        .selectExpr("*", f"explode(sequence(1, {months})) AS horizon")
        .selectExpr(
            "* EXCEPT (later_qty)",
            "greatest(element_at(later_qty, horizon), 0) AS label",
        )
    )


def _prior_year_log_change(
    history: DataFrame, keys: Sequence[str], months: int, output_col: str
) -> DataFrame:
    """Compute the log change in order lines over the same span a year earlier, per month and horizon."""
    # Each month is the base for the origins 12 and 13 months later, and one origin's outcome.
    stack_sql = "stack(3, t + 12, lines / 2, 0D, t + 13, lines / 2, 0D, t + 12 - horizon, 0D, lines)"
    log_change_sql = f"ln((sum(outcome) + {SEASON_PRIOR_LINES}) / (sum(base) + {SEASON_PRIOR_LINES}))"
    return (
        history.groupBy(*keys, "t")
        .agg(expr("double(sum(lines)) AS lines"))
        .selectExpr("*", f"explode(sequence(1, {months})) AS horizon")
        .selectExpr(*keys, "horizon", f"{stack_sql} AS (t, base, outcome)")
        .groupBy(*keys, "t", "horizon")
        .agg(expr(f"if(count_if(base > 0) = 2, {log_change_sql}, 0) AS {output_col}"))
    )
