"""Predict each SKU's probability of liquidation in the coming month using logistic regression."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesmix.functions.dates import month_index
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
from salesmix.schemas import SERIES_KEY
from salesmix.session import materialize, materialize_all

# A month is labelled as liquidated if liquidations make up at least half of its Amazon units.
_IS_LIQUIDATED = "liquidation_qty > 0 AND liquidation_qty >= qty / 2"

FEATURES = (
    "sold_off",
    "previous_sold_off",
    "earlier_sold_off",
    "sold_off * previous_sold_off",
    "sold_off * previous_sold_off * earlier_sold_off",
    "liquidation_share",
    "liquidation_share * ln(1 + lines)",
    "sell_off_rate",
    "price_limit IS NOT NULL",
    "least(greatest(coalesce(try_divide(price, price_limit), 1), 0.5), 2)",
    "ln(1 + lines)",
    "out_share",
    "ln(least(age, 24))",
)


def liquidation_risk(
    daily_sales: DataFrame, stockouts: DataFrame, limits: DataFrame, target_month: date
) -> DataFrame:
    """Predict `risk` in `target_month` for each series with sales in the preceding month.

    The model is trained on earlier months only. `liquidated` is the actual outcome.
    """
    cutoff = to_month_index(target_month) - 1
    activity, stockouts, limits = materialize_all(
        aggregate_monthly_activity(daily_sales),
        stockouts,
        limits.select("sku", month_index("month_start").alias("t"), "price_limit"),
    )
    origins = materialize(
        _build_forecast_origins(build_monthly_panel(activity, stockouts, cutoff)).join(
            limits, ["sku", "t"], "left"
        )
    )
    predictions = fit_and_predict(
        training=origins.filter(f"t < {cutoff}"),
        cases=origins.filter(f"t = {cutoff}"),
        features=FEATURES,
        family="binomial",
        fallback=col("sell_off_rate"),
    )
    actuals = activity.filter(f"t = {cutoff + 1}").selectExpr(
        *SERIES_KEY, f"{_IS_LIQUIDATED} AS liquidated"
    )
    return predictions.join(actuals, SERIES_KEY, "left").selectExpr(
        *SERIES_KEY,
        "coalesce(liquidated, false) AS liquidated",
        "round(prediction, 6) AS risk",
    )


def _build_forecast_origins(panel: DataFrame) -> DataFrame:
    """Build features for each month with sales; `label` flags liquidation in the next month."""
    liquidated_months_sql = rolling_sql("sum(sold_off)", LOOKBACK_MONTHS)
    selling_months_sql = rolling_sql("count_if(lines > 0)", LOOKBACK_MONTHS)
    return (
        panel.selectExpr("*", f"int({_IS_LIQUIDATED}) AS sold_off")
        .selectExpr(
            "*",
            "least(greatest(coalesce(try_divide(liquidation_qty, qty), 0), 0), 1)"
            " AS liquidation_share",
            f"{lag_sql('sold_off', 1)} AS previous_sold_off",
            f"{lag_sql('sold_off', 2)} AS earlier_sold_off",
            f"{liquidated_months_sql} / (1 + {selling_months_sql}) AS sell_off_rate",
            f"row_number() OVER ({SERIES_WINDOW_SQL}) AS age",
            f"lead(sold_off) OVER ({SERIES_WINDOW_SQL}) AS label",
        )
        .filter("lines > 0")
    )
