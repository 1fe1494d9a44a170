"""Monthly panel data per SKU and marketplace, and the regression fitted to it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from salesmix.analytics.availability import filter_stockout_months
from salesmix.functions.dates import month_index
from salesmix.operators.partitioning import partition_if_large
from salesmix.schemas import MONTH_KEY, SERIES_KEY

# Maximum feature lookback. Each series is padded for up to this many months after a sale.
LOOKBACK_MONTHS = 12

SERIES_WINDOW_SQL = "PARTITION BY sku, marketplace ORDER BY t"


def to_month_index(month: date) -> int:
    """Return the `month_index` of a date."""
    return month.year * 12 + month.month - 1


def lag_sql(expr: str, months: int) -> str:
    """Return SQL that lags `expr` by `months` months, defaulting to 0 before the series starts."""
    return f"lag({expr}, {months}, 0) OVER ({SERIES_WINDOW_SQL})"


def rolling_sql(agg_expr: str, months: int) -> str:
    """Return SQL for a rolling aggregate over a series' last `months` rows, current row included."""
    return f"{agg_expr} OVER ({SERIES_WINDOW_SQL} ROWS {months - 1} PRECEDING)"


def aggregate_monthly_activity(daily_sales: DataFrame) -> DataFrame:
    """Aggregate Amazon orders by month into `lines`, `qty`, `liquidation_qty` and mean `price`.

    `t` is the month index.
    """
    return (
        daily_sales.filter("kind <> 'Non-Amazon'")
        .groupBy(*MONTH_KEY)
        .agg(
            F.expr("sum(line_count) FILTER (WHERE kind = 'Amazon') AS lines"),
            F.expr("sum(qty) FILTER (WHERE kind = 'Amazon') AS qty"),
            F.expr("sum(if(kind = 'Liquidation', qty, 0)) AS liquidation_qty"),
            F.expr("avg(unit_price) FILTER (WHERE kind = 'Amazon') AS price"),
        )
        .withColumn("t", month_index("month_start"))
    )


def build_monthly_panel(
    activity: DataFrame, stockouts: DataFrame, last_month: int
) -> DataFrame:
    """Build a panel from `aggregate_monthly_activity` through `last_month`, zero-filling gaps.

    Later months are excluded to prevent data leakage. `out_share` is the fraction of the month
    that the SKU was out of stock.
    """
    next_sale = lead("t", 1, last_month + 1).over(
        Window.partitionBy(*SERIES_KEY).orderBy("t")
    )
    stockout_shares = filter_stockout_months(stockouts).select(
        *SERIES_KEY,
        month_index("month_start").alias("t"),
        F.expr("out_days / day(last_day(month_start)) AS out_share"),
    )
    panel = (
        activity.filter(col("t") <= last_month)
        .withColumn("next_sale", next_sale)
        .selectExpr("*", f"least(next_sale - t - 1, {LOOKBACK_MONTHS}) AS quiet_months")
        .selectExpr("*", "explode(sequence(0, quiet_months)) AS idle")
        .selectExpr(
            *SERIES_KEY,
            "t + idle AS t",
            *(
                f"if(idle = 0, {name}, 0) AS {name}"
                for name in ("lines", "qty", "liquidation_qty")
            ),
            "if(idle = 0, price, NULL) AS price",
        )
        .join(stockout_shares, [*SERIES_KEY, "t"], "left")
        .fillna({"out_share": 0.0})
    )
    # Features are window functions over each series, so they sort within these partitions.
    return partition_if_large(panel, *SERIES_KEY)


def fit_and_predict(
    training: DataFrame,
    cases: DataFrame,
    features: Sequence[str],
    family: str,
    fallback: Column,
) -> DataFrame:
    """Fit a lightly regularised generalised linear model of `label` and add `prediction` to `cases`.

    `features` are SQL expressions. `fallback` is used as the prediction only when no model can be
    fitted, because the training set is empty or its label is constant.
    """
    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(f'double({f})' for f in features)})")
    )
    examples = training.select(
        col("label").cast("double"), feature_vector.alias("features")
    ).persist()
    try:
        num_examples, has_label_variance = examples.selectExpr(
            "count(*)", "min(label) < max(label)"
        ).first()
        if not has_label_variance:
            return cases.withColumn("prediction", fallback)
        regression = GeneralizedLinearRegression(
            family=family, regParam=1 / num_examples, tol=1e-3
        )
        model = regression.fit(examples)
    finally:
        examples.unpersist()
    return model.transform(cases.withColumn("features", feature_vector))
