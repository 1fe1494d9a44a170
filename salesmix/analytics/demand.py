"""Demand analytics: sales velocity, promotion lift, seasonality and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lead,
    lit,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from salesmix.functions.dates import month_index
from salesmix.functions.numbers import ZERO_TOLERANCE
from salesmix.schemas import DAY_KEY, PRODUCT_KEY, SERIES_KEY


def _lookback_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a `day_index` range window from `start_offset` to `end_offset` days before each row."""
    return (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("day_index")
        .rangeBetween(-start_offset, -end_offset)
    )


def rolling_sales_velocity(daily_net_sales: DataFrame) -> DataFrame:
    """Sum net units over the trailing 7 and 28 calendar days. Missing days count as 0."""
    return (
        daily_net_sales.withColumn("day_index", unix_date("date"))
        .select(
            *DAY_KEY,
            "net_qty",
            F.sum("net_qty").over(_lookback_window(6, 0)).alias("qty_7d"),
            F.sum("net_qty").over(_lookback_window(27, 0)).alias("qty_28d"),
            count("*").over(_lookback_window(27, 0)).alias("sale_days_28d"),
        )
        .selectExpr("*", "qty_28d / 28 AS velocity")
    )


def promotion_lift(
    daily_sales: DataFrame, promotions: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Compare each promotion day's Amazon units with the non-promotion mean of the lookback window."""
    amazon_sales = daily_sales.filter("kind = 'Amazon'").selectExpr(
        *DAY_KEY, "qty", "false AS promoted"
    )
    promotion_days = promotions.filter("qty > 0").selectExpr(
        *DAY_KEY, "0D AS qty", "true AS promoted"
    )
    baseline_window = _lookback_window(lookback_days, 1)
    non_promotion_units = expr("sum(if(promoted, 0, sold_qty))").over(baseline_window)
    return (
        amazon_sales.unionByName(promotion_days)
        .groupBy(*DAY_KEY)
        .agg(expr("sum(qty) AS sold_qty"), expr("bool_or(promoted) AS promoted"))
        .withColumn("day_index", unix_date("date"))
        .withColumns(
            {
                "baseline_days": (
                    lookback_days - count_if("promoted").over(baseline_window)
                ).cast("int"),
                "ordinary_units": zeroifnull(non_promotion_units),
            }
        )
        .filter("promoted")
        .selectExpr(
            *DAY_KEY,
            "sold_qty",
            "baseline_days",
            "try_divide(ordinary_units, baseline_days) AS baseline_qty",
            "sold_qty - try_divide(ordinary_units, baseline_days) AS lift_qty",
        )
    )


def seasonal_index(monthly_net_sales: DataFrame) -> DataFrame:
    """Compute monthly seasonal indices for product groups with at least a year of history.

    Indices are relative to the average month. Missing months within a group's history count as 0.
    """
    series_key = ["marketplace", *PRODUCT_KEY]
    monthly_totals_sql = ", ".join(
        f"sum(if(month_index % 12 = {m}, net_qty, 0))" for m in range(12)
    )
    # Occurrences of this calendar month between the first and last month, inclusive.
    year_count_sql = (
        "floor((last_month - position) / 12) - floor((first_month - 1 - position) / 12)"
    )
    series_mean = avg("mean_qty").over(Window.partitionBy(*series_key))
    return (
        monthly_net_sales.withColumn("month_index", month_index("month_start"))
        .groupBy(*series_key)
        .agg(
            expr("min(month_index) AS first_month"),
            expr("max(month_index) AS last_month"),
            expr(f"array({monthly_totals_sql}) AS totals"),
        )
        .filter("last_month - first_month >= 11")
        .selectExpr("*", "posexplode(totals) AS (position, total)")
        .selectExpr(
            *series_key,
            "position + 1 AS month_number",
            f"int({year_count_sql}) AS years",
            f"total / ({year_count_sql}) AS mean_qty",
        )
        .withColumn(
            "season_index",
            when(series_mean >= ZERO_TOLERANCE, col("mean_qty") / series_mean),
        )
    )


def daily_sales_anomalies(
    daily_sales: DataFrame, products: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Find days on which a brand's Amazon sales are outliers for the month.

    The score is the deviation from the monthly median divided by the median absolute deviation
    (floored at 1), which is robust to duplicated or missing exports. Days without sales count as 0.
    """
    brand_month_key = ["marketplace", "brand", "month_start"]
    month_days_sql = "sequence(1, day(last_day(month_start)))"
    monthly_stats = (
        daily_sales.filter("kind = 'Amazon'")
        .join(products.filter("brand IS NOT NULL"), "sku")
        .groupBy(*brand_month_key, expr("day(date) AS day"))
        .agg(expr("sum(qty) AS qty"))
        .groupBy(*brand_month_key)
        # At most 31 entries, one per day of the month.
        .agg(expr("map_from_entries(collect_list(struct(day, qty))) AS sold"))
        .selectExpr(
            *brand_month_key,
            f"transform({month_days_sql}, d -> coalesce(try_element_at(sold, d), 0)) AS days",
        )
        .selectExpr("*", f"{_median_sql('days')} AS median_qty")
        .selectExpr("*", "transform(days, qty -> abs(qty - median_qty)) AS distances")
        .selectExpr("*", f"{_median_sql('distances')} AS mad")
    )
    return (
        monthly_stats.selectExpr("*", "posexplode(days) AS (position, qty)")
        .selectExpr(
            "marketplace",
            "brand",
            "date_add(month_start, position) AS date",
            "qty",
            "median_qty",
            "mad",
            "(qty - median_qty) / greatest(mad, 1) AS score",
        )
        .filter(F.abs("score") > threshold)
    )


def _median_sql(array_col: str) -> str:
    sorted_sql = f"sort_array({array_col})"
    size_sql = f"size({array_col})"
    return (
        f"({sorted_sql}[({size_sql} - 1) DIV 2] + {sorted_sql}[{size_sql} DIV 2]) / 2"
    )


def intermittent_demand_rate(
    daily_net_sales: DataFrame, weight: float = 0.1
) -> DataFrame:
    """Estimate the daily rate of intermittent demand using Croston's method (1972).

    Demand size and inter-demand interval are each exponentially smoothed. The recurrence is unrolled
    into a weighted sum: an observation followed by k others has coefficient weight * (1 - weight)^k,
    and the initial observation has coefficient (1 - weight)^k.
    """
    if not 0 < weight <= 1:
        raise ValueError(f"weight must be above 0 and at most 1, not {weight}")
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("date"))
    demand = daily_net_sales.filter("net_qty > 0").withColumns(
        {
            "decay": F.pow(lit(1 - weight), row_number().over(recency_window) - 1),
            "gap": datediff("date", lead("date").over(recency_window)),
            "is_first_gap": lead("date", 2).over(recency_window).isNull(),
        }
    )
    return (
        demand.groupBy(*SERIES_KEY)
        .agg(
            expr("count(*) AS demand_days"),
            expr("max(date) AS last_date"),
            expr(
                f"sum(net_qty * decay * if(gap IS NULL, 1, {weight}D)) AS demand_size"
            ),
            expr(f"sum(gap * decay * if(is_first_gap, 1, {weight}D)) AS gap_days"),
        )
        .filter("demand_days >= 2")
        .selectExpr("*", "demand_size / gap_days AS daily_rate")
    )
