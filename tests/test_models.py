"""Tests for the models: holdout accuracy, data leakage and sparse histories."""

from __future__ import annotations
from datetime import date

import numpy as np
import pandas as pd
import pytest

from salesmix.models import forecast, risk, segments
from salesmix.plans.flow import SalesPipeline
from salesmix.queries import models
from tests.compare import assert_same_rows, fetch_crosscheck_rows

NOVEMBER = date(2019, 11, 1)
DECEMBER = date(2019, 12, 1)

SERIES_SCHEMA = "sku string, marketplace string"
SALES_SCHEMA = f"kind string, {SERIES_SCHEMA}, date date, line_count long, qty double, unit_price double"
STOCKOUTS_SCHEMA = f"{SERIES_SCHEMA}, month_start date, out_of_stock_days long"


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def monthly_units(large_dir) -> dict[tuple, float]:
    units = {}
    for kind, sku, marketplace, day, _, qty, _ in fetch_crosscheck_rows(
        large_dir, "daily_sales"
    ):
        key = kind, sku, marketplace, day.replace(day=1)
        units[key] = units.get(key, 0.0) + qty
    return units


def series_sold_between(units: dict, start: date, end: date) -> set[tuple]:
    return {key[1:3] for key in units if key[0] == "Amazon" and start <= key[3] <= end}


def test_forecast_beats_naive_baseline(spark, large_dir, monthly_units):
    rows = models.demand_forecast(spark, large_dir).collect()
    expected = [
        (
            *series,
            month,
            *(monthly_units.get(("Amazon", *series, m), 0) for m in (month, NOVEMBER)),
        )
        for series in series_sold_between(monthly_units, date(2019, 9, 1), NOVEMBER)
        for month in (DECEMBER, date(2020, 1, 1), date(2020, 2, 1))
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    actual, baseline, predicted = np.array([row[3:] for row in rows]).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert np.abs(predicted - actual).sum() < 0.9 * np.abs(baseline - actual).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_liquidation_risk_has_high_auc_and_is_calibrated(
    spark, large_dir, monthly_units
):
    scored = models.liquidation_risk(spark, large_dir).toPandas()
    expected = []
    for series in series_sold_between(monthly_units, NOVEMBER, NOVEMBER):
        liquidation_qty = monthly_units.get(("Liquidation", *series, DECEMBER), 0)
        amazon_qty = monthly_units.get(("Amazon", *series, DECEMBER), 0)
        expected.append(
            (*series, liquidation_qty > 0 and liquidation_qty >= amazon_qty / 2)
        )
    assert_same_rows(scored.drop(columns="risk").itertuples(index=False), expected)
    positives = scored.liquidated.sum()
    negatives = (~scored.liquidated).sum()
    u_statistic = (
        scored.risk.rank()[scored.liquidated].sum() - positives * (positives + 1) / 2
    )
    assert scored.risk.between(0, 1).all()
    assert u_statistic / (positives * negatives) > 0.8
    assert scored.risk.mean() == pytest.approx(scored.liquidated.mean(), abs=0.03)


def test_future_data_does_not_leak_into_predictions(spark, data_root):
    pipeline = SalesPipeline.from_folder(spark, str(data_root / "sf0.01"))
    pipeline.store("daily_sales", "sku_stockouts", "price_limits")
    full_dfs = pipeline.daily_sales, pipeline.sku_stockouts, pipeline.price_limits
    past_dfs = [df.where(f"month_start < '{DECEMBER}'") for df in full_dfs]
    assert_same_rows(
        forecast.forecast_demand(*full_dfs[:2], pipeline.products, DECEMBER).drop(
            "actual_qty"
        ),
        forecast.forecast_demand(*past_dfs[:2], pipeline.products, DECEMBER).drop(
            "actual_qty"
        ),
    )
    assert_same_rows(
        risk.liquidation_risk(*full_dfs, DECEMBER).drop("liquidated"),
        risk.liquidation_risk(*past_dfs, DECEMBER).drop("liquidated"),
    )


def test_falls_back_to_recent_mean_when_model_cannot_be_fitted(spark, example_dir):
    no_examples_df = models.demand_forecast(spark, example_dir, date(2019, 2, 1))
    assert_same_rows(
        no_examples_df.where("marketplace = 'UK'").select("predicted_qty"), [(50,)] * 3
    )
    single_class_df = models.liquidation_risk(spark, example_dir, date(2019, 3, 1))
    assert_same_rows(single_class_df.select("risk"), [(0,)] * 3)


def test_messy_histories_give_finite_predictions(spark, messy_dir):
    april = date(2019, 4, 1)
    predicted = models.demand_forecast(spark, messy_dir, april).toPandas().predicted_qty
    assert len(predicted) and np.isfinite(predicted).all() and predicted.min() >= 0
    risks = models.liquidation_risk(spark, messy_dir, april).toPandas().risk
    assert len(risks) and risks.between(0, 1).all()


def test_segments_are_compact_clusters_of_expected_shares(spark, data_root):
    folder = str(data_root / "sf0.01")
    clustered = models.sku_mix_segments(spark, folder).toPandas()
    facts = pd.DataFrame(
        [(r[1], r[0], r[6]) for r in fetch_crosscheck_rows(folder, "monthly_facts")]
    )
    types = [
        "Liquidations",
        "Promotions",
        "Non-Amazon",
        "PPC",
        "Organic",
        "Shopify",
        "Wholesale",
    ]
    units = facts.pivot_table(2, 0, 1, "sum", fill_value=0)[types].clip(lower=0)
    expected = units.div(units.sum(axis=1), axis=0).dropna()
    shares = clustered.drop(columns="segment").itertuples(index=False)
    assert_same_rows(shares, expected.itertuples())

    points = clustered[segments.SHARES].to_numpy()
    labels = clustered.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_fewer_skus_than_segments(spark, example_dir):
    assert_same_rows(
        models.sku_mix_segments(spark, example_dir).select("segment"), [(0,), (1,)]
    )
