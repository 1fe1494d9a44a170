"""Tests that query plans handle skew, avoid unnecessary reads and broadcast only small tables."""

from __future__ import annotations

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, row_number, spark_partition_id

from salesmix.analytics.families import listing_families
from salesmix.analytics.liquidations import liquidations_with_carried_limits
from salesmix.operators import limits, skew
from salesmix.operators.sizes import (
    MEMORY_EXPANSION_FACTOR,
    can_broadcast,
    estimate_source_bytes,
)
from salesmix.plans.default_limits import refresh_limits
from salesmix.plans.flow import SalesPipeline
from salesmix.queries import all_queries
from salesmix.session import get_shared_folder
from tests.builders import (
    EXAMPLE_TABLES,
    EXAMPLE_SUMMARY,
    order_row,
    select_summary_columns,
    write_tables,
)
from tests.compare import assert_same_rows


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a query and return the total number of shuffle records written."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def eager_to_split(spark):
    """Return a session with AQE size thresholds lowered so test data triggers skew handling."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def make_skewed_df(session) -> DataFrame:
    """Create a DataFrame of 60,000 rows, a third of which have key 0."""
    key_expr = "if(id % 3 = 0, 0, id % 1000) AS key"
    return session.range(60_000, numPartitions=16).selectExpr(
        "id", key_expr, "id % 7 AS units"
    )


def test_join_with_aggregated_lookup_splits_skewed_partition(eager_to_split):
    df = make_skewed_df(eager_to_split)
    joined = skew.join_lookup(df, df.groupBy("key").count(), ["key"], "left")
    assert "skew=true" in get_final_plan(joined)


def test_group_totals_match_window_without_partition_skew(eager_to_split):
    eager_to_split.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    df = make_skewed_df(eager_to_split)
    totals = skew.compute_group_totals(df, ["key"], "id", F.sum("units").alias("total"))
    joined = skew.attach_group_totals(df, totals, ["key"], "id")
    expected = df.select("id", F.sum("units").over(Window.partitionBy("key")))
    assert_same_rows(joined.select("id", "total"), expected)
    assert max_partition_rows(joined) < 6_000


def test_salt_bucket_count_is_configurable_per_session(eager_to_split):
    eager_to_split.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    eager_to_split.conf.set("spark.sql.shuffle.partitions", "96")
    eager_to_split.conf.set(skew.SALT_BUCKETS_SETTING, "512")
    df = eager_to_split.range(4_000, numPartitions=2).selectExpr(
        "id", "least(id, 9) AS key"
    )
    totals = skew.compute_group_totals(df, ["key"], "id", count("*").alias("total"))
    joined = skew.attach_group_totals(df, totals, ["key"], "id")
    rows = joined.select("total", spark_partition_id().alias("task")).collect()
    assert sorted(row.total for row in rows) == [1] * 9 + [3_991] * 3_991
    assert len({row.task for row in rows if row.total > 1}) > 64
    with pytest.raises(ValueError, match="multiple of 64"):
        skew.attach_group_totals(df, totals, ["key"], "id", slices=100)


def test_forward_filled_limits_use_skew_join_without_force_setting(eager_to_split):
    eager_to_split.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    literals = [
        "'US' AS marketplace",
        "'Amazon' AS channel",
        "DATE '2019-03-05' AS date",
        "1D AS qty",
    ]
    lines = make_skewed_df(eager_to_split).selectExpr(
        "key AS asin", "id / 7 AS unit_price", *literals
    )
    listings = eager_to_split.range(1000).selectExpr(
        "id AS asin", "concat('S', id) AS sku"
    )
    price_limits = listings.selectExpr(
        "sku", "DATE '2019-01-01' AS month_start", "3D AS price_limit"
    )
    liquidations = liquidations_with_carried_limits(lines, listings, price_limits)
    assert re.search(
        r"skew=true\) \[sku#\d+, month_start", get_final_plan(liquidations)
    )
    hot_sku_row = next(row for row in liquidations.collect() if row.sku == "S0")
    assert (hot_sku_row.amazon_qty, hot_sku_row.liquidation_qty) == (20_040, 8)


def test_running_totals_match_window_without_partition_skew(eager_to_split):
    df = make_skewed_df(eager_to_split)
    sort_order = [desc("units"), asc("id")]
    ranked = skew.with_running_totals(df, ["key"], sort_order, ["units"])
    window = Window.partitionBy("key")
    expected = df.select(
        "id",
        row_number().over(window.orderBy(*sort_order)),
        F.sum("units").over(window.orderBy(*sort_order)),
        F.sum("units").over(window),
    )
    assert_same_rows(
        ranked.select("id", "place", "running_units", "total_units"), expected
    )
    assert max_partition_rows(ranked.filter("place > 0")) < 10_000


def test_large_lookup_joins_shuffle_only_exception_candidates(
    shuffling_spark, tmp_path
):
    valid_rows = [order_row("2019-01-05", "a1", f"${20 + n}") for n in range(3000)]
    folder = write_tables(
        tmp_path,
        EXAMPLE_TABLES | {"order_lines": EXAMPLE_TABLES["order_lines"] + valid_rows},
    )
    exceptions = SalesPipeline.from_folder(shuffling_spark, folder).order_exceptions
    assert 0 < count_shuffled_rows(exceptions) < 100
    reasons = ["price", "customer_pays", "zero_qty", "no_sku", "no_limit"]
    assert sorted(row.reason for row in exceptions.collect()) == sorted(reasons)


def test_large_highly_compressed_limits_table_is_not_broadcast(spark, tmp_path):
    skus = spark.range(80_000).selectExpr(
        "concat('S', id) AS sku", "DATE '2019-01-05' AS date"
    )
    refresh_limits(skus, f"{tmp_path}/liquidation_limits.parquet")
    price_limits = SalesPipeline.from_folder(spark, str(tmp_path)).price_limits
    assert estimate_source_bytes(price_limits) * MEMORY_EXPANSION_FACTOR < 10 * 2**20
    assert not can_broadcast(price_limits)
    plan = (
        limits.attach_price_limit(skus, price_limits)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Broadcast" not in plan.toString()


def test_listing_families_handle_long_chains_hubs_and_random_graphs(spark):
    rng = random.Random(2)
    chain = [f"chain{n}" for n in rng.sample(range(400), 400)]
    edges = {(f"link{n}", sku) for n in range(399) for sku in chain[n : n + 2]}
    edges |= {(f"step{n}", f"sorted{m:03}") for n in range(200) for m in (n, n + 1)}
    edges |= {("hub", f"spoke{n}") for n in range(1500)}
    edges |= {(f"x{rng.randrange(300)}", f"x{rng.randrange(300)}") for _ in range(330)}

    families: list[tuple[set, set]] = []
    for asin, sku in edges:
        connected = [
            family for family in families if asin in family[0] or sku in family[1]
        ]
        merged = {asin}.union(*(f[0] for f in connected)), {sku}.union(
            *(f[1] for f in connected)
        )
        families = [family for family in families if family not in connected] + [merged]
    expected = [
        (sku, min(skus), len(skus), len(asins))
        for asins, skus in families
        for sku in skus
    ]
    assert_same_rows(
        listing_families(spark.createDataFrame(edges, ["asin", "sku"])), expected
    )


def test_only_lookups_known_to_be_small_are_broadcast(spark, data_root):
    folder = str(data_root / "sf0.01")
    assert can_broadcast(SalesPipeline.from_folder(spark, folder).price_limits)
    assert not can_broadcast(
        spark.createDataFrame(spark.sparkContext.parallelize([("a", "A")]))
    )
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert not can_broadcast(
        SalesPipeline.from_folder(low_threshold_session, folder).price_limits
    )


@pytest.fixture
def verbose_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def test_order_lines_are_parsed_once_and_aggregated_before_shuffle(
    verbose_spark, data_root
):
    pipeline = SalesPipeline.from_folder(verbose_spark, str(data_root / "sf0.001"))
    plan = get_final_plan(pipeline.monthly_ledger)
    assert "Broadcast" not in plan
    assert not re.search("listing_title|refunded|file_name", plan)
    assert len([line for line in plan.splitlines() if "RLIKE(price" in line]) == 1
    shuffle_keys = re.findall(r"hashpartitioning\((.*), 8\)", re.sub(r"#\d+", "", plan))
    assert "asin, marketplace, date, channel, unit_price" in shuffle_keys
    # The daily and monthly aggregations both reuse the partitioning of the limits join.
    assert not [
        keys for keys in shuffle_keys if "marketplace" in keys and "month_start" in keys
    ]


def test_materialized_daily_sales_roll_up_to_months_in_one_shuffle(
    verbose_spark, messy_dir
):
    pipeline = SalesPipeline.from_folder(verbose_spark, messy_dir)
    pipeline.store("daily_sales")
    plan = re.sub(r"#\d+", "", get_final_plan(pipeline.monthly_ledger))
    daily_sales_keys, promotion_dedup_keys = re.findall(
        r"hashpartitioning\((.*), 8\)", plan
    )
    assert daily_sales_keys == "sku, marketplace, month_start"
    assert "Promotions" in promotion_dedup_keys
    unmaterialized_pipeline = SalesPipeline.from_folder(verbose_spark, messy_dir)
    assert_same_rows(pipeline.monthly_ledger, unmaterialized_pipeline.monthly_ledger)


def test_daily_report_does_not_reshuffle_daily_aggregates(verbose_spark, data_root):
    report = SalesPipeline.from_folder(
        verbose_spark, str(data_root / "sf0.001")
    ).daily_total_report
    plan_above_scan = re.split("FileScan.*order_lines", get_final_plan(report))[0]
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), 8\)", re.sub(r"#\d+", "", plan_above_scan)
    )
    assert shuffle_keys == [
        "sku, marketplace, month_start",
        "asin",
        "asin, marketplace, date, channel",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "summarize_sales_types",
        "unit_reconciliation",
        "liquidations_with_carried_limits",
        "revenue_against_receipts",
        "observed_normal_prices",
        "ppc_incrementality",
    ],
)
def test_branching_queries_scan_order_lines_once(verbose_spark, messy_dir, name):
    plan = get_final_plan(all_queries()[name](verbose_spark, messy_dir))
    assert len(re.findall("FileScan.*order_lines", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_top_skus_apply_partial_group_limit_before_shuffle(spark, messy_dir):
    plan = get_final_plan(all_queries()["top_skus_per_group"](spark, messy_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_shuffle_file_loss_does_not_rescan_order_lines(spark, tmp_path):
    summary = SalesPipeline.from_folder(
        spark, write_tables(tmp_path, EXAMPLE_TABLES)
    ).sales_summary
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for parquet_file in (tmp_path / "order_lines.parquet").iterdir():
        parquet_file.write_bytes(b"")
    assert_same_rows(select_summary_columns(summary), EXAMPLE_SUMMARY)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("current", [None, "file:/elsewhere/1", "hdfs://node/work/1"])
def test_shared_folder_uses_configured_checkpoint_dir(current):
    checkpoint_dirs = [current]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda folder: checkpoint_dirs.append(f"{folder}/1"),
    )
    settings = {"spark.checkpoint.dir": "hdfs://node/work"}
    session = SimpleNamespace(sparkContext=context, conf=settings)
    assert get_shared_folder(session) == "hdfs://node/work/1"
