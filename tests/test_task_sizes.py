"""Tests that task count, not task size, grows with the input, without affecting results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import SparkSession

from salesmix.operators.partitioning import ROWS_PER_TASK_SETTING, partition_if_large
from salesmix.operators.sizes import estimate_largest_source_rows
from salesmix.plans.flow import SalesPipeline
from salesmix.queries import all_queries
from salesmix.queries.crosschecks import has_crosscheck
from salesmix.session import materialize
from tests.builders import EXAMPLE_TABLES, order_row, write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.test_scale import get_final_plan, max_partition_rows

# Outputs of iteratively fitted models, which depend on how the training data is partitioned.
MODEL_OUTPUT_COLUMNS = ("segment", "risk")

QUERIES = [
    "summarize_sales_types",
    "monthly_growth",
    "sales_mix_rollup",
    "sales_type_pivot",
    "sku_mix_segments",
    "top_skus_per_group",
    "stream_daily_sales",
    "liquidation_risk",
    "daily_net_sales",
    "daily_sales",
    "ppc_incrementality",
    "stream_sales_summary",
    "allocate_ppc",
    "allocate_unadvertised_as_organic",
    "capped_ppc_allocation",
    "monthly_net_sales",
]


def make_session(spark: SparkSession, rows_per_task: int) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set(ROWS_PER_TASK_SETTING, rows_per_task)
    return session


def write_catalogue(folder, num_skus: int) -> str:
    """Write input tables with `num_skus` SKUs, each with orders on ten days."""
    lines = [
        order_row(f"2019-01-{d}", f"a{n}", "$20")
        for n in range(num_skus)
        for d in range(10, 20)
    ]
    listings = [(f"a{n}", f"S{n}") for n in range(num_skus)]
    folder.mkdir()
    return write_tables(
        folder, EXAMPLE_TABLES | {"order_lines": lines, "asin_map": listings}
    )


def get_stage_task_counts(spark: SparkSession, tag: str) -> set[int]:
    """Return the distinct task counts across the stages of jobs tagged with `tag`."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(tag))
    stages = (
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    return {stage.numTasks for stage in stages if stage}


@pytest.mark.parametrize("step", ["daily_ledger", "daily_sales", "daily_channel_sales"])
def test_partition_size_stays_bounded_as_input_grows(spark, tmp_path, step):
    session = make_session(spark, rows_per_task=1_000)
    for num_skus in (400, 1_600):
        pipeline = SalesPipeline.from_folder(
            session, write_catalogue(tmp_path / str(num_skus), num_skus)
        )
        daily_df = materialize(getattr(pipeline, step))
        assert daily_df.filter("sku LIKE 'S%'").count() == 10 * num_skus
        assert max_partition_rows(daily_df) < 1_500


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_partition_sizing_adds_no_shuffles(spark, messy_dir, threshold):
    def count_shuffles(rows_per_task: int) -> int:
        session = make_session(spark, rows_per_task)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        plan = get_final_plan(
            SalesPipeline.from_folder(session, messy_dir).monthly_ledger
        )
        return len(re.findall("Exchange hashpartitioning", plan))

    assert count_shuffles(rows_per_task=300) <= count_shuffles(rows_per_task=10**9)


def test_row_estimate_is_accurate_for_highly_compressed_data(spark, tmp_path):
    spark.range(600_000, numPartitions=6).selectExpr("'S' AS sku").write.parquet(
        f"{tmp_path}/t"
    )
    estimate = estimate_largest_source_rows(spark.read.parquet(f"{tmp_path}/t"))
    assert estimate == pytest.approx(600_000, rel=0.05)


def test_small_or_unknown_size_inputs_are_not_repartitioned(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id bigint"
    )
    for df in (spark.range(100), unknown_size_df):
        assert partition_if_large(df, "id") is df
    with pytest.raises(ValueError, match="at least 1"):
        partition_if_large(make_session(spark, rows_per_task=0).range(1), "id")


@pytest.mark.parametrize("name", QUERIES)
def test_task_count_scales_with_order_line_count(spark, messy_dir, name):
    line_count = spark.read.parquet(f"{messy_dir}/order_lines.parquet").count()
    session = make_session(spark, rows_per_task=line_count // 26)
    query = all_queries()[name]
    spark.sparkContext.addJobTag(name)
    try:
        result = materialize(query(session, messy_dir))
    finally:
        spark.sparkContext.removeJobTag(name)
    # The session has 2 shuffle partitions. Streams are sized by bytes, so they get fewer than 26 tasks.
    assert max(get_stage_task_counts(spark, name)) >= (
        16 if name.startswith("stream") else 26
    )
    if has_crosscheck(name):
        assert_matches_sql(result, messy_dir, name)
    else:
        assert_same_rows(
            result.drop(*MODEL_OUTPUT_COLUMNS),
            query(spark, messy_dir).drop(*MODEL_OUTPUT_COLUMNS),
        )
