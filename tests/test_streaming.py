"""Tests that streams converge to the batch result regardless of arrival order or interruptions."""

from __future__ import annotations

import os
import random
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from salesmix.queries import streams
from salesmix.schemas import EXPORT_TABLES, SHEET_TABLES
from salesmix.sources.tables import LazyTables, table_path
from salesmix.storage import Folder
from salesmix.streaming.runner import stream_table
from salesmix.streaming.summary import SummaryStream
from tests import messy
from tests.builders import (
    EXAMPLE_TABLES,
    EXAMPLE_SUMMARY,
    append_rows,
    order_row,
    select_summary_columns,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.together import start_concurrent_cases


def raises_interrupted():
    return pytest.raises(StreamingQueryException, match="InterruptedError")


def write_sheet_tables(folder, tables) -> str:
    for table in SHEET_TABLES:
        append_rows(folder, table, tables[table])
    for table in EXPORT_TABLES:
        (folder / f"{table}.parquet").mkdir()
    return str(folder)


@pytest.fixture(scope="module")
def stopped_and_resumed(request, spark, tmp_path_factory):
    """Feed randomly ordered rows in three batches, failing the job just before it commits the second."""
    base_dir = tmp_path_factory.mktemp("streams")
    failing_paths = set()
    create_text = Folder.create_text

    def create_text_or_fail_once(self, name, text):
        if self.path in failing_paths:
            failing_paths.remove(self.path)
            raise InterruptedError
        create_text(self, name, text)

    def check_recovery(name: str) -> None:
        job = getattr(streams, name)
        tables = messy.tables(seed=11)
        input_dir = write_sheet_tables(base_dir / name / "in", tables)
        output_dir = f"{base_dir}/{name}/out"
        for table in EXPORT_TABLES:
            random.Random(1).shuffle(tables[table])

        def append_batch(batch_index: int) -> None:
            for table in EXPORT_TABLES:
                append_rows(input_dir, table, tables[table][batch_index::3])

        append_batch(0)
        job(spark, input_dir, output_dir)
        append_batch(1)
        failing_paths.add(f"{output_dir}/table/loads")
        with raises_interrupted():
            job(spark, input_dir, output_dir)
        append_batch(2)
        assert_matches_sql(job(spark, input_dir, output_dir), input_dir, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_or_fail_once)
        yield from start_concurrent_cases(
            request, "test_rows_in_any_order_with_a_stop_inside_a_batch", check_recovery
        )


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_sales",
        "stream_ppc_totals",
        "stream_stockouts",
        "stream_liquidation_alerts",
        "stream_orders_with_ppc",
        "stream_sales_summary",
    ],
)
def test_rows_in_any_order_with_a_stop_inside_a_batch(stopped_and_resumed, name):
    stopped_and_resumed[name].result()


def test_late_orders_update_alert_and_late_returns_retract_it(spark, tmp_path):
    input_dir = write_sheet_tables(tmp_path / "in", EXAMPLE_TABLES)
    output_dir = f"{tmp_path}/out"

    def append_order_and_get_alerts(day: str, qty: int) -> list[tuple]:
        append_rows(input_dir, "order_lines", [order_row(day, "a1", str(5 * qty), qty)])
        alerts = streams.stream_liquidation_alerts(spark, input_dir, output_dir)
        return collect_sorted_rows(
            alerts.select("alert_date", "qty_at_alert", "month_qty")
        )

    assert append_order_and_get_alerts("2019-01-20", 10) == [
        (date(2019, 1, 20), 10, 10)
    ]
    assert append_order_and_get_alerts("2019-01-10", 11) == [
        (date(2019, 1, 10), 11, 21)
    ]
    assert append_order_and_get_alerts("2019-01-05", -12) == []


def test_summary_stream_converges_with_processing_time_trigger(spark, tmp_path):
    input_dir = write_sheet_tables(tmp_path / "in", EXAMPLE_TABLES)
    for table in EXPORT_TABLES:
        append_rows(input_dir, table, EXAMPLE_TABLES[table])
    summary = SummaryStream(spark, LazyTables(spark, input_dir), f"{tmp_path}/out")
    sources = {
        name: stream_table(spark, table_path(input_dir, name), name)
        for name in EXPORT_TABLES
    }
    queries = summary.start(sources, every="1 second")
    try:
        deadline = time.monotonic() + 180
        while collect_sorted_rows(
            select_summary_columns(summary.read())
        ) != collect_sorted_rows(EXAMPLE_SUMMARY):
            assert time.monotonic() < deadline and not any(
                query.exception() for query in queries
            )
            time.sleep(1)
    finally:
        for query in queries:
            query.stop()
