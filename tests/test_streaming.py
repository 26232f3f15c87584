"""Test that streaming results match batch results regardless of arrival order and restarts."""

from __future__ import annotations

from collections.abc import Callable
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plumbline.operators.catalog import filter_newer_reports
from plumbline.plans.loading import summarize_stored_reports
from plumbline.queries import streams_sql
from plumbline.queries.dashboards import listed_comments
from plumbline.runtime import materialize
from plumbline.sources.inputs import stream_input
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming import actions, schedules
from tests.books import build_report_sheets, workbook
from tests.results import assert_matches_sql, assert_rows_equal
from tests.tables import append_input_file


class CrashingWarehouse(Warehouse):
    """Simulates a crash after a micro-batch is committed but before Spark checkpoints it."""

    def commit(self, loads, marks=None):
        super().commit(loads, marks)
        if any(load.keeps_earlier for load in loads.values()):
            raise ConnectionError("stopped after the commit")


@pytest.fixture
def replay(spark, tmp_path):
    """Provide a function that streams three files, crashing on the second and restarting with the third."""

    def replay_batches(
        table: str, batches: list[list[dict]], start_query: Callable
    ) -> Warehouse:
        def process_available(warehouse_cls: type[Warehouse]) -> None:
            stream_df = stream_input(spark, str(tmp_path), table, files_per_batch=1)
            start_query(
                stream_df, warehouse_cls(spark, str(tmp_path / "live"))
            ).awaitTermination()

        append_input_file(tmp_path, table, batches[0])
        process_available(Warehouse)
        append_input_file(tmp_path, table, batches[1])
        with pytest.raises(StreamingQueryException, match="stopped after the commit"):
            process_available(CrashingWarehouse)
        append_input_file(tmp_path, table, batches[2])
        process_available(Warehouse)
        return Warehouse(spark, str(tmp_path / "live"))

    return replay_batches


@pytest.fixture
def shuffled(replay, awkward_data):
    def replay_out_of_order(table: str, start_query: Callable) -> Warehouse:
        rows = pq.read_table(f"{awkward_data}/{table}.parquet").to_pylist()
        Random(11).shuffle(rows)
        return replay(table, [rows[batch_no::3] for batch_no in range(3)], start_query)

    return replay_out_of_order


def test_requests(shuffled, awkward_data):
    warehouse = shuffled("action_requests", actions.follow_requests)
    log_df = warehouse.read("actions").drop("exported_at")
    assert_matches_sql(log_df, streams_sql.STREAM_RECORD_ACTIONS, awkward_data)
    processed_ids_df = (
        warehouse.read("rejected_requests")
        .select("request_id")
        .union(log_df.select("action_id"))
    )
    assert_matches_sql(
        processed_ids_df,
        "SELECT DISTINCT request_id FROM action_requests",
        awkward_data,
    )


def test_pending_comments(spark, shuffled, awkward_data):
    comment_counts_df = materialize(listed_comments(spark, awkward_data))
    store = shuffled(
        "action_log",
        lambda log_df, store: actions.follow_pending_comments(
            log_df, comment_counts_df, store
        ),
    )
    assert_matches_sql(
        store.read("pending_comments"),
        streams_sql.STREAM_PENDING_COMMENTS,
        awkward_data,
    )


def test_sprint_activity(shuffled, awkward_data):
    store = shuffled("action_log", actions.follow_sprint_activity)
    assert_matches_sql(
        store.read("sprint_activity"), streams_sql.STREAM_SPRINT_ACTIVITY, awkward_data
    )


def test_document_states(shuffled, awkward_data):
    states_df = shuffled("action_log", actions.follow_document_states).read(
        "document_states"
    )
    assert_matches_sql(
        states_df.drop("last_action"), streams_sql.STREAM_DOCUMENT_STATE, awkward_data
    )


def test_schedule_kpis(replay, awkward_data):
    rows = pq.read_table(f"{awkward_data}/schedule_tasks.parquet").to_pylist()
    rows.sort(key=lambda row: row["snapshot_date"], reverse=True)
    newer = rows[: len(rows) // 2]
    older = rows[len(rows) // 2 :]
    store = replay(
        "schedule_tasks",
        [newer[::2], newer[1::2], older],
        schedules.follow_schedule_kpis,
    )
    assert_matches_sql(
        store.read("schedule_kpis"), streams_sql.STREAM_SCHEDULE_KPIS, awkward_data
    )


def test_only_newer_valid_report_overwrites_project(replay):
    def build_report(project: str, day: int, content: bytes | None = None) -> dict:
        valid_content = workbook(build_report_sheets(documents=day, days=day))
        return {
            "file_path": f"saida/{project}/r 0{day}-06-2026.xlsx",
            "file_bytes": content or valid_content,
        }

    # The corrupt file content is synthetic.
    batches = [
        [build_report("A", 1), build_report("B", 3), build_report("C", 2)],
        [build_report("A", 3), build_report("A", 2), build_report("B", 4, b"broken")],
        [build_report("B", 1), build_report("D", 1, b"broken")],
    ]
    warehouse = replay("workbook_files", batches, schedules.follow_reports)
    stored_df = summarize_stored_reports(warehouse).select(
        "project", "documents", "curve_rows", "task_rows"
    )
    assert_rows_equal(stored_df, [("A", 3, 3, 2), ("B", 3, 3, 2), ("C", 2, 2, 2)])
    rejected_df = warehouse.read("rejected_reports").select("project", "outcome")
    assert_rows_equal(rejected_df, [("B", "unreadable"), ("D", "unreadable")])


def test_stale_report_does_not_overwrite_metrics_from_newer_schedule(spark):
    reports_df = spark.createDataFrame(
        [("A", "r 03-06-2026.xlsx"), ("B", "r 17-06-2026.xlsx")],
        "project string, file_path string",
    )
    stored_df = reports_df.selectExpr(
        "project", "string(NULL) AS file_path", "DATE '2026-06-10' AS snapshot_date"
    )
    assert_rows_equal(
        filter_newer_reports(reports_df, stored_df).select("project"), [("B",)]
    )
