"""Streaming queries, each run until all available input has been processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.plans.loading import summarize_stored_reports
from plumbline.queries import REF_DATE
from plumbline.queries.dashboards import listed_comments
from plumbline.runtime import new_scratch_path
from plumbline.sources.inputs import stream_input
from plumbline.sources.store import TableStore
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming import actions, schedules


def stream_record_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the action log from the request stream, writing each valid request exactly once."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    requests = stream_input(spark, data_dir, "action_requests")
    actions.follow_requests(requests, warehouse).awaitTermination()
    return warehouse.read("actions").drop("exported_at")


def stream_pending_comments(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Incrementally update each project's pending comments from the action stream."""
    store = TableStore(spark, new_scratch_path(spark, "live"))
    action_log = stream_input(spark, data_dir, "action_log")
    comments = listed_comments(spark, data_dir, ref_date)
    actions.follow_pending_comments(action_log, comments, store).awaitTermination()
    return store.read("pending_comments")


def stream_sprint_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues and answers per project and sprint week, assigning late-arriving actions by event time."""
    store = TableStore(spark, new_scratch_path(spark, "live"))
    action_log = stream_input(spark, data_dir, "action_log")
    actions.follow_sprint_activity(action_log, store).awaitTermination()
    return store.read("sprint_activity")


def stream_document_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each document's latest action and its turnaround time from first issue to first answer."""
    store = TableStore(spark, new_scratch_path(spark, "live"))
    action_log = stream_input(spark, data_dir, "action_log")
    actions.follow_document_states(action_log, store).awaitTermination()
    return store.read("document_states").drop("last_action")


def stream_schedule_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the KPIs of each project's latest snapshot from the stream of schedule rows."""
    store = TableStore(spark, new_scratch_path(spark, "live"))
    snapshots = stream_input(spark, data_dir, "schedule_tasks")
    schedules.follow_schedule_kpis(snapshots, store).awaitTermination()
    return store.read("schedule_kpis")


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reports as they arrive and summarize the stored data for each project's latest valid report."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    files = stream_input(spark, data_dir, "workbook_files")
    schedules.follow_reports(files, warehouse).awaitTermination()
    return summarize_stored_reports(warehouse).select(
        "project",
        "file_path",
        "snapshot_date",
        "documents",
        "adherence",
        "issue_ratio",
        "approval_ratio",
        "curve_rows",
        "task_rows",
    )
