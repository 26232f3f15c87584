"""Queries on the action log, which records what dashboard users mark as issued or answered."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.aggregates import counts
from plumbline.operators import actions, schedule
from plumbline.operators.relational import union_by_name
from plumbline.plans import action_log
from plumbline.queries import EXPORT_TIME
from plumbline.runtime import new_scratch_path
from plumbline.sources.inputs import read_input
from plumbline.sources.warehouse import Warehouse


def acted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that users marked as issued or whose comments they answered."""
    return actions.acted_documents(read_input(spark, data_dir, "action_log"))


def action_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work that users marked as done but the latest schedule does not show as done."""
    snapshots = read_input(spark, data_dir, "schedule_tasks")
    return actions.action_schedule_gaps(
        read_input(spark, data_dir, "action_log"),
        schedule.newest_snapshots(snapshots),
        schedule.parse_tasks(schedule.select_current_rows(snapshots)),
    )


def record_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the pending requests and return the full log with new actions flagged by ``is_new``."""
    warehouse = _create_warehouse_with_action_log(spark, data_dir)
    existing_actions = warehouse.read("actions").selectExpr(
        "action_id", "false AS is_new"
    )
    action_log.record_actions(warehouse, read_input(spark, data_dir, "action_requests"))
    return (
        warehouse.read("actions")
        .join(existing_actions, "action_id", "left")
        .fillna({"is_new": True})
    )


def export_actions(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Export every project's log and return each action with its previous and current export timestamps."""
    warehouse = _create_warehouse_with_action_log(spark, data_dir)
    export = action_log.export_actions(
        warehouse, new_scratch_path(spark, "exports"), run_time=run_time
    )
    export_timestamps = warehouse.read("actions").select("action_id", "exported_at")
    return export.rows.withColumnRenamed("exported_at", "previous_export").join(
        export_timestamps, "action_id"
    )


def clear_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the log, record the pending requests, and return per-project row counts at each step."""
    warehouse = _create_warehouse_with_action_log(spark, data_dir)
    snapshots = {"rows_before": warehouse.read("actions")}
    action_log.clear_actions(warehouse)
    snapshots["rows_emptied"] = warehouse.read("actions")
    action_log.record_actions(warehouse, read_input(spark, data_dir, "action_requests"))
    snapshots["rows_after"] = warehouse.read("actions")
    combined = union_by_name(
        df.select("project", F.lit(step).alias("point"))
        for step, df in snapshots.items()
    )
    return combined.groupBy("project").agg(
        *counts(**{step: f"point = '{step}'" for step in snapshots})
    )


def _create_warehouse_with_action_log(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.replace({"actions": read_input(spark, data_dir, "action_log")})
    return warehouse
