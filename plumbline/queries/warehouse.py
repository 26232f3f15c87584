"""Queries that create, refresh and read the warehouse."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators import schedule, timeline
from plumbline.plans import comparison, dashboards, loading, published, refresh
from plumbline.plans.comparison import Schedules, build_report_tables
from plumbline.queries import REF_DATE
from plumbline.runtime import materialize, new_scratch_path
from plumbline.sources.inputs import read_input
from plumbline.sources.reports import report_revision
from plumbline.sources.warehouse import Warehouse
from plumbline.vocabulary import CURRENT_SPRINT

WEEK = timedelta(days=7)
# A snapshot is recent if it is dated strictly after the reference date minus this lookback window.
RECENT_UPDATE_WINDOW = timedelta(days=2)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, migrate the manually maintained tables, and return counts per table.

    Creation runs on every deployment and must be idempotent, so it is run twice here.
    """
    warehouse_dir = new_scratch_path(spark, "warehouse")
    loading.create_warehouse(spark, warehouse_dir, data_dir)
    return loading.create_warehouse(spark, warehouse_dir, data_dir).overview()


def import_integrated_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the portfolio timeline sheet into a typed table."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    loading.import_integrated_schedule(spark, data_dir, warehouse_dir)
    return (
        Warehouse(spark, warehouse_dir).read("integrated_schedule").drop("imported_at")
    )


def weekly_refresh(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Run the comparison, table loads and dashboards, and return row counts per table and project."""
    return refresh.weekly_refresh(
        spark, data_dir, new_scratch_path(spark, "warehouse"), ref_date
    )


def refresh_projects(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Build the warehouse as of last week, then refresh only the projects with a recent snapshot."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    last_week = ref_date - WEEK
    refresh.weekly_refresh(
        spark, data_dir, warehouse_dir, last_week, snapshots_until=last_week
    )
    updated_projects = _get_projects_updated_after(
        spark, data_dir, ref_date - RECENT_UPDATE_WINDOW
    )
    refreshed_projects = refresh.refresh_projects(
        spark, data_dir, warehouse_dir, updated_projects
    )
    warehouse = Warehouse(spark, warehouse_dir)
    current_task_count = F.count_if(F.col("sprint") == CURRENT_SPRINT).alias(
        "current_tasks"
    )
    issued_count = F.max_by("issue_actual_cum", "curve_date").alias("issued")
    metric_dfs = [
        refreshed_projects.selectExpr("project", "true AS refreshed"),
        warehouse.read("sprint_tasks").groupBy("project").agg(current_task_count),
        warehouse.read("curve").groupBy("project").agg(issued_count),
        dashboards.open_dashboard_store(spark, warehouse_dir)
        .read("cards")
        .select("project", "pending"),
    ]
    summary_df = loading.summarize_stored_reports(warehouse)
    for metric_df in metric_dfs:
        summary_df = summary_df.join(metric_df, "project", "left")
    return summary_df.fillna(
        {"refreshed": False, "current_tasks": 0, "issued": 0}
    ).selectExpr(
        "project",
        "refreshed",
        "ref_date",
        "snapshot_date",
        "documents",
        "adherence",
        "discipline_rows",
        "curve_rows",
        "current_tasks",
        "task_rows - current_tasks AS next_tasks",
        "issued",
        "pending",
    )


def load_published_comparison(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Publish reports as of last week and revisions for projects updated since, then load the latest."""
    reports_dir = new_scratch_path(spark, "comparison")
    last_week = ref_date - WEEK
    updated_projects = _get_projects_updated_after(spark, data_dir, last_week)
    comparison.compare_schedules(
        spark, data_dir, reports_dir, last_week, run_date=ref_date
    )
    comparison.compare_schedules(
        spark,
        data_dir,
        reports_dir,
        ref_date,
        run_date=ref_date,
        projects=updated_projects,
    )
    return published.load_published_comparison(
        spark, reports_dir, new_scratch_path(spark, "warehouse")
    ).select(
        "project",
        report_revision("file_path").alias("revision"),
        "ref_date",
        "documents",
        "adherence",
        "issue_ratio",
        "approval_ratio",
        "discipline_rows",
        "curve_rows",
        "task_rows",
    )


def portfolio_slice(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Write the KPIs and curves of all projects, then read them back for the active projects only."""
    tables = build_report_tables(Schedules.read(spark, data_dir).compared(), ref_date)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.replace({name: tables[name] for name in ("kpis", "curve")})
    active_projects = timeline.list_timeline_projects(
        read_input(spark, data_dir, "integrated_activities"), ref_date
    )
    return (
        warehouse.read("curve", active_projects)
        .join(
            warehouse.read("kpis", active_projects).select("project", "documents"),
            "project",
        )
        .select(
            "project",
            "curve_date",
            "documents",
            "issue_actual_cum",
            "issue_actual_ratio",
        )
    )


def _get_projects_updated_after(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    latest_snapshots = schedule.newest_snapshots(
        read_input(spark, data_dir, "schedule_tasks")
    )
    return materialize(
        latest_snapshots.filter(F.col("snapshot_date") > cutoff).select("project")
    )
