"""Queries for the project and portfolio dashboards and their individual datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.config import SCHEDULE_RULES, ScheduleRules
from plumbline.operators import (
    actions,
    curves,
    dashboard,
    finance,
    progress,
    sprints,
    timeline,
)
from plumbline.plans import dashboards, handover, refresh
from plumbline.plans.comparison import Schedules
from plumbline.queries import REF_DATE
from plumbline.runtime import new_scratch_path
from plumbline.sources.inputs import read_input


def project_dashboard(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Publish each project's dashboard datasets and return its KPI card."""
    folder = new_scratch_path(spark, "dashboard")
    return dashboards.project_dashboard(spark, data_dir, folder, ref_date).read("cards")


def portfolio_dashboard(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Publish the portfolio dashboard and return each member project's progress and document counts."""
    folder = new_scratch_path(spark, "portfolio")
    return dashboards.portfolio_dashboard(spark, data_dir, folder, ref_date).read(
        "members"
    )


def dashboard_document(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Publish the nested JSON documents for each project and the portfolio as ordered fragments."""
    folder = new_scratch_path(spark, "documents")
    return dashboards.dashboard_documents(spark, data_dir, folder, ref_date).read(
        "documents"
    )


def export_dashboard_pages(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Refresh a warehouse, export one JSON file per dashboard page, and return a summary of each file."""
    warehouse_folder = new_scratch_path(spark, "warehouse")
    refresh.weekly_refresh(spark, data_dir, warehouse_folder, ref_date)
    return handover.export_dashboard_pages(
        spark, warehouse_folder, new_scratch_path(spark, "pages")
    ).rows


def stage_worklists(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Return ordered lists of documents to issue, review, answer and approve in the current and next sprints."""
    return sprints.stage_worklists(
        _build_sprint_tasks(Schedules.read(spark, data_dir), ref_date)
    )


def sprint_workload(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Return each person's open document tasks per sprint across the portfolio."""
    return sprints.sprint_workload(
        _build_sprint_tasks(Schedules.read(spark, data_dir), ref_date)
    )


def listed_comments(
    spark: SparkSession,
    data_dir: str,
    ref_date: date = REF_DATE,
    rules: ScheduleRules = SCHEDULE_RULES,
) -> DataFrame:
    """Count the comment responses scheduled in each project's current sprint."""
    schedules = Schedules.read(spark, data_dir, rules)
    return actions.count_listed_comments(
        schedules.projects, _build_sprint_tasks(schedules, ref_date)
    )


def pending_comments(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Count the comment responses still pending in each project's current sprint."""
    answer_counts = actions.answer_counts(read_input(spark, data_dir, "action_log"))
    pending = actions.pending_comments(
        listed_comments(spark, data_dir, ref_date), answer_counts
    )
    return pending.drop("last_answer_at")


def curve_as_of(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Return each project's planned and actual progress as of its snapshot date."""
    return curves.get_curve_as_of(
        curves.s_curve(Schedules.read(spark, data_dir).compared(), ref_date)
    )


def curve_chart_series(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Return each project's issue S-curve as ordered arrays for charting."""
    compared = Schedules.read(spark, data_dir).compared()
    return curves.build_curve_chart_series(curves.s_curve(compared, ref_date))


def expected_by_discipline(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Return chart series of each project's expected and actual issues and approvals by discipline."""
    compared = Schedules.read(spark, data_dir).compared_once(
        *progress.SUMMARY_INPUT_COLUMNS, *curves.CURVE_INPUT_COLUMNS
    )
    as_of = curves.get_curve_as_of(curves.s_curve(compared, ref_date))
    expected = dashboard.add_expected_counts(
        progress.discipline_summary(compared), as_of
    )
    return dashboard.build_discipline_chart_series(expected)


def approval_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's count of documents that passed each stage, and its approval rate."""
    schedules = Schedules.read(spark, data_dir)
    summary = progress.discipline_summary(schedules.compared())
    return dashboard.compute_approval_funnel(schedules.projects, summary)


def financial_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of contract value earned by each project's completed documents."""
    schedules = Schedules.read(spark, data_dir)
    register = read_input(spark, data_dir, "doc_register")
    return finance.financial_progress(
        schedules.projects, schedules.compared(), register
    )


def project_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard menu: the portfolio first, then the compared projects in lexicographic order."""
    return dashboard.build_project_menu(Schedules.read(spark, data_dir).projects)


def integrated_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all projects' activities into a single portfolio timeline."""
    activities = read_input(spark, data_dir, "integrated_activities")
    return timeline.integrated_timeline(timeline.parse_activities(activities))


def _build_sprint_tasks(schedules: Schedules, ref_date: date) -> DataFrame:
    return sprints.select_document_tasks(
        sprints.sprint_lists(schedules.compared(), ref_date)
    )
