"""Queries that compare each project's latest schedule with its baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.dates import sprint_end
from plumbline.operators import curves, milestones, progress, schedule, sprints
from plumbline.plans import comparison, loading
from plumbline.plans.comparison import Schedules
from plumbline.queries import REF_DATE
from plumbline.runtime import new_scratch_path
from plumbline.sources.inputs import get_packed_share_path, read_input


def compare_schedules(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Publish the weekly progress report and return a summary row for each project."""
    folder = new_scratch_path(spark, "comparison")
    return comparison.compare_schedules(
        spark, data_dir, folder, ref_date, ref_date
    ).outcomes.drop("ref_date")


def compare_share(
    spark: SparkSession, data_dir: str, run_date: date = REF_DATE
) -> DataFrame:
    """Publish the progress report from the file share, as of the day before each project's export was saved."""
    folder = new_scratch_path(spark, "comparison")
    outcomes = comparison.compare_share(
        spark, get_packed_share_path(data_dir), folder, run_date
    ).outcomes
    leading_columns = ["project", "outcome", "snapshot_date", "ref_date"]
    sprint_end_col = sprint_end(outcomes["ref_date"]).alias("sprint_end")
    return outcomes.select(
        *leading_columns,
        sprint_end_col,
        *outcomes.drop(*leading_columns, "reason").columns,
    )


def clean_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all snapshots with parsed task names, progress and dates."""
    return schedule.parse_tasks(read_input(spark, data_dir, "schedule_tasks")).select(
        "project",
        "snapshot_date",
        "row_no",
        "task",
        "task_key",
        "stage",
        "status",
        "progress",
        "progress_or_zero",
        *schedule.DATE_TEXT_COLUMNS,
    )


def schedule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current tasks and removed baseline tasks, matching on name to tag additions and removals."""
    schedules = Schedules.read(spark, data_dir)
    return schedule.schedule_diff(
        schedules.compared_once("task_id", "doc_name"), schedules.baseline
    ).select(
        "project",
        "is_removed",
        "row_no",
        "line_no",
        "task_id",
        "doc_name",
        "task",
        "change_tag",
    )


def schedule_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five tasks of each compared schedule."""
    compared = Schedules.read(spark, data_dir).compared_once(
        *schedule.HEAD_TAIL_COLUMNS
    )
    return schedule.schedule_head_tail(compared)


def stage_flags(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Return every compared task with per-stage done and late flags, plus due and adherent flags."""
    flagged = progress.add_stage_flags(
        Schedules.read(spark, data_dir).compared(), ref_date
    )
    return flagged.select(
        "project", "is_removed", "row_no", *progress.STAGE_FLAGS, "due", "adherent"
    )


def schedule_kpis(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Return each project's document count, adherence to the original plan, and issue and approval ratios."""
    kpis = progress.schedule_kpis(Schedules.read(spark, data_dir).compared(), ref_date)
    return kpis.drop("issued", "late_issues")


def discipline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document counts, done and late counts by stage, and ratios per project and discipline."""
    summary = progress.discipline_summary(Schedules.read(spark, data_dir).compared())
    return summary.drop("snapshot_date")


def completed_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks that are 100% complete."""
    return progress.filter_completed_tasks(Schedules.read(spark, data_dir).compared())


def overdue_tasks(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Return the open tasks with a finish date on or before ``ref_date``."""
    return progress.filter_overdue_tasks(
        Schedules.read(spark, data_dir).compared(), ref_date
    )


def sprint_lists(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Return the open tasks of the current sprint (including backlog) and the next sprint."""
    tasks = sprints.sprint_lists(Schedules.read(spark, data_dir).compared(), ref_date)
    return tasks.drop("snapshot_date")


def sprint_tasks(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Store and return the document tasks of both sprints, excluding summary rows and duplicates."""
    folder = new_scratch_path(spark, "warehouse")
    warehouse = loading.store_sprint_tasks(spark, data_dir, folder, ref_date)
    return warehouse.read("sprint_tasks").drop("imported_at")


def s_curve(spark: SparkSession, data_dir: str, ref_date: date = REF_DATE) -> DataFrame:
    """Return each project's daily planned and actual issues and approvals."""
    curve = curves.s_curve(Schedules.read(spark, data_dir).compared(), ref_date)
    return curve.drop("snapshot_date")


def portfolio_s_curve(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Return the portfolio-level S-curve with a daily count of projects behind plan."""
    return curves.portfolio_s_curve(s_curve(spark, data_dir, ref_date), ref_date)


def earned_schedule(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Return the number of days each project's document issues lag behind its original plan."""
    return curves.earned_schedule(s_curve(spark, data_dir, ref_date), ref_date)


def baseline_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scope changes and date shifts by document and stage, which a name-based diff misses."""
    schedules = Schedules.read(spark, data_dir)
    return milestones.baseline_variance(
        schedules.projects,
        schedule.parse_tasks(schedules.baseline),
        schedule.parse_tasks(schedule.select_current_rows(schedules.snapshots)),
    )
