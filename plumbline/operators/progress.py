"""Compute progress metrics and task lists from typed schedule rows.

Every ``ref_date`` parameter also accepts a column, so the reference date can vary by project.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.aggregates import counts
from plumbline.functions.numbers import null_to_zero, safe_divide
from plumbline.operators.sprints import is_sprint_work, assign_sprint
from plumbline.vocabulary import ADDED_TAG, CURRENT_SPRINT, NEXT_SPRINT, STAGES

# SQL predicate for each stage flag, evaluated against typed schedule rows.
STAGE_FLAGS = {
    f"{stage}_{state}": f"stage = '{stage}' AND {condition}"
    for stage in STAGES
    for state, condition in (
        ("total", "true"),
        ("done", "is_done"),
        ("late", "is_late"),
    )
    if state != "total" or stage in ("issue", "approval")
}
# Typed task columns required by the discipline summary.
SUMMARY_INPUT_COLUMNS = ("discipline", "stage", "is_done", "is_late")
_IS_COMPLETE = "progress = 1"


def _is_due(ref_date: date | Column) -> Column:
    return (F.col("stage") == "issue") & (F.col("r0_finish") <= F.lit(ref_date))


def _is_overdue(ref_date: date | Column) -> Column:
    return F.col("is_open") & (F.col("finish_date") <= F.lit(ref_date))


def add_stage_flags(tasks: DataFrame, ref_date: date | Column) -> DataFrame:
    """Add a 0/1 column for each entry in ``STAGE_FLAGS``, plus ``due`` and ``adherent``.

    An issue task is due if its baseline finish is on or before ``ref_date``, and adherent if it is also done.
    """
    conditions = {**STAGE_FLAGS, "due": "is_due", "adherent": "is_due AND is_done"}
    flag_exprs = [
        f"if({condition}, 1, 0) AS {name}" for name, condition in conditions.items()
    ]
    return (
        tasks.withColumn("is_due", _is_due(ref_date))
        .selectExpr("*", *flag_exprs)
        .drop("is_due")
    )


def schedule_kpis(tasks: DataFrame, ref_date: date | Column) -> DataFrame:
    """Compute document counts, adherence, and issue and approval ratios per project and snapshot.

    Each issue row counts as one document. Both ratios exclude rows without a discipline, to stay
    consistent with the discipline summary. ``tasks`` may be a streaming DataFrame.
    """
    totals = (
        tasks.withColumn("is_due", _is_due(ref_date))
        .groupBy("project", "snapshot_date")
        .agg(
            *counts(
                documents=STAGE_FLAGS["issue_total"],
                issued=STAGE_FLAGS["issue_done"],
                late_issues=STAGE_FLAGS["issue_late"],
                due="is_due",
                adherent="is_due AND is_done",
                _placed=f"{STAGE_FLAGS['issue_total']} AND discipline IS NOT NULL",
                _issued=f"{STAGE_FLAGS['issue_done']} AND discipline IS NOT NULL",
                _approved=f"{STAGE_FLAGS['approval_done']} AND discipline IS NOT NULL",
            )
        )
    )
    return totals.withColumns(
        {
            "adherence": safe_divide("adherent", "due"),
            "issue_ratio": safe_divide("_issued", "_placed"),
            "approval_ratio": safe_divide("_approved", "_placed"),
        }
    ).drop("_placed", "_issued", "_approved")


def discipline_summary(tasks: DataFrame) -> DataFrame:
    """Count documents and each stage's done and late rows per project, snapshot and discipline.

    Both ratios use the discipline's document count as the denominator. Rows without a discipline are excluded.
    """
    done_cols = [f"{stage}_done" for stage in STAGES]
    late_cols = [f"{stage}_late" for stage in STAGES]
    group_keys = ["project", "snapshot_date", "discipline"]
    totals = (
        tasks.filter("discipline IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            *counts(
                **{
                    name: STAGE_FLAGS[name]
                    for name in ("issue_total", *done_cols, *late_cols)
                }
            )
        )
    )
    return totals.select(
        *group_keys,
        "issue_total",
        *done_cols,
        safe_divide("issue_done", "issue_total").alias("issue_ratio"),
        safe_divide("approval_done", "issue_total").alias("approval_ratio"),
        *late_cols,
    )


def filter_completed_tasks(comparison_df: DataFrame) -> DataFrame:
    """Return the comparison rows whose progress is exactly 100%."""
    return comparison_df.filter(_IS_COMPLETE).selectExpr(
        "project",
        "is_removed",
        "row_no",
        "doc_name",
        "task_key AS task",
        "discipline",
        "finish_date",
        "r0_finish",
        "actual_finish",
    )


def filter_overdue_tasks(
    comparison_df: DataFrame, ref_date: date | Column
) -> DataFrame:
    """Return open comparison rows with a finish date on or before ``ref_date``, regardless of status."""
    return comparison_df.filter(_is_overdue(ref_date)).selectExpr(
        "project",
        "is_removed",
        "row_no",
        "doc_name",
        "task_key AS task",
        "status",
        "discipline",
        "resource_names",
        "progress_or_zero AS progress",
        "finish_date",
    )


def check_project_comparability(
    snapshots: DataFrame,
    baseline: DataFrame,
    requested_projects: DataFrame | None = None,
) -> DataFrame:
    """Return each project's ``outcome``: 'no_baseline', 'no_snapshot' or 'compared'.

    Checks ``requested_projects`` if provided, otherwise every project in either input.
    """
    baseline_projects = baseline.selectExpr(
        "project", "true AS has_baseline"
    ).distinct()
    snapshot_projects = snapshots.selectExpr(
        "project", "true AS has_snapshot"
    ).distinct()
    all_projects = baseline_projects.join(snapshot_projects, "project", "full")
    outcome = (
        F.when(F.isnull("has_baseline"), "no_baseline")
        .when(F.isnull("has_snapshot"), "no_snapshot")
        .otherwise("compared")
    )
    projects = (
        all_projects
        if requested_projects is None
        else requested_projects.join(all_projects, "project", "left")
    )
    return projects.select("project", outcome.alias("outcome"))


def build_comparison_outcomes(
    project_outcomes: DataFrame, tagged_df: DataFrame, ref_date: date | Column
) -> DataFrame:
    """Add report metrics to each project in ``project_outcomes`` whose ``outcome`` is 'compared'.

    ``tagged_df`` holds the typed comparison rows with their ``change_tag``.
    """
    status_cols = {
        "is_due": _is_due(ref_date),
        "is_overdue": _is_overdue(ref_date),
        "sprint": F.when(is_sprint_work(ref_date), assign_sprint(ref_date)),
    }
    conditions = {
        "base_rows": "true",
        "added": f"change_tag = '{ADDED_TAG}'",
        "removed": "is_removed",
        "documents": STAGE_FLAGS["issue_total"],
        "completed": _IS_COMPLETE,
        "overdue": "is_overdue",
        "current_sprint": f"sprint = '{CURRENT_SPRINT}'",
        "next_sprint": f"sprint = '{NEXT_SPRINT}'",
    }
    adherence = safe_divide(
        F.expr("count_if(is_due AND is_done)"), F.count_if("is_due")
    )
    metrics_df = (
        tagged_df.withColumns(status_cols)
        .groupBy("project")
        .agg(*counts(**conditions), adherence.alias("adherence"))
    )
    is_compared = F.col("outcome") == "compared"
    metric_cols = {
        name: F.when(is_compared, null_to_zero(name))
        for name in [*conditions, "adherence"]
    }
    return project_outcomes.join(metrics_df, "project", "left").withColumns(metric_cols)
