"""Task lists, per-stage worklists and resource workload for the current and next sprint."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.config import SCHEDULE_RULES, ScheduleRules
from plumbline.functions.dates import sprint_end
from plumbline.functions.text import contains_any, null_to_empty, resource_list, trimmed
from plumbline.operators.ordering import with_rank
from plumbline.operators.relational import get_first_row_per_key
from plumbline.operators.schedule import COMPARISON_SORT_COLUMNS
from plumbline.vocabulary import CRITICAL_YES, CURRENT_SPRINT, NEXT_SPRINT, STAGE_NAMES

SPRINT_DAYS = 7
# Minimum number of hyphens in a document code; parent names with fewer are only task groups.
DOCUMENT_NAME_HYPHENS = 5
SPRINT_TASK_KEY = ("project", "doc_name", "sprint", "task")
SPRINT_TASK_DETAIL_COLUMNS = (
    "task_id",
    "wbs",
    "resource_names",
    "discipline",
    "critical",
)


def is_sprint_work(ref_date: date | Column) -> Column:
    """Return whether a parsed task is open and starts by the end of the next sprint."""
    return F.col("is_open") & (
        F.col("start_date") <= F.date_add(sprint_end(ref_date), SPRINT_DAYS)
    )


def assign_sprint(ref_date: date | Column) -> Column:
    """Assign a sprint task to the current or next sprint. Backlog goes to the current sprint."""
    return F.when(
        F.col("start_date") <= sprint_end(ref_date), CURRENT_SPRINT
    ).otherwise(NEXT_SPRINT)


def sprint_lists(comparison_rows: DataFrame, ref_date: date | Column) -> DataFrame:
    """Return the open comparison rows for the current and next sprint, labeled with their ``sprint``."""
    sprint_rows = comparison_rows.filter(is_sprint_work(ref_date)).withColumn(
        "sprint", assign_sprint(ref_date)
    )
    return sprint_rows.selectExpr(
        "project",
        "snapshot_date",
        "is_removed",
        "row_no",
        "sprint",
        "sprint_label",
        "task_id",
        "wbs",
        "doc_name",
        "task_key AS task",
        "status",
        "pct_text",
        "resource_names",
        "discipline",
        "critical",
    )


def select_document_tasks(
    lists: DataFrame, order: Sequence[str] = COMPARISON_SORT_COLUMNS
) -> DataFrame:
    """Select the sprint list rows that belong to a document and deduplicate, keeping the first by ``order``.

    ``issued`` is initialized to false; dashboard users set it later.
    """
    document_tasks = lists.filter(
        F.col("doc_name").rlike(f"^(?:[^-]*+-){{{DOCUMENT_NAME_HYPHENS}}}")
    )
    cleaned = document_tasks.withColumn("doc_name", trimmed("doc_name"))
    return get_first_row_per_key(cleaned, SPRINT_TASK_KEY, order).selectExpr(
        *SPRINT_TASK_KEY,
        *SPRINT_TASK_DETAIL_COLUMNS,
        "false AS issued",
        "snapshot_date",
    )


def build_worklist_items(
    sprint_tasks: DataFrame, stage_keywords: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per sprint task and stage with a keyword in the task name, in a single pass.

    The current sprint's issue list, which feeds the issue button, requires an exact name match.
    """
    task_name = F.lower("task")
    matches = {
        stage: contains_any(task_name, keywords)
        for stage, keywords in stage_keywords.items()
    }
    if "issue" in matches:
        exact_match = F.when(
            F.col("sprint") == CURRENT_SPRINT, task_name.isin(*STAGE_NAMES["issue"])
        )
        matches["issue"] = exact_match.otherwise(matches["issue"])
    stages = F.array(*(F.when(match, stage) for stage, match in matches.items()))
    return sprint_tasks.select(
        "project",
        "sprint",
        F.explode(stages).alias("stage"),
        "doc_name",
        "task",
        null_to_empty("discipline").alias("discipline"),
    ).filter("stage IS NOT NULL")


def stage_worklists(
    sprint_tasks: DataFrame, rules: ScheduleRules = SCHEDULE_RULES
) -> DataFrame:
    """Build a worklist per project, sprint and stage, with ``item_no`` ordered by document and task."""
    items = build_worklist_items(sprint_tasks, rules.worklist_words())
    return with_rank(
        items, ["project", "sprint", "stage"], ["doc_name", "task"], "item_no"
    )


def sprint_workload(sprint_tasks: DataFrame) -> DataFrame:
    """Count the tasks, documents and projects assigned to each resource per sprint across the portfolio.

    Counts are pre-aggregated by document, then by project, so a team that is assigned to every task
    does not cause partition skew.
    """
    group_keys = ["resource_name", "sprint"]
    task_sums = [F.sum(name).alias(name) for name in ("tasks", "critical_tasks")]
    return (
        sprint_tasks.withColumn(
            "resource_name", F.explode(resource_list("resource_names"))
        )
        .groupBy(*group_keys, "project", "doc_name")
        .agg(
            F.count("*").alias("tasks"),
            F.count_if(F.col("critical") == CRITICAL_YES).alias("critical_tasks"),
        )
        .groupBy(*group_keys, "project")
        .agg(*task_sums, F.count("*").alias("documents"))
        .groupBy(*group_keys)
        .agg(
            *task_sums,
            F.sum("documents").alias("documents"),
            F.count("*").alias("projects"),
        )
    )
