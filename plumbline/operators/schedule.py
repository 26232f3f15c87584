"""Parse schedule exports and compare each project's latest snapshot with its baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.config import SCHEDULE_RULES, ScheduleRules
from plumbline.functions.dates import schedule_date
from plumbline.functions.numbers import progress
from plumbline.functions.text import decoded, trimmed
from plumbline.operators.ordering import select_head_and_tail, with_rank
from plumbline.operators.relational import lookup_join, join_on_row_no
from plumbline.runtime import materialize
from plumbline.vocabulary import ADDED_TAG, LATE_STATUS, REMOVED_TAG

# Maps each date column to the text column it is parsed from.
DATE_TEXT_COLUMNS = {
    "start_date": "start_text",
    "finish_date": "finish_text",
    "r0_start": "r0_start_text",
    "r0_finish": "r0_finish_text",
    "baseline_finish": "baseline_finish_text",
    "actual_finish": "actual_finish_text",
}
# Sort order of a project's comparison rows: current rows first, then removed rows.
COMPARISON_SORT_COLUMNS = ("is_removed", "row_no")
HEAD_TAIL_COLUMNS = ("doc_name", "task_key", "status", "pct_text", "discipline")


def parse_tasks(tasks: DataFrame, rules: ScheduleRules = SCHEDULE_RULES) -> DataFrame:
    """Trim names and add each task's stage, progress, dates and status flags. No rows are dropped.

    ``task_key`` is the lower-cased name. ``is_done``, ``is_open`` and ``is_late`` are never null,
    and a task at 99% is both done and open. Date columns that already exist are left unchanged.
    """
    stage_by_name = {
        name: stage for stage, names in rules.stage_names().items() for name in names
    }
    existing_columns = set(tasks.columns)
    dates = {
        name: schedule_date(text)
        for name, text in DATE_TEXT_COLUMNS.items()
        if name not in existing_columns
    }
    cleaned = tasks.withColumns(
        {
            "task": trimmed("task"),
            "status": trimmed("status"),
            "progress": progress(F.col("pct_text"), rules.progress_scale),
            **dates,
        }
    )
    return cleaned.withColumns(
        {
            "task_key": F.lower("task"),
            "stage": decoded(F.lower("task"), stage_by_name),
            "progress_or_zero": F.expr("coalesce(progress, 0)"),
            "is_done": F.coalesce(F.col("progress") >= rules.done_from, F.lit(False)),
            "is_open": F.expr("coalesce(progress < 1, true)"),
            "is_late": F.col("status").eqNullSafe(LATE_STATUS),
        }
    )


def newest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest ``snapshot_date`` for each project."""
    return snapshots.groupBy("project").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )


def select_current_rows(
    snapshots: DataFrame, projects: DataFrame | None = None
) -> DataFrame:
    """Return the rows of each project's latest snapshot, or of the snapshots listed in ``projects``."""
    snapshot_keys = (
        materialize(newest_snapshots(snapshots)) if projects is None else projects
    )
    # An equi-join plus a filter on this side lets Spark prune older snapshots (dynamic partition pruning).
    filtered_keys = snapshot_keys.filter("snapshot_date <= DATE '9999-12-31'")
    return snapshots.join(filtered_keys, ["project", "snapshot_date"], "left_semi")


def find_comparable_projects(snapshots: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the projects that have both a baseline and a snapshot, with their latest snapshot date."""
    return materialize(
        newest_snapshots(snapshots).join(
            baseline.select("project").distinct(), "project"
        )
    )


def find_missing_tasks(
    tasks: DataFrame, reference: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the ``tasks`` with no match in ``reference`` on project and trimmed ``key_columns``."""
    return (
        _with_presence_flag(tasks, reference, key_columns)
        .filter("_present IS NULL")
        .drop("_present")
    )


def find_missing_task_candidates(
    tasks: DataFrame, reference: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return all ``tasks`` missing from ``reference``, plus rare false positives from hash collisions.

    Only distinct keys are shuffled. As long as the missing keys' hashes are few enough for Spark to
    broadcast, the other tasks are filtered out in the scan stage.
    """
    key_hash = F.hash("project", *map(trimmed, key_columns))
    missing_keys = find_missing_tasks(
        tasks.select("project", *key_columns).distinct(), reference, key_columns
    )
    missing_hashes = materialize(missing_keys.select(key_hash.alias("_hash")))
    return tasks.join(missing_hashes, key_hash == F.col("_hash"), "left_semi")


def build_comparison_rows(
    snapshots: DataFrame,
    baseline: DataFrame,
    rules: ScheduleRules = SCHEDULE_RULES,
    projects: DataFrame | None = None,
) -> DataFrame:
    """Return each comparable project's current rows, plus the baseline rows missing from them by name.

    This keeps work that was dropped from the schedule counting against the plan; ``is_removed``
    flags it. All rows have the current snapshot's date. Pass ``projects`` to reuse the result of
    ``find_comparable_projects``, or to compare snapshots other than the latest.
    """
    projects = (
        find_comparable_projects(snapshots, baseline) if projects is None else projects
    )
    return append_removed_tasks(
        select_current_rows(snapshots, projects), baseline, projects, rules
    )


def append_removed_tasks(
    current: DataFrame,
    baseline: DataFrame,
    projects: DataFrame,
    rules: ScheduleRules = SCHEDULE_RULES,
) -> DataFrame:
    """Like ``build_comparison_rows``, but start from the already selected ``current`` rows of ``projects``."""
    current_tasks = current.withColumn("is_removed", F.lit(False))
    if not rules.count_removed:
        return current_tasks
    removed_tasks = lookup_join(
        find_missing_tasks(baseline, current, rules.compare_by), projects, ["project"]
    )
    return current_tasks.unionByName(
        removed_tasks.withColumn("is_removed", F.lit(True))
    )


def schedule_diff(
    comparison_rows: DataFrame,
    baseline: DataFrame,
    rules: ScheduleRules = SCHEDULE_RULES,
) -> DataFrame:
    """Add a per-project ``line_no`` and a ``change_tag`` to each comparison row.

    The tag marks a row as removed, or as added if its name is not in the baseline, and is otherwise empty.
    Both columns are computed from keys and names only, so the full-width rows need just one large join.
    """
    row_key = ["project", *COMPARISON_SORT_COLUMNS]
    tag = (
        F.when(F.col("is_removed"), REMOVED_TAG)
        .when(F.isnull("_present"), ADDED_TAG)
        .otherwise("")
    )
    tagged = _with_presence_flag(comparison_rows, baseline, rules.compare_by).select(
        *row_key, tag.alias("change_tag")
    )
    numbered = with_rank(
        tagged, ["project"], COMPARISON_SORT_COLUMNS, "line_no"
    ).dropna(subset=row_key)
    joined = join_on_row_no(comparison_rows, numbered, ["project", "is_removed"])
    return joined.select(
        *dict.fromkeys([*row_key, *comparison_rows.columns]), "line_no", "change_tag"
    )


def schedule_head_tail(comparison_rows: DataFrame, size: int = 5) -> DataFrame:
    """Return each project's first and last ``size`` parsed comparison rows, filling nulls with '-'."""
    display_columns = list(HEAD_TAIL_COLUMNS)
    rows = comparison_rows.select("project", *COMPARISON_SORT_COLUMNS, *display_columns)
    head_tail = select_head_and_tail(
        rows, ["project"], COMPARISON_SORT_COLUMNS, size
    ).fillna("-", display_columns)
    return head_tail.select(
        "project", "list_name", "line_no", *display_columns
    ).withColumnRenamed("task_key", "task")


def _with_presence_flag(
    tasks: DataFrame, reference: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    join_keys = {f"_name_{column}": trimmed(column) for column in key_columns}
    reference_keys = (
        reference.withColumns(join_keys).select("project", *join_keys).distinct()
    )
    reference_keys = reference_keys.withColumn("_present", F.lit(True))
    return lookup_join(
        tasks.withColumns(join_keys), reference_keys, ["project", *join_keys], "left"
    ).drop(*join_keys)
