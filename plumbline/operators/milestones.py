"""Track milestones (the stages of individual documents) across snapshots.

All functions take typed schedule rows. Each window partition holds one row per snapshot of a single
project or milestone, so its size is bounded by the number of snapshots.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plumbline.functions.aggregates import counts
from plumbline.functions.dates import sprint_end
from plumbline.functions.text import trimmed
from plumbline.operators.relational import get_first_row_per_key, lookup_join
from plumbline.vocabulary import STAGES

MILESTONE_KEY = ("project", "doc_name", "stage")
SNAPSHOT_KEY = ("project", "snapshot_date")


def milestones(tasks: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to the first row per milestone in each snapshot or baseline, keeping ``columns``."""
    keys = (
        [*MILESTONE_KEY, "snapshot_date"]
        if "snapshot_date" in tasks.columns
        else [*MILESTONE_KEY]
    )
    return get_first_row_per_key(
        _select_milestone_rows(tasks).select(*keys, "row_no", *columns),
        keys,
        ["row_no"],
    )


def build_snapshot_calendar(tasks: DataFrame) -> DataFrame:
    """Return each project's snapshot dates with their ``previous_date`` and ``next_date``."""
    date_window = Window.partitionBy("project").orderBy("snapshot_date")
    return (
        tasks.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumns(
            {
                "previous_date": F.lag("snapshot_date").over(date_window),
                "next_date": F.lead("snapshot_date").over(date_window),
            }
        )
    )


def baseline_variance(
    projects: DataFrame, baseline: DataFrame, current: DataFrame
) -> DataFrame:
    """Classify each milestone of ``projects`` as added, removed, moved or the same since the baseline."""

    def select_milestone_dates(tasks: DataFrame, version: str) -> DataFrame:
        return milestones(tasks, "start_date", "finish_date").selectExpr(
            *MILESTONE_KEY,
            f"true AS is_{version}",
            f"start_date AS {version}_start",
            f"finish_date AS {version}_finish",
        )

    joined = select_milestone_dates(baseline, "old").join(
        select_milestone_dates(current.drop("snapshot_date"), "new"),
        list(MILESTONE_KEY),
        "full",
    )
    return lookup_join(joined, projects, ["project"], "left_semi").selectExpr(
        *MILESTONE_KEY,
        """CASE WHEN is_old IS NULL THEN 'added'
                WHEN is_new IS NULL THEN 'removed'
                WHEN old_start <=> new_start AND old_finish <=> new_finish THEN 'same'
                ELSE 'moved' END AS change_kind""",
        "old_start",
        "old_finish",
        "new_start",
        "new_finish",
        "datediff(new_finish, old_finish) AS shift_days",
    )


def milestone_history(tasks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each milestone's progress and finish date.

    A version covers consecutive snapshots with unchanged values. It is valid from the first of them
    until the snapshot after the last. A snapshot that lacks the milestone closes the version.
    """
    observations = _build_milestone_observations(tasks, "progress", "finish_date")
    previous_state = F.lag(F.struct("next_date", "progress", "finish_date")).over(
        _milestone_history_window()
    )
    is_same_version = F.expr(
        "before.next_date <=> snapshot_date AND before.progress <=> progress"
        " AND before.finish_date <=> finish_date"
    )
    versions = observations.withColumn("before", previous_state).withColumn(
        "version_no",
        F.count_if(~is_same_version).over(_milestone_history_window()).cast("int"),
    )
    return (
        versions.groupBy(*MILESTONE_KEY, "version_no")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
            F.max("progress").alias("progress"),
            F.max("finish_date").alias("finish_date"),
        )
        .select(
            *MILESTONE_KEY,
            "valid_from",
            "valid_to",
            "version_no",
            "progress",
            "finish_date",
        )
    )


def weekly_achievements(tasks: DataFrame) -> DataFrame:
    """Return the milestones that were finished or reopened between consecutive snapshots."""
    previous_done_date = F.lag(F.expr("if(is_done, snapshot_date, NULL)")).over(
        _milestone_history_window()
    )
    return (
        _build_milestone_observations(tasks, "is_done", "discipline")
        .withColumn("was_done", previous_done_date.eqNullSafe(F.col("previous_date")))
        .filter("previous_date IS NOT NULL AND is_done != was_done")
        .selectExpr(
            *SNAPSHOT_KEY,
            "doc_name",
            "stage",
            "previous_date",
            "if(is_done, 'finished', 'reopened') AS change_kind",
            "discipline",
        )
    )


def sprint_delivery(tasks: DataFrame) -> DataFrame:
    """Count the milestones in each snapshot's current sprint by their outcome at the next snapshot."""
    sprint_end_date = sprint_end(F.col("snapshot_date"))
    next_state = F.lead(F.struct("snapshot_date", "is_open")).over(
        _milestone_history_window()
    )
    outcome_counts = (
        _build_milestone_observations(tasks, "is_open", "start_date")
        .withColumn("later", next_state)
        .filter(F.col("is_open") & (F.col("start_date") <= sprint_end_date))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *counts(
                promised="true",
                delivered="later.snapshot_date = next_date AND NOT later.is_open",
                carried="later.snapshot_date = next_date AND later.is_open",
            )
        )
    )
    snapshots_with_next = build_snapshot_calendar(tasks).filter("next_date IS NOT NULL")
    return (
        snapshots_with_next.select(
            *SNAPSHOT_KEY, "next_date", sprint_end_date.alias("sprint_end")
        )
        .join(outcome_counts, list(SNAPSHOT_KEY), "left")
        .fillna(0)
        .selectExpr(
            "*",
            "promised - delivered - carried AS dropped",
            "try_divide(delivered, promised) AS delivery_ratio",
        )
    )


def document_status(current: DataFrame, ref_date: date) -> DataFrame:
    """Return each document's first unfinished stage, its assigned resources and its days overdue.

    ``out_of_order`` is true when a later stage is already done.
    """
    stage_position = F.array_position(F.lit(list(STAGES)), F.col("stage"))
    pending_position = F.when(~F.col("is_done"), stage_position)
    documents = (
        milestones(current, "is_done", "resource_names", "finish_date")
        .groupBy("project", "doc_name")
        .agg(
            *counts(stages="true", stages_done="is_done"),
            *(
                F.min_by(name, pending_position).alias(name)
                for name in ("stage", "resource_names", "finish_date")
            ),
            (
                F.max(F.when(F.col("is_done"), stage_position))
                > F.min(pending_position)
            ).alias("skipped"),
        )
    )
    return documents.withColumn(
        "age", F.datediff(F.lit(ref_date), "finish_date")
    ).selectExpr(
        "project",
        "doc_name",
        "int(stages) AS stages",
        "int(stages_done) AS stages_done",
        "coalesce(stage, 'closed') AS waiting_stage",
        "resource_names",
        "finish_date",
        "if(age < 0, 0, age) AS days_overdue",
        "coalesce(skipped, false) AS out_of_order",
    )


def extract_milestone_states(tasks: DataFrame) -> DataFrame:
    """Convert milestone rows to the state schema that ``merge_latest_states`` expects.

    Duplicates are kept to avoid a shuffle here, since the merge picks the first row anyway.
    """
    return _select_milestone_rows(tasks).selectExpr(
        *MILESTONE_KEY,
        "snapshot_date AS first_seen",
        "snapshot_date AS last_seen",
        "row_no",
        "progress",
        "finish_date",
        "discipline",
    )


def merge_latest_states(states: DataFrame, latest_snapshots: DataFrame) -> DataFrame:
    """Merge ``states`` into the latest state per milestone, regardless of row order or duplicates.

    ``is_active`` is true when the milestone appears in its project's snapshot in ``latest_snapshots``.
    """
    merged = states.groupBy(*MILESTONE_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        *(
            F.max_by(name, _recency_sort_key()).alias(name)
            for name in ("last_seen", "row_no", "progress", "finish_date", "discipline")
        ),
    )
    return (
        lookup_join(merged, latest_snapshots, ["project"])
        .withColumn("is_active", F.expr("last_seen = snapshot_date"))
        .drop("snapshot_date")
    )


def _select_milestone_rows(tasks: DataFrame) -> DataFrame:
    milestone_rows = tasks.filter("stage IS NOT NULL AND doc_name IS NOT NULL")
    return milestone_rows.withColumn("doc_name", trimmed("doc_name"))


def _recency_sort_key() -> Column:
    """Return a sort key that is greatest for the latest snapshot, breaking ties by lowest ``row_no``."""
    return F.struct("last_seen", F.bitwise_not("row_no"))


def _build_milestone_observations(tasks: DataFrame, *columns: str) -> DataFrame:
    return lookup_join(
        milestones(tasks, *columns), build_snapshot_calendar(tasks), SNAPSHOT_KEY
    )


def _milestone_history_window() -> WindowSpec:
    return Window.partitionBy(*MILESTONE_KEY).orderBy("snapshot_date")
