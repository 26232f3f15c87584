"""Maintain the tables that track milestone state and history across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.config import SCHEDULE_RULES, ScheduleRules
from plumbline.operators import milestones, schedule
from plumbline.runtime import drops_intermediates, materialize
from plumbline.sources.store import Load, TableStore


@drops_intermediates()
def merge_snapshots(
    store: TableStore, snapshots: DataFrame, rules: ScheduleRules = SCHEDULE_RULES
) -> None:
    """Upsert schedule rows into the ``milestones`` table, which holds each milestone's latest known state.

    Handles late, partial and duplicate snapshots: an older snapshot never overwrites a newer state. Only
    the projects in ``snapshots`` are rewritten. ``newest_snapshots`` tracks each project's latest
    snapshot date, because even a snapshot with no milestones makes earlier milestones inactive.
    """
    store = store.pinned()
    states = milestones.extract_milestone_states(schedule.parse_tasks(snapshots, rules))
    latest_dates = materialize(schedule.newest_snapshots(snapshots))
    affected_projects = latest_dates.select("project")
    if "milestones" in store.tables():
        states = states.unionByName(
            store.read("milestones", affected_projects).drop("is_active")
        )
        latest_dates = schedule.newest_snapshots(
            latest_dates.union(store.read("newest_snapshots", affected_projects))
        )
    store.commit(
        {
            "milestones": Load.replacing(
                affected_projects, milestones.merge_latest_states(states, latest_dates)
            ),
            "newest_snapshots": Load.replacing(affected_projects, latest_dates),
        }
    )


def publish_milestone_history(
    store: TableStore, snapshots: DataFrame, rules: ScheduleRules = SCHEDULE_RULES
) -> None:
    """Overwrite the ``milestone_history`` table with the milestone versions found across all ``snapshots``."""
    history = milestones.milestone_history(schedule.parse_tasks(snapshots, rules))
    store.replace({"milestone_history": history})
