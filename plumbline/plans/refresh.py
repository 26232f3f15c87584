"""Refreshing the warehouse and its dashboards: all of it each week, or chosen projects in between."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.config import SCHEDULE_RULES, ScheduleRules
from plumbline.plans import dashboards, loading
from plumbline.plans.comparison import (
    ProjectDates,
    Schedules,
    build_progress_tables,
    resolve_reference_dates,
)
from plumbline.runtime import run_concurrently, drops_intermediates, materialize
from plumbline.sources.inputs import read_input
from plumbline.sources.store import (
    Load,
    CommitMetadata,
    Projects,
    TableStore,
    build_projects_df,
)
from plumbline.sources.warehouse import REPORT_TABLES

log = logging.getLogger(__name__)

LOADED_TABLES = (*REPORT_TABLES, "resource_load", "integrated_schedule")


@drops_intermediates()
def weekly_refresh(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    ref_date: date,
    run_id: str | None = None,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
    project_dates: ProjectDates | None = None,
    snapshots_until: date | None = None,
) -> DataFrame:
    """Reload the warehouse from the inputs, publish the dashboards from it, and return the audit.

    The dashboards go to the warehouse's subfolder ``dashboards``. Each step is one commit that
    replaces what it loads, so a second run changes nothing, and the action log is only read. Give
    a stopped run's ``run_id`` again to skip the steps that it finished. With ``snapshots_until``, later
    snapshots are ignored, as when a past week is rebuilt.
    """
    warehouse = loading.create_warehouse(spark, warehouse_folder, input_folder)
    published = dashboards.open_dashboard_store(spark, warehouse_folder)

    def load_reports(marks: CommitMetadata) -> None:
        schedules = Schedules.read(
            spark, input_folder, schedule_rules, snapshots_until=snapshots_until
        )
        ref_dates = resolve_reference_dates(
            schedules.projects, ref_date, project_dates, "snapshot_date"
        )
        register = read_input(spark, input_folder, "doc_register")
        warehouse.replace(build_progress_tables(schedules, register, ref_dates), marks)

    def load_resources(marks: CommitMetadata) -> None:
        cells = read_input(spark, input_folder, "sheet_cells")
        loading.import_resource_grids(cells, warehouse_folder, marks=marks)

    def load_timeline(marks: CommitMetadata) -> None:
        loading.import_integrated_schedule(spark, input_folder, warehouse_folder, marks)

    def publish_dashboards(marks: CommitMetadata) -> None:
        dashboards.warehouse_dashboards(
            spark, warehouse_folder, schedule_rules=schedule_rules, marks=marks
        )

    def write_audit(marks: CommitMetadata) -> None:
        warehouse.replace({"load_audit": warehouse.audit(LOADED_TABLES)}, marks)

    def run(
        step: Callable[[CommitMetadata], None], store: TableStore = warehouse
    ) -> None:
        mark = f"refresh:{step.__name__}"
        if run_id is not None and store.mark(mark) == run_id:
            log.info("run %s has finished %s already", run_id, step.__name__)
        else:
            step({mark: run_id})

    run_concurrently(
        spark,
        (partial(run, load) for load in (load_reports, load_resources, load_timeline)),
    )
    run_concurrently(
        spark, (partial(run, publish_dashboards, published), partial(run, write_audit))
    )
    return warehouse.read("load_audit")


@drops_intermediates()
def refresh_projects(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    projects: Projects,
    ref_date: date | None = None,
    project_dates: ProjectDates | None = None,
    members: Projects | None = None,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
) -> DataFrame:
    """Compare only the chosen projects, and replace only their stored rows and dashboards.

    A project's reference date is its own in ``project_dates``, else ``ref_date``, else that of its newest
    snapshot. Returns each one's ``outcome``; one that lacks a baseline or snapshot is left without rows, as
    the weekly refresh would leave it. Both commits replace what they load, so a stopped run is just repeated.
    """
    warehouse = loading.create_warehouse(spark, warehouse_folder, input_folder)
    chosen = materialize(build_projects_df(spark, projects))
    # A plain list reaches the scans as a filter.
    wanted = chosen if isinstance(projects, DataFrame) else projects
    schedules = Schedules.read(spark, input_folder, schedule_rules, wanted)
    ref_dates = resolve_reference_dates(
        schedules.projects, ref_date, project_dates, "snapshot_date"
    )
    tables = build_progress_tables(
        schedules, read_input(spark, input_folder, "doc_register", wanted), ref_dates
    )
    loads = {name: Load.replacing(chosen, rows) for name, rows in tables.items()}
    warehouse.commit(
        {**loads, "refreshed_projects": Load.whole(schedules.standing(chosen))}
    )

    audit = Load.replacing(chosen, warehouse.audit(LOADED_TABLES, chosen))
    republish = partial(
        dashboards.republish_projects, warehouse, chosen, members, schedule_rules
    )
    run_concurrently(
        spark, [republish, partial(warehouse.commit, {"load_audit": audit})]
    )
    return warehouse.read("refreshed_projects")
