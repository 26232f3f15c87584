"""Create the warehouse and load its report, resource and timeline tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.config import GRID_LAYOUT, SCHEDULE_RULES, GridLayout, ScheduleRules
from plumbline.operators import catalog, reports, resources, sprints, timeline
from plumbline.operators.sheets import select_workbook_cells, select_first_workbooks
from plumbline.plans.comparison import Schedules
from plumbline.runtime import drops_intermediates, materialize
from plumbline.sources.inputs import has_input, read_input
from plumbline.sources.share import open_share, read_workbooks
from plumbline.sources.store import Load, CommitMetadata
from plumbline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each manually maintained table to the input table that seeds it.
MANUAL_ENTRY_TABLES = {"actions": "action_log", "resource_kpis": "resource_kpis"}


def create_warehouse(
    spark: SparkSession, warehouse_folder: str, input_folder: str | None = None
) -> Warehouse:
    """Create any missing warehouse tables, leaving existing ones unchanged.

    A manual-entry table that has never been loaded is seeded from ``input_folder`` if its input exists there.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    seed_tables = {
        name: read_input(spark, input_folder, source)
        for name, source in MANUAL_ENTRY_TABLES.items()
        if input_folder
        and not warehouse.was_loaded(name)
        and has_input(spark, input_folder, source)
    }
    if seed_tables:
        warehouse.replace(seed_tables)
    warehouse.create()
    return warehouse


@drops_intermediates()
def load_warehouse(
    spark: SparkSession, share_root: str, warehouse_folder: str
) -> DataFrame:
    """Overwrite the four report tables with the contents of each project's latest report workbook.

    Only the latest reports are read. Unreadable or incomplete reports are skipped and listed in
    ``rejected_reports``. Returns one row per project summarizing the data now stored for it.
    """
    share = open_share(spark, share_root)
    warehouse = create_warehouse(spark, warehouse_folder)
    latest_reports = materialize(
        catalog.get_latest_reports(
            catalog.add_file_metadata(share).filter("role = 'report'")
        )
    )
    raw_cells = materialize(read_workbooks(share, latest_reports))
    validated = materialize(reports.validate_reports(latest_reports, raw_cells))
    tables = reports.extract_report_tables(
        reports.select_report_cells(raw_cells, validated.filter("reason IS NULL"))
    )
    warehouse.replace(
        {**tables, "rejected_reports": validated.filter("reason IS NOT NULL")}
    )
    loaded = summarize_stored_reports(warehouse).withColumn("outcome", F.lit("loaded"))
    summary = loaded.unionByName(
        warehouse.read("rejected_reports"), allowMissingColumns=True
    )
    count_cols = ["discipline_rows", "curve_rows", "task_rows"]
    return summary.fillna(0, count_cols).select(
        *reports.REPORT_KEY, "outcome", "documents", "adherence", *count_cols
    )


def summarize_stored_reports(warehouse: Warehouse) -> DataFrame:
    """Return each project's stored KPIs with its row counts in the other three report tables."""
    count_cols = {
        "discipline_summary": "discipline_rows",
        "curve": "curve_rows",
        "sprint_tasks": "task_rows",
    }
    counts = (
        warehouse.audit(count_cols)
        .groupBy("project")
        .pivot("table_name", list(count_cols))
        .sum("stored_rows")
    )
    kpis_with_counts = warehouse.read("kpis").join(counts, "project", "left")
    return kpis_with_counts.fillna(0, list(count_cols)).withColumnsRenamed(count_cols)


@drops_intermediates()
def store_sprint_tasks(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    ref_date: date,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
) -> Warehouse:
    """Overwrite ``sprint_tasks`` directly from the schedules, without an intermediate report."""
    sprint_lists = sprints.sprint_lists(
        Schedules.read(spark, input_folder, schedule_rules).compared(), ref_date
    )
    warehouse = create_warehouse(spark, warehouse_folder)
    warehouse.replace({"sprint_tasks": sprints.select_document_tasks(sprint_lists)})
    return warehouse


@drops_intermediates()
def import_resource_grids(
    cells: DataFrame,
    warehouse_folder: str,
    layout: GridLayout = GRID_LAYOUT,
    books: DataFrame | None = None,
    marks: CommitMetadata | None = None,
) -> Warehouse:
    """Load one grid workbook per project (default: its first), leaving other projects unchanged.

    All existing hours of a loaded project are overwritten, even if its new grid is empty. Invalid
    cells are listed with a reason in ``rejected_hours``.
    """
    books = (
        select_first_workbooks(cells, "grid") if books is None else materialize(books)
    )
    projects = books.select("project")
    hours = materialize(
        resources.unpivot_grid_hours(
            select_workbook_cells(cells, "grid", books), layout
        )
    )
    loads = {
        "resource_load": Load.replacing(projects, resources.filter_valid_hours(hours)),
        "rejected_hours": Load.replacing(projects, resources.rejected_hours(hours)),
    }
    warehouse = create_warehouse(cells.sparkSession, warehouse_folder)
    warehouse.commit(loads, marks)
    return warehouse


def import_integrated_schedule(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    marks: CommitMetadata | None = None,
) -> int:
    """Overwrite the stored timeline with the portfolio's activity sheet, and return the row count."""
    activities = timeline.parse_activities(
        read_input(spark, input_folder, "integrated_activities")
    )
    warehouse = create_warehouse(spark, warehouse_folder)
    warehouse.replace({"integrated_schedule": activities}, marks)
    row_count = warehouse.read("integrated_schedule").count()
    log.info("imported %d timeline activities", row_count)
    return row_count
