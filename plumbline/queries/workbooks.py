"""Queries over the planning file share and the archived workbook cells."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.config import MATCHING_RULES
from plumbline.operators import catalog, panels, reports, schedule, sheets, trends
from plumbline.operators.relational import union_by_name
from plumbline.plans import dashboards, ingestion, loading
from plumbline.queries import REF_DATE
from plumbline.runtime import new_scratch_path
from plumbline.sources.inputs import get_packed_share_path, read_input


def discover_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's role and date, and whether it is selected for processing."""
    return catalog.discover_workbooks(read_input(spark, data_dir, "workbook_files"))


def next_report_revision(
    spark: SparkSession, data_dir: str, run_date: date = REF_DATE
) -> DataFrame:
    """Return each project's next report path that does not overwrite an existing report."""
    return catalog.next_report_revision(
        read_input(spark, data_dir, "workbook_files"), run_date
    )


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every workbook on the share into one long-format table of typed cells."""
    output = ingestion.extract_workbook_cells(
        spark, get_packed_share_path(data_dir), new_scratch_path(spark, "cells")
    )
    return sheets.parse_cell_values(output.read("sheet_cells"))


def ingest_schedule_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the typed tasks from each project's baseline and latest schedule workbooks."""
    output_dir = new_scratch_path(spark, "schedules")
    output = ingestion.ingest_schedule_workbooks(
        spark, get_packed_share_path(data_dir), output_dir
    )
    table_by_side = {"baseline": "baseline_tasks", "current": "schedule_tasks"}
    tasks = union_by_name(
        output.read(name).withColumn("side", F.lit(side))
        for side, name in table_by_side.items()
    )
    return tasks.select(
        "project",
        "side",
        "row_no",
        "snapshot_date",
        "task_id",
        "doc_name",
        "task",
        "status",
        "discipline",
        "progress",
        *schedule.DATE_TEXT_COLUMNS,
    )


def ingest_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the share into input tables and return the outcome for each schedule, register and grid file."""
    output = ingestion.ingest_share(
        spark, get_packed_share_path(data_dir), new_scratch_path(spark, "inputs")
    )
    tables = ("baseline_tasks", "schedule_tasks", "register_rows", "resource_hours")
    row_counts = (
        union_by_name(output.read(name).select("file_path") for name in tables)
        .groupBy("file_path")
        .count()
    )
    history = trends.adherence_history(
        schedule.parse_tasks(read_input(spark, output.root, "schedule_tasks"))
    )
    files = output.read("source_files").filter(
        "role IN ('baseline', 'snapshot', 'register', 'grid')"
    )
    return (
        files.withColumnRenamed("file_date", "snapshot_date")
        .join(row_counts, "file_path", "left")
        .join(
            history.withColumn("outcome", F.lit("loaded")),
            ["project", "snapshot_date", "outcome"],
            "left",
        )
        .selectExpr(
            "file_path",
            "project",
            "role",
            "snapshot_date",
            "outcome",
            "coalesce(count, 0) AS stored_rows",
            "documents",
            "issued",
            "adherence",
        )
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each project's latest report workbook and return a load summary."""
    return loading.load_warehouse(
        spark, get_packed_share_path(data_dir), new_scratch_path(spark, "warehouse")
    )


def share_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the documents of all phases directly from the register workbooks on the share."""
    output = ingestion.ingest_registers(
        spark, get_packed_share_path(data_dir), new_scratch_path(spark, "registers")
    )
    return output.read("register_rows")


def sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of each archived sheet as records keyed by column header."""
    return sheets.sheet_records(_read_archived_cells(spark, data_dir))


def register_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the phase-1 documents from the archived registers, detecting each header row."""
    output = ingestion.extract_registers(
        _read_archived_cells(spark, data_dir), new_scratch_path(spark, "registers")
    )
    return (
        output.read("register_rows")
        .filter(F.col("phase") == MATCHING_RULES.phase)
        .drop("phase")
    )


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the document count, adherence and overall ratios from each project's latest archived report."""
    return reports.report_kpis(_read_latest_report_cells(spark, data_dir)).drop(
        "file_path"
    )


def report_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the discipline section from each project's latest archived report."""
    return reports.extract_report_disciplines(
        _read_latest_report_cells(spark, data_dir)
    )


def report_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the daily S-curve from each project's latest archived report."""
    return reports.extract_report_curve(_read_latest_report_cells(spark, data_dir))


def report_sprint_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the document tasks from both sprint sheets of each project's latest archived report."""
    return reports.extract_report_sprint_tasks(
        _read_latest_report_cells(spark, data_dir)
    )


def panel_percent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract planned and actual percentages by discipline and by day from the manually maintained panels."""
    return panels.panel_percent_series(
        sheets.select_workbook_cells(_read_archived_cells(spark, data_dir), "panel")
    )


def workbook_dashboard(
    spark: SparkSession, data_dir: str, cutoff: date = REF_DATE
) -> DataFrame:
    """Publish the dashboard for the manually maintained panels and return its KPI cards."""
    output_dir = new_scratch_path(spark, "panels")
    return dashboards.workbook_dashboard(
        _read_archived_cells(spark, data_dir), output_dir, cutoff
    ).read("cards")


def _read_archived_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sheet_cells")


def _read_latest_report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.select_latest_report_cells(_read_archived_cells(spark, data_dir))
