"""Queries over planned and actual hours from resource grids and manually entered resource KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators import resources
from plumbline.operators.sheets import select_workbook_cells, select_first_workbooks
from plumbline.plans import ingestion, loading
from plumbline.runtime import new_scratch_path
from plumbline.sources.inputs import get_packed_share_path, read_input


def import_resource_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each project's hours grid into daily and weekly rows and write them to the warehouse."""
    cells_df = read_input(spark, data_dir, "sheet_cells")
    warehouse = loading.import_resource_grids(
        cells_df, new_scratch_path(spark, "warehouse")
    )
    return warehouse.read("resource_load").drop("imported_at")


def replace_project_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each project's first grid, overwrite it with the last if there are several, and return totals."""
    cells_df = read_input(spark, data_dir, "sheet_cells")
    warehouse_dir = new_scratch_path(spark, "warehouse")
    last_workbooks_df = (
        cells_df.filter("book_kind = 'grid'")
        .groupBy("project")
        .agg(
            F.max("file_path").alias("file_path"),
            (F.max("file_path") != F.min("file_path")).alias("reloaded"),
        )
    )
    loading.import_resource_grids(cells_df, warehouse_dir)
    warehouse = loading.import_resource_grids(
        cells_df, warehouse_dir, books=last_workbooks_df.filter("reloaded")
    )
    return resources.compute_load_totals(
        last_workbooks_df, warehouse.read("resource_load")
    )


def share_resource_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest hours in long format directly from each project's first grid workbook on the file share."""
    output = ingestion.ingest_grids(
        spark, get_packed_share_path(data_dir), new_scratch_path(spark, "grids")
    )
    return output.read("resource_hours").drop("file_path")


def resource_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resource's actual and planned weekly hours and flag overruns."""
    return resources.compute_resource_overruns(
        _extract_valid_hours(read_input(spark, data_dir, "sheet_cells"))
    )


def resource_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's percentage of resource weeks that stayed within the planned hours."""
    cells_df = read_input(spark, data_dir, "sheet_cells")
    workbooks_df = select_first_workbooks(cells_df, "grid")
    return resources.resource_health(
        workbooks_df, _extract_valid_hours(cells_df, workbooks_df)
    )


def resource_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a period-to-hours map for each resource, kind and grain."""
    return resources.resource_matrix(
        _extract_valid_hours(read_input(spark, data_dir, "sheet_cells"))
    )


def resource_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered row and period headers of each project's resource table."""
    return resources.resource_axes(
        _extract_valid_hours(read_input(spark, data_dir, "sheet_cells"))
    )


def resource_demand(
    spark: SparkSession,
    data_dir: str,
    capacity_hours: float = resources.DAILY_CAPACITY_HOURS,
) -> DataFrame:
    """Sum each resource's daily hours across projects to find people booked on several at once."""
    return resources.resource_demand(
        _extract_valid_hours(read_input(spark, data_dir, "sheet_cells")), capacity_hours
    )


def resource_kpi_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's manually entered hour deviation and scope growth KPIs."""
    return resources.resource_kpi_panel(read_input(spark, data_dir, "resource_kpis"))


def _extract_valid_hours(
    cells_df: DataFrame, workbooks_df: DataFrame | None = None
) -> DataFrame:
    return resources.filter_valid_hours(
        resources.unpivot_grid_hours(
            select_workbook_cells(cells_df, "grid", workbooks_df)
        )
    )
