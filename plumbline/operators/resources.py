"""Unpivot planned and actual hours from wide grids to long format and compute resource metrics.

Each project's hours come from a single grid, which the layout limits to a few thousand cells, so
per-project windows and arrays are safe in this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.config import GRID_LAYOUT, GridLayout
from plumbline.functions.aggregates import (
    counts,
    collect_lookup_map,
    collect_ordered_list,
)
from plumbline.functions.dates import parse_iso_date
from plumbline.functions.numbers import (
    number,
    round_one_decimal,
    null_to_zero,
    round_float_error,
)
from plumbline.functions.text import null_to_empty
from plumbline.vocabulary import ACTUAL_HOURS, DAILY, PLANNED_HOURS, WEEKLY

LOAD_COLUMNS = (
    "project",
    "row_no",
    "col_no",
    "resource_name",
    "ordinal",
    "kind",
    "grain",
    "period_label",
    "hours",
)
CELL_ORDER = ("row_no", "col_no")
DAILY_CAPACITY_HOURS = 8.0


def unpivot_grid_hours(
    grid_cells: DataFrame, layout: GridLayout = GRID_LAYOUT
) -> DataFrame:
    """Unpivot each project's grid into one row per daily or weekly cell of planned or actual hours.

    Expects one grid per project. Resource names are forward-filled, and ``ordinal`` is their running count.
    ``reason`` explains why a cell is invalid and is null for valid cells.
    """
    row_no = F.col("row_no")
    col_no = F.col("col_no")
    value = F.col("cell_value")
    grain = F.when(_is_in_range(col_no, layout.day_columns), DAILY).when(
        _is_in_range(col_no, layout.week_columns), WEEKLY
    )
    is_data_row = _is_in_range(row_no, layout.rows)
    layout_cells = (
        grid_cells.filter("sheet_no = 0")
        .filter(is_data_row | (row_no == layout.label_row))
        .withColumn("grain", grain)
        .filter(
            F.isnotnull("grain")
            | col_no.isin(layout.resource_column, layout.kind_column)
        )
    )

    project_window = Window.partitionBy("project").orderBy("row_no")
    row_window = project_window.rangeBetween(Window.currentRow, Window.currentRow)
    column_window = Window.partitionBy("project", "col_no")
    resource_name = F.when(is_data_row & (col_no == layout.resource_column), value)
    kind = F.when(
        is_data_row & (col_no == layout.kind_column), F.replace(value, F.lit("."))
    )
    labeled_cells = layout_cells.withColumns(
        {
            "resource_name": F.last(resource_name, ignorenulls=True).over(
                project_window
            ),
            "ordinal": F.count(resource_name).over(project_window),
            "kind": F.max(kind).over(row_window),
        }
    ).withColumn(
        "period_label",
        F.max(F.when(row_no == layout.label_row, value)).over(column_window),
    )

    reason = F.when(F.isnull("resource_name"), "no resource at or above this row").when(
        F.isnull("hours"), "not a number"
    )
    return (
        labeled_cells.filter(
            F.isnotnull("grain") & F.col("kind").isin(PLANNED_HOURS, ACTUAL_HOURS)
        )
        .withColumn("hours", number(value))
        .select(*LOAD_COLUMNS, "file_path", "cell_value", reason.alias("reason"))
    )


def filter_valid_hours(hours_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``unpivot_grid_hours``, which make up the resource load."""
    return hours_df.filter("reason IS NULL").select(*LOAD_COLUMNS)


def rejected_hours(hours_df: DataFrame) -> DataFrame:
    """Return the invalid cells from ``unpivot_grid_hours`` with their raw values and rejection reasons."""
    return hours_df.filter("reason IS NOT NULL").select(
        "project", "file_path", *CELL_ORDER, "cell_value", "reason"
    )


def filter_by_grain(resource_load: DataFrame, grain: str) -> DataFrame:
    """Filter a resource load to its daily or weekly rows."""
    return resource_load.filter(F.col("grain") == grain)


def compute_resource_overruns(resource_load: DataFrame) -> DataFrame:
    """Compare each weekly actual with the first planned value for that resource and week, flagging overruns."""
    planned_position = F.when(F.col("kind") == PLANNED_HOURS, F.struct(*CELL_ORDER))
    week_window = Window.partitionBy("project", "resource_name", "period_label")
    return (
        filter_by_grain(resource_load, WEEKLY)
        .withColumn(
            "planned_hours", F.min_by("hours", planned_position).over(week_window)
        )
        .filter((F.col("kind") == ACTUAL_HOURS) & F.isnotnull("planned_hours"))
        .selectExpr(
            "project",
            *CELL_ORDER,
            "resource_name",
            "period_label",
            "planned_hours",
            "hours AS actual_hours",
            "hours > planned_hours AS is_overrun",
        )
    )


def resource_health(projects: DataFrame, resource_load: DataFrame) -> DataFrame:
    """Compute each project's percentage of resource weeks within plan, or null if it has none to compare."""
    week_counts = (
        compute_resource_overruns(resource_load)
        .groupBy("project")
        .agg(*counts(pairs="true", overruns="is_overrun"))
    )
    health_pct = round_one_decimal(
        F.expr("try_divide(100 * (pairs - overruns), pairs)")
    )
    project_counts = (
        projects.select("project").join(week_counts, "project", "left").fillna(0)
    )
    return project_counts.withColumn("health_pct", health_pct)


def get_hours_by_period(resource_load: DataFrame) -> DataFrame:
    """Return hours per resource, kind and period, keeping the last cell for duplicate period labels."""
    return resource_load.groupBy(
        "project",
        "grain",
        "resource_name",
        "kind",
        null_to_empty("period_label").alias("period_label"),
    ).agg(F.max_by("hours", F.struct(*CELL_ORDER)).alias("hours"))


def resource_matrix(resource_load: DataFrame) -> DataFrame:
    """Build a period-to-hours map for each project, grain, resource and kind."""
    return (
        get_hours_by_period(resource_load)
        .groupBy("project", "grain", "resource_name", "kind")
        .agg(
            collect_lookup_map(F.col("period_label"), F.col("hours")).alias(
                "hours_by_period"
            )
        )
    )


def resource_axes(resource_load: DataFrame) -> DataFrame:
    """Return each project's period headers in order of first appearance, along with its weekly row headers."""

    def collect_periods(grain: str) -> Column:
        labels = collect_ordered_list(
            null_to_empty("period_label"), CELL_ORDER, F.col("grain") == grain
        )
        return F.array_distinct(labels)

    row_header = F.when(
        F.col("grain") == WEEKLY, F.struct("ordinal", "kind", "resource_name")
    )
    return resource_load.groupBy("project").agg(
        collect_periods(WEEKLY).alias("weekly_periods"),
        collect_periods(DAILY).alias("daily_periods"),
        F.sort_array(F.collect_set(row_header)).alias("row_headers"),
    )


def resource_demand(
    resource_load: DataFrame, capacity: float = DAILY_CAPACITY_HOURS
) -> DataFrame:
    """Sum each resource's daily hours across projects and flag days where planned hours exceed ``capacity``."""

    def sum_hours(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("hours")).otherwise(0))

    group_keys = ["resource_name", "work_date"]
    is_booked = F.bool_or((F.col("kind") == PLANNED_HOURS) & (F.col("hours") > 0))
    return (
        filter_by_grain(resource_load, DAILY)
        .withColumn("work_date", parse_iso_date(F.col("period_label")))
        .filter("work_date IS NOT NULL")
        .groupBy(*group_keys, "project")
        .agg(
            sum_hours(PLANNED_HOURS).alias("planned"),
            sum_hours(ACTUAL_HOURS).alias("actual"),
            is_booked.alias("is_booked"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("planned").alias("planned_hours"),
            F.sum("actual").alias("actual_hours"),
            F.count_if("is_booked").alias("projects"),
        )
        .withColumn(
            "is_overbooked", round_float_error(F.col("planned_hours")) > capacity
        )
    )


def compute_load_totals(workbooks: DataFrame, resource_load: DataFrame) -> DataFrame:
    """Add the resource load's row count and total daily and weekly hours to ``workbooks`` (one per project)."""
    totals = resource_load.groupBy("project").agg(
        F.count("*").alias("stored_rows"),
        *(
            F.sum(F.when(F.col("grain") == grain, F.col("hours"))).alias(name)
            for name, grain in (("daily_hours", DAILY), ("weekly_hours", WEEKLY))
        ),
    )
    return workbooks.join(totals, "project", "left").fillna(0)


def clean_resource_kpi_entries(kpis: DataFrame) -> DataFrame:
    """Drop manually entered KPIs that have no project and fill missing metrics with 0."""
    metric_cols = (
        null_to_zero(name).alias(name) for name in ("hour_deviation", "scope_growth")
    )
    return kpis.filter("project IS NOT NULL").select(
        "project", "kpi_id", "discipline", *metric_cols
    )


def resource_kpi_panel(kpis: DataFrame) -> DataFrame:
    """Collect each project's manually entered KPIs into an array ordered by ``kpi_id``."""
    entry = F.struct("discipline", "hour_deviation", "scope_growth")
    entries = collect_ordered_list(entry, ["kpi_id"]).alias("entries")
    return clean_resource_kpi_entries(kpis).groupBy("project").agg(entries)


def _is_in_range(index: Column, index_range: range) -> Column:
    in_bounds = index.between(index_range.start, index_range.stop - 1)
    return (
        in_bounds
        if index_range.step == 1
        else in_bounds & ((index - index_range.start) % index_range.step == 0)
    )
