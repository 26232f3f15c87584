"""Compute dashboard metrics from manually maintained panel workbooks for projects outside the warehouse.

``panel_cells`` holds the cells of one panel workbook per project, and ``weight_cells`` holds the
cells of one weights workbook.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.aggregates import collect_lookup_map
from plumbline.functions.numbers import guessed_percent, to_percent, truncated
from plumbline.operators.curves import CURVE_RATIOS, CURVE_SERIES
from plumbline.operators.extracts import extract_weight_rows
from plumbline.operators.finance import compute_earned_value
from plumbline.operators.ordering import select_head_and_tail
from plumbline.operators.sheets import (
    SHEET_KEY,
    Field,
    as_number,
    as_number_cell,
    read_table,
    extract_sheet_headers,
)
from plumbline.vocabulary import (
    BASE_SHEET,
    CURVE_HEADERS,
    CURVE_SHEET,
    DISCIPLINE_LABEL,
    SCHEDULE_HEADERS,
    SUMMARY_SHEET,
)

SUMMARY_HEADER_ROW = 3
_RATIO_FIELDS = {name: Field(CURVE_HEADERS[name], as_number) for name in CURVE_RATIOS}
_DATE_FIELD = Field(CURVE_HEADERS["curve_date"])


def panel_percent_series(panel_cells: DataFrame) -> DataFrame:
    """Return planned and actual percentages for each summary discipline and each curve date."""
    is_summary = F.col("sheet") == SUMMARY_SHEET
    rows = read_table(
        panel_cells.filter(F.col("sheet").isin(SUMMARY_SHEET, CURVE_SHEET)),
        {"discipline": Field(DISCIPLINE_LABEL), "day": _DATE_FIELD, **_RATIO_FIELDS},
        header_row=F.when(is_summary, SUMMARY_HEADER_ROW).otherwise(0),
        trim=True,
    )
    return rows.select(
        "project",
        "sheet",
        "row_no",
        F.when(is_summary, F.col("discipline")).otherwise(F.col("day")).alias("label"),
        *(
            guessed_percent(F.col(f"{name}_ratio")).alias(f"{name}_pct")
            for name in CURVE_SERIES
        ),
    ).filter("label IS NOT NULL")


def extract_panel_kpis(panel_cells: DataFrame) -> DataFrame:
    """Extract ``documents`` and ``adherence_pct`` from two fixed cells of each panel's summary sheet."""

    def get_summary_value(row_no: int):
        is_target_cell = (F.col("sheet") == SUMMARY_SHEET) & F.expr(
            f"row_no = {row_no} AND col_no = 1"
        )
        return F.max(F.when(is_target_cell, as_number()))

    return panel_cells.groupBy("project").agg(
        truncated(get_summary_value(0)).alias("documents"),
        guessed_percent(get_summary_value(1)).alias("adherence_pct"),
    )


def get_panel_progress_on(panel_cells: DataFrame, cutoff: date) -> DataFrame:
    """Return each panel's ``issue_actual_pct`` from the first curve row dated ``cutoff``.

    Falls back to the last curve row if there is no value for that date.
    """
    fields = {"day": _DATE_FIELD, "actual": _RATIO_FIELDS["issue_actual_ratio"]}
    rows = read_table(
        panel_cells.filter(F.col("sheet") == CURVE_SHEET), fields, fields, trim=True
    )
    cutoff_pct = F.min_by(
        "pct", F.when(F.col("day") == cutoff.isoformat(), F.col("row_no"))
    )
    return (
        rows.withColumn("pct", to_percent("actual"))
        .groupBy("project")
        .agg(
            F.coalesce(cutoff_pct, F.max_by("pct", "row_no")).alias("issue_actual_pct")
        )
    )


def build_panel_cards(
    panel_cells: DataFrame, weight_cells: DataFrame, cutoff: date
) -> DataFrame:
    """Build the four headline KPIs for each panel. Missing or unparseable values default to 0."""
    fields = {
        "task": Field(SCHEDULE_HEADERS["task"]),
        "completion": Field(SCHEDULE_HEADERS["pct_text"], as_number_cell),
    }
    tasks = read_table(
        panel_cells.filter(F.col("sheet") == BASE_SHEET), fields, trim=True
    )
    earned_value = compute_earned_value(
        extract_weight_rows(weight_cells), tasks.filter("completion = 1")
    )
    return (
        extract_panel_kpis(panel_cells)
        .join(get_panel_progress_on(panel_cells, cutoff), "project", "left")
        .join(earned_value.select("project", "financial_pct"), "project", "left")
        .fillna(0)
    )


def select_panel_head_tail(panel_cells: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first and last ``num_rows`` task rows of each panel as maps, with '-' for empty cells."""
    base_cells = panel_cells.filter(F.col("sheet") == BASE_SHEET).withColumn(
        "header_row", F.lit(0)
    )
    data_cells = base_cells.filter("row_no > header_row")
    rows = data_cells.select("project", *SHEET_KEY, "row_no").distinct()
    head_tail_rows = select_head_and_tail(rows, ["project"], ["row_no"], num_rows)
    cell_keys = [*SHEET_KEY, "row_no", "col_no"]
    return (
        head_tail_rows.join(extract_sheet_headers(base_cells), list(SHEET_KEY), "left")
        .join(data_cells.select(*cell_keys, "cell_value"), cell_keys, "left")
        .groupBy("project", "list_name", "line_no")
        .agg(
            collect_lookup_map(
                F.col("header"), F.coalesce("cell_value", F.lit("-"))
            ).alias("fields")
        )
    )
