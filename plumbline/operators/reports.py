"""Extract KPIs, disciplines, curves and sprint tasks from report workbook cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.numbers import (
    nearest_whole,
    null_to_zero,
    safe_divide,
    truncated,
)
from plumbline.functions.text import build_error_message, trimmed
from plumbline.operators.catalog import is_sprint_digest, get_latest_reports
from plumbline.operators.curves import CURVE_COUNTS, CURVE_RATIOS
from plumbline.operators.extracts import SCHEDULE_FIELDS
from plumbline.operators.relational import lookup_join
from plumbline.operators.sheets import as_date_cell, as_number, build_fields, read_table
from plumbline.operators.sprints import (
    SPRINT_TASK_DETAIL_COLUMNS,
    select_document_tasks,
)
from plumbline.runtime import materialize
from plumbline.vocabulary import (
    ADHERENCE_LABEL,
    CURRENT_SPRINT,
    CURVE_HEADERS,
    CURVE_SHEET,
    DISCIPLINE_LABEL,
    DOCUMENTS_LABEL,
    NEXT_SPRINT,
    SUMMARY_SHEET,
    TOTAL_LABEL,
)

REPORT_KEY = ("project", "file_path", "snapshot_date")
REPORT_SHEETS = (SUMMARY_SHEET, CURVE_SHEET, CURRENT_SPRINT, NEXT_SPRINT)
FIRST_DISCIPLINE_ROW = 3
# Field names for columns 1 to 7 of the summary sheet.
SUMMARY_COLUMNS = (
    "issue_total",
    "issue_done",
    "issue_ratio",
    "review_done",
    "comment_done",
    "approval_done",
    "approval_ratio",
)


def validate_reports(reports: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each report's ``outcome`` and a failure ``reason``, which is null for 'loaded' reports.

    A report is 'unreadable' if any of its cells has a ``problem``, and 'incomplete' if any of the
    four required sheets or nine curve headers is missing.
    """
    sheet, value = F.col("sheet"), F.col("cell_value")
    required_headers = list(CURVE_HEADERS.values())
    is_header = (
        (sheet == CURVE_SHEET) & (F.col("row_no") == 0) & value.isin(required_headers)
    )
    problem = (
        F.col("problem") if "problem" in cells.columns else F.lit(None).cast("string")
    )
    structure_df = cells.select(
        "file_path",
        F.when(sheet.isin(*REPORT_SHEETS), sheet).alias("sheet"),
        F.when(is_header, value).alias("header"),
        problem.alias("problem"),
    ).distinct()
    file_contents = structure_df.groupBy("file_path").agg(
        F.collect_set("sheet").alias("sheets"),
        F.collect_list("header").alias("headers"),
        F.max("problem").alias("problem"),
    )

    def describe_missing(col_name: str, required: list[str]) -> Column:
        found = F.coalesce(col_name, F.array())
        return build_error_message(
            f"missing {col_name}",
            {name: ~F.array_contains(found, name) for name in required},
        )

    reason = F.coalesce(
        "problem",
        describe_missing("sheets", REPORT_SHEETS),
        describe_missing("headers", required_headers),
    )
    validated_df = reports.join(file_contents, "file_path", "left").withColumn(
        "reason", reason
    )
    return validated_df.selectExpr(
        *REPORT_KEY,
        """CASE WHEN problem IS NOT NULL THEN 'unreadable'
                WHEN reason IS NOT NULL THEN 'incomplete' ELSE 'loaded' END AS outcome""",
        "reason",
    )


def select_report_cells(cells: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the cells that belong to ``reports``, adding each report's ``snapshot_date``."""
    report_dates = reports.select("file_path", "snapshot_date")
    return lookup_join(cells.drop("problem", "book_kind"), report_dates, ["file_path"])


def select_latest_report_cells(archive: DataFrame) -> DataFrame:
    """Return the cells of each project's latest report in a workbook archive, if it passes validation.

    There is no fallback to an older report, because its stale metrics would appear to be current.
    """
    cells = archive.filter("book_kind = 'report'")
    report_files = (
        cells.select("project", "file_path").distinct().filter(~is_sprint_digest())
    )
    valid_reports = validate_reports(get_latest_reports(report_files), cells).filter(
        "reason IS NULL"
    )
    return select_report_cells(cells, materialize(valid_reports))


def extract_report_disciplines(cells: DataFrame) -> DataFrame:
    """Extract the discipline rows of the summary sheet's first table. Empty or unparseable measures default to 0."""
    discipline_rows = _extract_summary_rows(cells).filter("is_discipline")
    return discipline_rows.select(
        "project",
        "row_no",
        "snapshot_date",
        F.col("label").alias("discipline"),
        *SUMMARY_COLUMNS,
    )


def report_kpis(cells: DataFrame) -> DataFrame:
    """Extract the document count, adherence and overall ratios stated in each report.

    Ratios are read from the total row, or computed from the discipline sums if that row is missing.
    """

    def get_value_by_label(label: str) -> Column:
        return F.max_by("first_value", F.when(F.col("label") == label, F.col("row_no")))

    def get_overall_ratio(stage: str) -> Column:
        is_total = F.lower("label") == TOTAL_LABEL.lower()
        reported_ratio = F.min_by(f"{stage}_ratio", F.when(is_total, F.col("row_no")))
        done_count, document_count = (
            F.expr(f"sum(double({name})) FILTER (WHERE is_discipline)")
            for name in (f"{stage}_done", "issue_total")
        )
        return F.coalesce(
            reported_ratio, safe_divide(done_count, document_count)
        ).alias(f"{stage}_ratio")

    return (
        _extract_summary_rows(cells)
        .groupBy(*REPORT_KEY)
        .agg(
            truncated(get_value_by_label(DOCUMENTS_LABEL)).alias("documents"),
            get_value_by_label(ADHERENCE_LABEL).alias("adherence"),
            get_overall_ratio("issue"),
            get_overall_ratio("approval"),
        )
    )


def extract_report_curve(cells: DataFrame) -> DataFrame:
    """Extract the curve sheet rows that have a date, regardless of column order."""
    parsers = {
        "curve_date": as_date_cell,
        **dict.fromkeys(CURVE_COUNTS + CURVE_RATIOS, as_number),
    }
    fields = build_fields(CURVE_HEADERS, **parsers)
    rows = read_table(cells.filter(F.col("sheet") == CURVE_SHEET), fields)
    return rows.filter("curve_date IS NOT NULL").select(
        "project",
        "row_no",
        "snapshot_date",
        "curve_date",
        *(nearest_whole(F.col(name)).alias(name) for name in CURVE_COUNTS),
        *CURVE_RATIOS,
    )


def extract_report_sprint_tasks(cells: DataFrame) -> DataFrame:
    """Extract document tasks from both sprint sheets, excluding grouping rows and duplicates."""
    fields = {
        name: SCHEDULE_FIELDS[name]
        for name in ("doc_name", "task", *SPRINT_TASK_DETAIL_COLUMNS)
    }
    rows = read_table(
        cells.filter(F.col("sheet").isin(CURRENT_SPRINT, NEXT_SPRINT)), fields
    )
    return select_document_tasks(
        rows.withColumnRenamed("sheet", "sprint"), order=["row_no"]
    )


def extract_report_tables(cells: DataFrame) -> dict[str, DataFrame]:
    """Extract the warehouse's four report tables from the cells of one report per project."""
    return {
        "kpis": report_kpis(cells),
        "discipline_summary": extract_report_disciplines(cells),
        "curve": extract_report_curve(cells),
        "sprint_tasks": extract_report_sprint_tasks(cells),
    }


def _extract_summary_rows(cells: DataFrame) -> DataFrame:
    """Pivot the summary sheet's cells into rows with a label, measures and an ``is_discipline`` flag.

    The discipline section ends at the total row or at the header of the late-stage table below it.
    """
    summary_cells = cells.filter(F.col("sheet") == SUMMARY_SHEET).withColumns(
        {
            "label": F.when(F.col("col_no") == 0, trimmed("cell_value")),
            "value": F.when(F.col("col_no") > 0, as_number()),
        }
    )
    is_below_header = F.col("row_no") >= FIRST_DISCIPLINE_ROW
    end_rows = (
        summary_cells.filter(
            is_below_header
            & F.lower("label").isin(TOTAL_LABEL.lower(), DISCIPLINE_LABEL.lower())
        )
        .groupBy("file_path")
        .agg(F.min("row_no").alias("end_row"))
    )
    rows = summary_cells.groupBy(*REPORT_KEY, "row_no").agg(
        F.max("label").alias("label"),
        *(
            F.expr(f"coalesce(max(if(col_no = {col_no}, value, NULL)), 0) AS {name}")
            for col_no, name in enumerate(SUMMARY_COLUMNS, start=1)
        ),
    )
    is_table_entry = F.expr(
        "coalesce(row_no < end_row, true) AND lower(label) NOT IN ('', 'nan')"
    )
    integer_counts = {
        name: null_to_zero(truncated(F.col(name)))
        for name in SUMMARY_COLUMNS
        if not name.endswith("_ratio")
    }
    return (
        lookup_join(rows, end_rows, ["file_path"], "left")
        .withColumn("first_value", F.col(SUMMARY_COLUMNS[0]))
        .withColumns(
            {"is_discipline": is_below_header & is_table_entry, **integer_counts}
        )
    )
