"""Extract the input tables from the workbook cells of the planners' exports and lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numbers import progress
from plumbline.functions.text import trimmed
from plumbline.operators.relational import get_first_row_per_key, lookup_join
from plumbline.operators.schedule import DATE_TEXT_COLUMNS
from plumbline.operators.sheets import (
    SHEET_KEY,
    Field,
    as_date,
    as_identifier,
    as_number,
    as_number_cell,
    as_whole_number,
    find_missing_headers,
    build_fields,
    get_packed_field,
    pack_rows,
    read_table,
    resolve_sheet_layouts,
    select_top_row_cells,
)
from plumbline.runtime import materialize
from plumbline.vocabulary import (
    ASSIGNMENT_HEADERS,
    ASSIGNMENT_SHEET,
    PLAN_HEADERS,
    PLAN_SHEET,
    REGISTER_HEADERS,
    SCHEDULE_HEADERS,
    TIMELINE_HEADERS,
    WEIGHT_HEADERS,
    WEIGHTS_SHEET,
)

SCHEDULE_FIELDS = {
    **build_fields(SCHEDULE_HEADERS, task_id=as_whole_number),
    **{
        name: Field(SCHEDULE_HEADERS[text_col], as_date)
        for name, text_col in DATE_TEXT_COLUMNS.items()
    },
}
REGISTER_FIELDS = {
    **build_fields(REGISTER_HEADERS, phase=as_number_cell),
    "doc_name": Field(REGISTER_HEADERS["doc_name"], partial=True),
}
WEIGHT_FIELDS = {
    "doc_name": Field(WEIGHT_HEADERS["doc_name"], fallback_column=0),
    "weight": Field(WEIGHT_HEADERS["weight"], as_number, fallback_column=1),
}
PLAN_FIELDS = build_fields(
    PLAN_HEADERS, task_id=as_identifier, outline_level=as_whole_number
)
ASSIGNMENT_FIELDS = build_fields(ASSIGNMENT_HEADERS)
# Exceeds the maximum row count of a sheet, so offset row numbers cannot collide.
_ROW_OFFSET_PER_WORKBOOK = 10**10
TIMELINE_DATE_COLUMNS = (
    "baseline_start",
    "baseline_finish",
    "actual_start",
    "actual_finish",
)


def extract_schedule_rows(cells: DataFrame) -> DataFrame:
    """Extract tasks from the first sheet of each schedule export, with parsed dates and progress.

    Date cells are truncated to the day. An export without a task name column produces no rows.
    """
    rows = read_table(cells.filter("sheet_no = 0"), SCHEDULE_FIELDS, needed=["task"])
    parsed = rows.withColumns(
        {"task": trimmed("task"), "progress": progress(F.col("pct_text"))}
    )
    return parsed.select("project", "file_path", "row_no", *SCHEDULE_FIELDS, "progress")


def find_schedule_header_errors(workbooks: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the schedule workbooks that are missing the task name column, with a ``reason``."""
    fields = {"task": SCHEDULE_FIELDS["task"]}
    layouts = resolve_sheet_layouts(cells.filter("sheet_no = 0 AND row_no = 0"), fields)
    return _find_header_errors(workbooks, layouts, fields)


def register_rows(cells: DataFrame) -> DataFrame:
    """Extract documents of all phases from the first sheet of each register, detecting the header row."""
    rows = read_table(
        cells.filter("sheet_no = 0"),
        REGISTER_FIELDS,
        REGISTER_FIELDS,
        header_row=None,
        trim=True,
    )
    return rows.select("file_path", "row_no", "project", "header_row", *REGISTER_FIELDS)


def find_register_header_errors(workbooks: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the register workbooks that are missing a required header, with a ``reason``."""
    layouts = resolve_sheet_layouts(
        cells.filter("sheet_no = 0"), REGISTER_FIELDS, None, trim=True
    )
    return _find_header_errors(workbooks, layouts, REGISTER_FIELDS)


def merge_registers(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Combine each project's ``register_rows`` across workbooks, offsetting row numbers in file path order."""
    workbook_idx = (
        F.row_number().over(Window.partitionBy("project").orderBy("file_path")) - 1
    )
    offsets = workbooks.select(
        "file_path", (workbook_idx * _ROW_OFFSET_PER_WORKBOOK).alias("start")
    )
    with_offsets = lookup_join(rows, offsets, ["file_path"])
    return with_offsets.withColumn("row_no", F.expr("start + row_no")).drop("start")


def extract_weight_rows(cells: DataFrame) -> DataFrame:
    """Extract document names and their fractions of the contract value from the weights workbooks."""
    rows = read_table(
        cells.filter(F.col("sheet") == WEIGHTS_SHEET), WEIGHT_FIELDS, trim=True
    )
    return rows.select("project", "row_no", *WEIGHT_FIELDS)


def join_register_weights(register: DataFrame, weights: DataFrame) -> DataFrame:
    """Left-join each register row to the first non-null weight for its trimmed document name."""
    name_key = trimmed("doc_name").alias("name")
    valid_weights = weights.select("project", name_key, "row_no", "weight").dropna()
    first_weights = get_first_row_per_key(
        valid_weights, ["project", "name"], ["row_no"]
    ).drop("row_no")
    weighted = lookup_join(
        register.select("*", name_key), first_weights, ["project", "name"], "left"
    )
    return weighted.select("project", "row_no", *REGISTER_FIELDS, "weight")


@dataclass(frozen=True)
class SheetCollection:
    """Sheets with the same name across workbooks, with their ``rows``, top-row ``headers`` and ``layouts``.

    Each record in ``rows`` contains its packed ``cells`` and the layout of its sheet.
    """

    name: str
    fields: dict[str, Field]
    rows: DataFrame
    headers: DataFrame
    layouts: DataFrame

    @classmethod
    def find(
        cls, cells: DataFrame, sheet_name: str, fields: dict[str, Field]
    ) -> SheetCollection:
        """Build a collection from the sheets named ``sheet_name`` in ``cells``."""
        sheet_cells = cells.filter(F.col("sheet") == sheet_name)
        headers = select_top_row_cells(sheet_cells)
        layouts = materialize(resolve_sheet_layouts(headers, fields, F.col("row_no")))
        rows = lookup_join(
            pack_rows(sheet_cells, ["project", *SHEET_KEY]), layouts, SHEET_KEY, "left"
        )
        return cls(sheet_name, fields, materialize(rows), headers, layouts)

    def lines(self) -> DataFrame:
        """Return the parsed data rows of the sheets that have a header for every field."""
        data_rows = self.rows.filter(find_missing_headers(self.fields).isNull()).filter(
            "row_no > header_row"
        )
        field_cols = (
            get_packed_field(name, field) for name, field in self.fields.items()
        )
        return data_rows.select("project", "file_path", "row_no", *field_cols)

    def packed_headers(self) -> DataFrame:
        """Return one row per sheet, with its top-row cells packed into a ``headers`` column."""
        return materialize(pack_rows(self.headers, name="headers").drop("row_no"))

    def problems(self, workbooks: DataFrame) -> DataFrame:
        """Return the workbooks that are missing the sheet or one of its headers, with a ``reason``."""
        errors = _find_header_errors(workbooks, self.layouts, self.fields)
        return errors.withColumn(
            "reason", F.concat("reason", F.lit(f" (sheet {self.name})"))
        )


def extract_plan_sheets(cells: DataFrame) -> SheetCollection:
    """Extract the task sheets from master schedules or supplier plans."""
    return SheetCollection.find(cells, PLAN_SHEET, PLAN_FIELDS)


def extract_assignment_sheets(cells: DataFrame) -> SheetCollection:
    """Extract the resource assignment sheets from supplier plans."""
    return SheetCollection.find(cells, ASSIGNMENT_SHEET, ASSIGNMENT_FIELDS)


def extract_plan_tasks(rows: DataFrame) -> DataFrame:
    """Convert task sheet rows with a non-null task ID to the plan input schema."""
    tasks = rows.filter("task_id IS NOT NULL").drop("file_path")
    return tasks.withColumn("outline_level", F.col("outline_level").try_cast("int"))


def find_rows_without_id(rows: DataFrame) -> DataFrame:
    """Return the rows that ``extract_plan_tasks`` drops for having no task ID, with a ``reason``."""
    return (
        rows.filter("task_id IS NULL")
        .drop("task_id")
        .withColumn("reason", F.lit("the line has no id"))
    )


def extract_timeline_rows(cells: DataFrame) -> DataFrame:
    """Extract activities from the first sheet of the portfolio timeline, with dates at midnight UTC."""
    fields = build_fields(
        TIMELINE_HEADERS, **dict.fromkeys(TIMELINE_DATE_COLUMNS, as_date)
    )
    rows = read_table(cells.filter("sheet_no = 0").drop("project"), fields, trim=True)
    utc_timestamps = {
        name: F.expr(f"timestamp_seconds(unix_date({name}) * 86400L)")
        for name in TIMELINE_DATE_COLUMNS
    }
    return rows.withColumns(utc_timestamps).select("row_no", *fields)


def _find_header_errors(
    workbooks: DataFrame, layouts: DataFrame, fields: dict[str, Field]
) -> DataFrame:
    with_layouts = workbooks.join(layouts, "file_path", "left")
    validated = with_layouts.select(
        "project", "file_path", find_missing_headers(fields).alias("reason")
    )
    return validated.filter("reason IS NOT NULL")
