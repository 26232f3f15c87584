"""Pivot the long-format table of workbook cells into rows with named columns.

Cells have ``file_path``, ``sheet_no``, ``row_no``, ``col_no``, ``cell_type`` and ``cell_value``.
Any other column, such as ``project``, is sheet metadata and is passed through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.aggregates import collect_lookup_map
from plumbline.functions.dates import schedule_date
from plumbline.functions.numbers import number, truncated
from plumbline.functions.text import build_error_message, trimmed
from plumbline.operators.relational import ROWS_PER_SHUFFLE_BLOCK, lookup_join
from plumbline.runtime import get_target_parallelism, materialize

SHEET_KEY = ("file_path", "sheet_no")
_CELL_STRUCT_FIELDS = ("col_no", "cell_type", "cell_value")
_CELL_COLUMNS = ("row_no", *_CELL_STRUCT_FIELDS)

# Resolves ``cell_type`` or ``cell_value`` for a cell parser; the default reads top-level columns.
CellAccessor = Callable[[str], Column]


def as_text(cell: CellAccessor = F.col) -> Column:
    """Return the raw cell value."""
    return cell("cell_value")


def as_number(cell: CellAccessor = F.col) -> Column:
    """Parse a cell as a number, including numbers stored as text."""
    return number(as_text(cell))


def as_whole_number(cell: CellAccessor = F.col) -> Column:
    """Parse a cell as a number and truncate it to an integer."""
    return truncated(as_number(cell))


def as_identifier(cell: CellAccessor = F.col) -> Column:
    """Like ``as_whole_number``, but exact for digit strings that exceed double precision."""
    return F.coalesce(as_text(cell).try_cast("bigint"), as_whole_number(cell))


def as_number_cell(cell: CellAccessor = F.col) -> Column:
    """Return the value of a numeric cell. Other cells, including numeric text, yield null."""
    return F.when(cell("cell_type") == "number", as_text(cell).try_cast("double"))


def as_date_cell(cell: CellAccessor = F.col) -> Column:
    """Return the value of a date cell as a date. Other cells yield null."""
    return F.when(cell("cell_type") == "date", as_text(cell).try_cast("date"))


def as_date(cell: CellAccessor = F.col) -> Column:
    """Return the value of a date cell, falling back to parsing the text as a schedule date."""
    return F.coalesce(as_date_cell(cell), schedule_date(as_text(cell)))


@dataclass(frozen=True)
class Field:
    """A sheet column definition: its header, cell parser and fallback position if the header is missing.

    With ``partial``, any header that contains ``header`` matches.
    """

    header: str
    reading: Callable[..., Column] = as_text
    partial: bool = False
    fallback_column: int | None = None


def build_fields(
    headers: Mapping[str, str], **parsers: Callable[..., Column]
) -> dict[str, Field]:
    """Build one field per header, read as text unless overridden in ``parsers``."""
    return {
        name: Field(header, parsers.get(name, as_text))
        for name, header in headers.items()
    }


def select_first_workbooks(cells: DataFrame, kind: str) -> DataFrame:
    """Return each project's first workbook of ``kind``, ordered by ``file_path``."""
    matching_cells = cells.filter(F.col("book_kind") == kind)
    return materialize(
        matching_cells.groupBy("project").agg(F.min("file_path").alias("file_path"))
    )


def select_workbook_cells(
    cells: DataFrame, kind: str, workbooks: DataFrame | None = None
) -> DataFrame:
    """Return the cells of ``workbooks``, which defaults to each project's first workbook of ``kind``."""
    workbooks = select_first_workbooks(cells, kind) if workbooks is None else workbooks
    matching_cells = cells.filter(F.col("book_kind") == kind).drop("book_kind")
    return lookup_join(
        matching_cells, workbooks.select("file_path"), ["file_path"], "left_semi"
    )


def parse_cell_values(cells: DataFrame) -> DataFrame:
    """Parse each cell's value into ``text_value``, ``number_value`` or ``date_value`` by cell type."""
    return cells.select(
        *SHEET_KEY,
        "row_no",
        "col_no",
        "sheet",
        "cell_type",
        F.expr("if(cell_type = 'text', cell_value, NULL) AS text_value"),
        as_number_cell().alias("number_value"),
        as_date_cell().alias("date_value"),
    )


def detect_header_rows(cells: DataFrame) -> DataFrame:
    """Detect each sheet's ``header_row`` as the row with the most cells, taking the first on ties."""
    row_widths = cells.groupBy(*SHEET_KEY, "row_no").agg(F.count("*").alias("width"))
    widest_row = F.expr("min_by(row_no, struct(-width, row_no)) AS header_row")
    return materialize(row_widths.groupBy(*SHEET_KEY).agg(widest_row))


def find_top_rows(cells: DataFrame) -> DataFrame:
    """Return each sheet's first row as ``header_row``, for sheets with nothing above the header."""
    return cells.groupBy(*SHEET_KEY).agg(F.min("row_no").alias("header_row"))


def select_top_row_cells(cells: DataFrame) -> DataFrame:
    """Return the cells in each sheet's top row.

    There are few distinct top row numbers, so nearly all other cells are filtered out before any shuffle.
    """
    top_rows = materialize(find_top_rows(cells))
    row_numbers = materialize(top_rows.selectExpr("header_row AS row_no").distinct())
    candidate_cells = lookup_join(
        cells.join(row_numbers, "row_no", "left_semi"), top_rows, SHEET_KEY
    )
    return materialize(
        candidate_cells.filter("row_no = header_row").select(*cells.columns)
    )


def packed(cells: Column) -> Column:
    """Convert an array of cell structs to a struct of arrays, which is much smaller to shuffle."""
    return F.struct(
        *(cells[field_name].alias(field_name) for field_name in _CELL_STRUCT_FIELDS)
    )


def unpacked(name: str) -> Column:
    """Convert the ``packed`` column ``name`` back to an array of cell structs."""
    return F.arrays_zip(
        *(
            F.col(name)[field_name].alias(field_name)
            for field_name in _CELL_STRUCT_FIELDS
        )
    )


def pack_rows(
    cells: DataFrame, keys: Sequence[str] = SHEET_KEY, name: str = "cells"
) -> DataFrame:
    """Return one row per ``keys`` and ``row_no``, with its cells ``packed`` into the column ``name``.

    Cells take far more space in a sort than on disk, so they are first repartitioned across many tasks
    in blocks of consecutive rows.
    """
    with_block_id = cells.withColumn(
        "_stretch", F.expr(f"row_no div {ROWS_PER_SHUFFLE_BLOCK}")
    )
    repartitioned = with_block_id.repartition(
        get_target_parallelism(cells.sparkSession), *keys, "_stretch"
    )
    rows = repartitioned.groupBy(*keys, "_stretch", "row_no").agg(
        F.collect_list(F.struct(*_CELL_STRUCT_FIELDS)).alias(name)
    )
    return rows.select(*keys, "row_no", packed(F.col(name)).alias(name))


def get_packed_field(name: str, field: Field) -> Column:
    """Extract the field ``name`` from a packed row, parsed as in ``extract_sheet_table``.

    Applies to the output of ``pack_rows`` joined with the sheet layouts.
    """
    field_cells = F.filter(
        unpacked("cells"), lambda cell: cell.col_no == F.col(f"{name}_column")
    )
    return F.array_max(
        F.transform(field_cells, lambda cell: field.reading(cell.getField))
    ).alias(name)


def resolve_sheet_layouts(
    cells: DataFrame,
    fields: Mapping[str, Field],
    header_row: int | Column | DataFrame | None = 0,
    trim: bool = False,
) -> DataFrame:
    """Return each sheet's ``header_row`` and each field's leftmost matching column as ``<field>_column``.

    Pass None as ``header_row`` to auto-detect it, or a DataFrame to set it per sheet. With ``trim``,
    headers are trimmed before matching.
    """
    header_row = detect_header_rows(cells) if header_row is None else header_row
    if isinstance(header_row, DataFrame):
        cells_with_header_row = lookup_join(cells, header_row, SHEET_KEY)
    else:
        cells_with_header_row = cells.withColumn(
            "header_row", F.lit(header_row).cast("bigint")
        )
    text = trimmed("cell_value") if trim else as_text()
    cells_with_header_row = cells_with_header_row.withColumn(
        "header", F.when(F.expr("row_no = header_row"), text)
    )
    header = F.col("header")
    position = F.col("col_no")

    def resolve_column(field: Field) -> Column:
        is_match = (
            header.contains(field.header) if field.partial else header == field.header
        )
        first_match = F.min(F.when(is_match, position))
        fallback = field.fallback_column
        return (
            first_match
            if fallback is None
            else F.coalesce(first_match, F.lit(fallback))
        )

    return cells_with_header_row.groupBy(*SHEET_KEY, "header_row").agg(
        *(
            resolve_column(field).alias(f"{name}_column")
            for name, field in fields.items()
        )
    )


def find_missing_headers(
    fields: Mapping[str, Field], needed: Iterable[str] | None = None
) -> Column:
    """Build an error message listing the required headers that a sheet layout lacks, or null if none.

    ``needed`` names the required fields and defaults to all of them.
    """
    required_names = fields if needed is None else needed
    return build_error_message(
        "missing headers",
        {fields[name].header: F.isnull(f"{name}_column") for name in required_names},
    )


def extract_sheet_table(
    cells: DataFrame, layouts: DataFrame, fields: Mapping[str, Field]
) -> DataFrame:
    """Pivot each non-empty row below the header into ``fields`` columns, for every sheet in ``layouts``."""
    metadata_columns = [name for name in cells.columns if name not in _CELL_COLUMNS]
    data_cells = lookup_join(cells, layouts, SHEET_KEY).filter("row_no > header_row")
    # Apply each parser only to its field's cells: a failed cast costs far more than a successful one.
    return data_cells.groupBy(*metadata_columns, "header_row", "row_no").agg(
        *(
            F.max(
                F.when(F.col("col_no") == F.col(f"{name}_column"), field.reading())
            ).alias(name)
            for name, field in fields.items()
        )
    )


def read_table(
    cells: DataFrame,
    fields: Mapping[str, Field],
    needed: Iterable[str] = (),
    header_row: int | Column | None = 0,
    trim: bool = False,
) -> DataFrame:
    """Run ``extract_sheet_table`` on the sheets in ``cells`` that have all the ``needed`` fields."""
    layouts = resolve_sheet_layouts(cells, fields, header_row, trim)
    return extract_sheet_table(
        cells, layouts.filter(find_missing_headers(fields, needed).isNull()), fields
    )


def extract_sheet_headers(cells_with_header_row: DataFrame) -> DataFrame:
    """Return each sheet's distinct trimmed headers with their leftmost ``col_no``.

    The input cells must include their sheet's ``header_row``.
    """
    header_cells = cells_with_header_row.filter("row_no = header_row")
    return header_cells.groupBy(*SHEET_KEY, trimmed("cell_value").alias("header")).agg(
        F.min("col_no").alias("col_no")
    )


def sheet_records(cells: DataFrame) -> DataFrame:
    """Return every row below each sheet's detected header as a map from header to value."""
    cells_with_header_row = lookup_join(cells, detect_header_rows(cells), SHEET_KEY)
    data_cells = cells_with_header_row.filter("row_no > header_row")
    return (
        lookup_join(
            data_cells,
            extract_sheet_headers(cells_with_header_row),
            [*SHEET_KEY, "col_no"],
            "left",
        )
        .groupBy(*SHEET_KEY, "row_no", "header_row")
        .agg(collect_lookup_map(F.col("header"), as_text()).alias("fields"))
    )
