"""Apply reconciliation updates to the planners' original master sheet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.aggregates import collect_lookup_map
from plumbline.operators.reconcile import PACKAGE_KEY
from plumbline.operators.relational import lookup_join, join_on_row_no
from plumbline.operators.sheets import SHEET_KEY, packed, unpacked

CELL_KEY = [*SHEET_KEY, "row_no", "col_no"]


def build_updated_cells(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``reconcile.build_task_updates`` output to the ``SheetCollection.rows`` of each project's master sheet.

    Non-null values are upserted and nulls leave the existing cell unchanged. All other cells keep their
    position and text. A row whose links change only gets a ``package_row`` reference to its new predecessor
    list, which ``with_link_cells`` resolves.
    """
    value_cols = {
        "duration_text": "new_duration",
        "start_text": "new_start",
        "finish_text": "new_finish",
    }
    changes = updates.select("project", "row_no", "package_row", *value_cols.values())
    return _overwrite_cells(
        join_on_row_no(rows, changes, ["project"], "left"), value_cols
    ).select(
        "project",
        *SHEET_KEY,
        "row_no",
        "header_row",
        "cells",
        "predecessors_column",
        "package_row",
    )


def with_link_cells(rows: DataFrame, lists: DataFrame, headers: DataFrame) -> DataFrame:
    """Add translated predecessor lists to ``build_updated_cells`` output and explode to one row per cell.

    Each cell gets its ``header`` from ``headers``. This multiplies the row count and data size, so run it last.
    """
    with_links = lookup_join(
        rows, lists.select(*PACKAGE_KEY, "predecessors"), PACKAGE_KEY, "left"
    )
    with_headers = lookup_join(
        _overwrite_cells(with_links, {"predecessors": "predecessors"}),
        headers,
        SHEET_KEY,
        "left",
    )
    cells = with_headers.withColumn("headers", unpacked("headers")).withColumn(
        "cell", F.explode(unpacked("cells"))
    )
    matching_headers = F.filter(
        "headers", lambda header: header.col_no == F.col("cell.col_no")
    )
    return cells.select(
        "*",
        "cell.col_no",
        F.expr("row_no = header_row AS is_header"),
        F.explode_outer(matching_headers["cell_value"]).alias("header"),
        "cell.cell_type",
        "cell.cell_value",
    ).drop(
        "header_row",
        "headers",
        "cells",
        "cell",
        "predecessors_column",
        "package_row",
        "predecessors",
    )


def compute_sheet_widths(cells: DataFrame) -> DataFrame:
    """Return the ``width`` of each project's sheet: the column count up to the last populated column."""
    return cells.groupBy("project").agg((F.max("col_no") + 1).alias("width"))


def build_csv_records(cells: DataFrame) -> DataFrame:
    """Serialize each row of each project's sheet as a CSV ``line``, with one field per sheet column."""
    values = collect_lookup_map(
        F.col("col_no"), _quote_csv_field(F.col("cell_value"))
    ).alias("values")
    rows = cells.groupBy("project", "row_no", "is_header").agg(values)
    col_indices = F.sequence(F.lit(0), F.col("width") - 1)
    line = F.array_join(
        F.transform(col_indices, lambda col_no: F.try_element_at("values", col_no)),
        ",",
        "",
    )
    return lookup_join(rows, compute_sheet_widths(cells), ["project"]).select(
        "project", "row_no", "is_header", line.alias("line")
    )


def _overwrite_cells(rows: DataFrame, value_cols: Mapping[str, str]) -> DataFrame:
    """Upsert non-null values into ``cells``; ``value_cols`` maps each field to the column with its new value."""
    new_cells = (
        F.expr(
            f"struct({field}_column AS col_no, 'text' AS cell_type, {value_col} AS cell_value)"
        )
        for field, value_col in value_cols.items()
    )
    rows = rows.withColumn(
        "changes",
        F.filter(F.array(*new_cells), lambda cell: cell.cell_value.isNotNull()),
    )
    unchanged_cells = F.filter(
        unpacked("cells"),
        lambda cell: ~F.exists(
            "changes", lambda change: change.col_no.eqNullSafe(cell.col_no)
        ),
    )
    merged = rows.withColumn("cells", F.concat(unchanged_cells, "changes")).drop(
        "changes"
    )
    return merged.withColumn("cells", packed(F.col("cells")))


def _quote_csv_field(value: Column) -> Column:
    """Quote a field per RFC 4180, or if it is empty or has outer whitespace, which many readers would trim."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[",\r\n]|^\s|\s$|^$'), quoted).otherwise(value)
