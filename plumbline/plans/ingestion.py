"""Ingest workbooks from the planning share into input tables.

Files are selected by path before any is opened, so a corrupt file is reported with no fallback to another
one. The output folder of these jobs can be used as the input folder of any other batch job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.config import WORKBOOK_PATH_PATTERNS
from plumbline.functions.paths import is_workbook, extract_project
from plumbline.operators import catalog, extracts, resources
from plumbline.operators.relational import lookup_join, union_by_name
from plumbline.runtime import run_concurrently, drops_intermediates, materialize
from plumbline.sources.share import open_share, read_workbooks
from plumbline.sources.store import TableStore

Tables = dict[str, DataFrame]
SCHEDULE_ROLES = ("baseline", "snapshot")


@dataclass(frozen=True)
class WorkbookBatch:
    """The workbook listing from ``catalog.source_files``, plus the cells of the loaded workbooks.

    If a file's ``outcome`` is not 'loaded', its ``reason`` explains why all of its rows are excluded.
    """

    files: DataFrame
    cells: DataFrame

    @classmethod
    def open(
        cls, share: DataFrame, book_paths: Mapping[str, str], role: str | None = None
    ) -> WorkbookBatch:
        """Parse each selected workbook once, optionally filtering by ``role``."""
        files = catalog.source_files(share, book_paths)
        files = materialize(
            files if role is None else files.filter(F.col("role") == role)
        )
        selected_files = files.filter("outcome = 'loaded'")
        raw_cells = materialize(
            read_workbooks(
                _list_workbooks(share, book_paths), selected_files, carry=["book_kind"]
            )
        )
        return cls(files, filter_readable_cells(raw_cells)).refusing(
            unreadable_files(raw_cells), "unreadable"
        )

    def loaded(self, *roles: str) -> DataFrame:
        """Return the loaded files with the given roles."""
        return self.files.filter(
            F.col("role").isin(*roles) & (F.col("outcome") == "loaded")
        )

    def cells_of(self, *roles: str) -> DataFrame:
        """Return the cells of the workbooks with the given roles."""
        return self.cells.filter(F.col("book_kind").isin(*roles)).drop("book_kind")

    def refusing(self, errors: DataFrame, outcome: str) -> WorkbookBatch:
        """Return a copy of the batch with each file in ``errors`` marked with ``outcome`` and its error reason."""
        joined = self.files.join(
            errors.selectExpr("file_path", "reason AS problem"), "file_path", "left"
        )
        status_cols = {
            "outcome": F.when(F.isnull("problem"), F.col("outcome")).otherwise(outcome),
            "reason": F.coalesce("problem", "reason"),
        }
        return replace(
            self, files=materialize(joined.withColumns(status_cols).drop("problem"))
        )


def unreadable_files(raw_cells: DataFrame) -> DataFrame:
    """Return the files that ``read_workbooks`` failed to read, with the ``reason``."""
    return raw_cells.filter("problem IS NOT NULL").selectExpr(
        "project", "file_path", "problem AS reason"
    )


def filter_readable_cells(raw_cells: DataFrame) -> DataFrame:
    """Return the cells that ``read_workbooks`` read successfully, dropping its error rows."""
    return raw_cells.filter("problem IS NULL").drop("problem")


def read_schedules(
    share: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read schedule ``files`` and return the baseline tasks, snapshot tasks and rejected files with reasons."""
    raw_cells = materialize(read_workbooks(share, files))
    cells = filter_readable_cells(raw_cells)
    unreadable = unreadable_files(raw_cells)
    header_errors = extracts.find_schedule_header_errors(
        files.join(unreadable, "file_path", "left_anti"), cells
    )
    return *_build_schedule_tables(files, cells), unreadable.unionByName(header_errors)


@drops_intermediates()
def extract_workbook_cells(
    spark: SparkSession,
    share_root: str,
    output_folder: str,
    book_paths: Mapping[str, str] = WORKBOOK_PATH_PATTERNS,
) -> TableStore:
    """Write all workbook cells to ``sheet_cells``, and list read failures in ``unreadable_files``.

    The rows of unreadable files are rejected by the table on write, so each workbook is parsed only once.
    """
    cells = read_workbooks(
        _list_workbooks(open_share(spark, share_root), book_paths), carry=["book_kind"]
    )
    output = TableStore(spark, output_folder)
    output.replace({"sheet_cells": cells.withColumnRenamed("problem", "refusal")})
    rejected = output.refused("sheet_cells").withColumnRenamed("refusal", "problem")
    output.replace({"unreadable_files": unreadable_files(rejected)})
    return output


@drops_intermediates()
def ingest_schedule_workbooks(
    spark: SparkSession, share_root: str, output_folder: str
) -> TableStore:
    """Write each project's baseline and latest export to ``baseline_tasks`` and ``schedule_tasks``.

    Only those two files are read. Files that are misnamed, unreadable or missing a header are listed
    with a reason in ``rejected_schedules``; there is no fallback to an older export.
    """
    share = open_share(spark, share_root)
    files = catalog.add_file_metadata(share)
    selected_files = materialize(catalog.select_files_by_role(files, *SCHEDULE_ROLES))
    baseline, snapshots, errors = read_schedules(share, selected_files)
    rejected = catalog.find_misnamed_schedules(files).unionByName(errors)
    output = TableStore(spark, output_folder)
    output.replace(
        {
            "baseline_tasks": baseline,
            "schedule_tasks": snapshots,
            "rejected_schedules": rejected,
        }
    )
    return output


@drops_intermediates()
def extract_registers(cells: DataFrame, output_folder: str) -> TableStore:
    """Write the documents from all register workbooks to ``register_rows``.

    Workbooks missing a required header are listed in ``rejected_registers``.
    """
    register_cells = cells.filter("book_kind = 'register'")
    files = register_cells.select("project", "file_path").distinct()
    output = TableStore(cells.sparkSession, output_folder)
    output.replace(
        {
            "register_rows": extracts.register_rows(register_cells),
            "rejected_registers": extracts.find_register_header_errors(
                files, register_cells
            ),
        }
    )
    return output


@drops_intermediates()
def ingest_registers(
    spark: SparkSession,
    share_root: str,
    output_folder: str,
    book_paths: Mapping[str, str] = WORKBOOK_PATH_PATTERNS,
) -> TableStore:
    """Write the documents from the share's registers to ``register_rows``, along with ``source_files``."""
    batch = WorkbookBatch.open(open_share(spark, share_root), book_paths, "register")
    files = batch.loaded("register")
    cells = batch.cells_of("register")
    batch = batch.refusing(
        extracts.find_register_header_errors(files, cells), "missing_header"
    )
    return _write_tables(
        batch, {"register_rows": extracts.register_rows(cells)}, output_folder
    )


@drops_intermediates()
def ingest_grids(
    spark: SparkSession, share_root: str, output_folder: str
) -> TableStore:
    """Write the hours from each project's first grid to ``resource_hours``, along with ``source_files``."""
    batch = WorkbookBatch.open(
        open_share(spark, share_root), WORKBOOK_PATH_PATTERNS, "grid"
    )
    return _write_tables(batch, _build_grid_tables(batch), output_folder)


@drops_intermediates()
def ingest_share(
    spark: SparkSession,
    share_root: str,
    output_folder: str,
    book_paths: Mapping[str, str] = WORKBOOK_PATH_PATTERNS,
) -> TableStore:
    """Atomically write all input tables sourced from workbooks, retaining every dated snapshot.

    Nothing is dropped silently: ``source_files`` records each workbook's outcome, ``rejected_hours`` lists
    invalid grid cells, and ``rejected_plan_lines`` lists plan rows without an ID.
    """
    batch = WorkbookBatch.open(open_share(spark, share_root), book_paths)
    schedule_files = batch.loaded(*SCHEDULE_ROLES)
    register_files = batch.loaded("register")
    (baseline, snapshots), documents, master, supplier, assignments = run_concurrently(
        spark,
        [
            lambda: _build_schedule_tables(
                schedule_files, batch.cells_of(*SCHEDULE_ROLES)
            ),
            lambda: materialize(extracts.register_rows(batch.cells_of("register"))),
            lambda: extracts.extract_plan_sheets(batch.cells_of("master")),
            lambda: extracts.extract_plan_sheets(batch.cells_of("supplier")),
            lambda: extracts.extract_assignment_sheets(batch.cells_of("supplier")),
        ],
    )
    header_errors = [
        extracts.find_schedule_header_errors(
            schedule_files, batch.cells_of(*SCHEDULE_ROLES)
        ),
        extracts.find_register_header_errors(
            register_files, batch.cells_of("register")
        ),
        master.problems(batch.loaded("master")),
        supplier.problems(batch.loaded("supplier")),
    ]
    batch = batch.refusing(union_by_name(header_errors), "missing_header")
    weights = extracts.extract_weight_rows(batch.cells_of("weights"))
    tables = {
        "sheet_cells": batch.cells.filter(~F.col("book_kind").isin(*SCHEDULE_ROLES)),
        "baseline_tasks": baseline,
        "schedule_tasks": snapshots,
        "register_rows": documents,
        "doc_register": extracts.join_register_weights(
            extracts.merge_registers(documents, register_files), weights
        ),
        "master_tasks": extracts.extract_plan_tasks(master.lines()),
        "supplier_tasks": extracts.extract_plan_tasks(supplier.lines()),
        "rejected_plan_lines": extracts.find_rows_without_id(
            master.lines().union(supplier.lines())
        ),
        "supplier_assignments": assignments.lines().drop("file_path"),
        "integrated_activities": extracts.extract_timeline_rows(
            batch.cells_of("timeline")
        ),
    }
    return _write_tables(batch, {**tables, **_build_grid_tables(batch)}, output_folder)


def _build_schedule_tables(
    files: DataFrame, cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the ``baseline_tasks`` and ``schedule_tasks`` DataFrames."""
    file_metadata = files.selectExpr("file_path", "role", "file_date AS snapshot_date")
    tasks = materialize(
        lookup_join(extracts.extract_schedule_rows(cells), file_metadata, ["file_path"])
    )
    baseline, snapshots = (
        tasks.filter(F.col("role") == role).drop("role") for role in SCHEDULE_ROLES
    )
    return baseline.drop("snapshot_date"), snapshots


def _build_grid_tables(batch: WorkbookBatch) -> Tables:
    hours = materialize(resources.unpivot_grid_hours(batch.cells_of("grid")))
    return {
        "resource_hours": hours.filter("reason IS NULL").select(
            *resources.LOAD_COLUMNS, "file_path"
        ),
        "rejected_hours": resources.rejected_hours(hours),
    }


def _write_tables(
    batch: WorkbookBatch, tables: Tables, output_folder: str
) -> TableStore:
    output = TableStore(batch.files.sparkSession, output_folder)
    output.replace({**tables, "source_files": batch.files})
    return output


def _list_workbooks(share: DataFrame, book_paths: Mapping[str, str]) -> DataFrame:
    files = share.filter(is_workbook("file_path")).withColumn(
        "project", extract_project("file_path")
    )
    return files.withColumn("book_kind", catalog.book_kind(book_paths))
