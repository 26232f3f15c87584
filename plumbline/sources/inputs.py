"""Batch and streaming readers for the input tables, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from plumbline.operators.relational import create_empty_df
from plumbline.sources.folders import Folder
from plumbline.sources.store import Projects, TableStore, filter_by_projects

_TASK_COLUMNS = """row_no bigint, task_id bigint, wbs string, sprint_label string,
    doc_name string, task string, status string, pct_text string, resource_names string,
    discipline string, critical string, start_text string, finish_text string,
    r0_start_text string, r0_finish_text string, baseline_finish_text string,
    actual_finish_text string"""
_PLAN_COLUMNS = """project string, row_no bigint, task_id bigint, task_name string,
    outline_level int, duration_text string, start_text string, finish_text string,
    predecessors string"""

INPUT_SCHEMAS = {
    "schedule_tasks": f"project string, snapshot_date date, {_TASK_COLUMNS}",
    "baseline_tasks": f"project string, {_TASK_COLUMNS}",
    "doc_register": """project string, row_no bigint, doc_name string, doc_type string,
        title string, phase double, weight double""",
    "master_tasks": _PLAN_COLUMNS,
    "supplier_tasks": _PLAN_COLUMNS,
    "supplier_assignments": "project string, row_no bigint, task_name string, resource_name string",
    "workbook_files": "file_path string, modified_at timestamp, file_bytes binary",
    "sheet_cells": """file_path string, project string, book_kind string, sheet_no int,
        sheet string, row_no bigint, col_no int, cell_value string, cell_type string""",
    "integrated_activities": """row_no bigint, project string, activity string,
        owner_name string, baseline_start timestamp, baseline_finish timestamp,
        actual_start timestamp, actual_finish timestamp, completion_text string""",
    "resource_kpis": """kpi_id bigint, project string, discipline string, hour_deviation double,
        scope_growth double""",
    "action_log": """action_id bigint, project string, doc_name string, sprint string,
        stage string, status string, user_name string, acted_at timestamp,
        exported_at timestamp""",
    "action_requests": """request_id bigint, route string, project string, doc_name string,
        sprint string, user_name string, sent_at timestamp""",
}


def read_input(
    spark: SparkSession, folder: str, name: str, projects: Projects | None = None
) -> DataFrame:
    """Read input table ``name`` from the file or directory ``<name>.parquet`` in ``folder``.

    Falls back to the ingested table of the same name in ``folder``.
    If ``projects`` is given, only their rows are read.
    """
    if Folder(spark, folder).has(f"{name}.parquet"):
        df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
        return filter_by_projects(df, projects)
    return TableStore(spark, folder).read(name, projects)


def get_packed_share_path(folder: str) -> str:
    """Return the path of the packed planning share table in an input directory."""
    return f"{folder}/workbook_files.parquet"


def has_input(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``read_input`` would find the table."""
    return (
        Folder(spark, folder).has(f"{name}.parquet")
        or name in TableStore(spark, folder).tables()
    )


def read_optional_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with ``read_input``, or return an empty DataFrame if it is missing.

    Manually entered tables do not exist initially.
    """
    if has_input(spark, folder, name):
        return read_input(spark, folder, name)
    return create_empty_df(spark, StructType.fromDDL(INPUT_SCHEMAS[name]))


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read ``<name>.parquet`` in ``folder`` as a stream that picks up new files.

    Ingested tables cannot be streamed: each ingestion replaces the table, which would duplicate its rows.
    """
    if not Folder(spark, folder).has(f"{name}.parquet"):
        hint = (
            ", and an ingested table cannot be followed"
            if has_input(spark, folder, name)
            else ""
        )
        raise FileNotFoundError(
            f"there is no {name}.parquet in {folder} to follow{hint}"
        )
    # Use a glob so the path can match either a single file or a directory.
    return build_file_stream_reader(
        spark, INPUT_SCHEMAS[name], files_per_batch
    ).parquet(f"{folder}/{{{name}.parquet}}")


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Build a file stream reader with an effectively unlimited ``maxFileAge``.

    By default, Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
