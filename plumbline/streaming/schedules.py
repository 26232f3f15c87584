"""Streaming jobs for incoming schedule snapshots and report workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbline.config import SCHEDULE_RULES, ScheduleRules
from plumbline.functions.paths import file_date, extract_project
from plumbline.operators import catalog, progress, reports, schedule
from plumbline.runtime import materialize
from plumbline.sources.share import read_workbooks
from plumbline.sources.store import Load, TableStore
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming.runner import start_stream


def follow_schedule_kpis(
    snapshots: DataFrame,
    store: TableStore,
    interval: str | None = None,
    rules: ScheduleRules = SCHEDULE_RULES,
) -> StreamingQuery:
    """Upsert ``schedule_kpis`` from each project's latest snapshot, evaluated as of the snapshot date.

    Streaming state holds a few counts per snapshot, so a snapshot split across micro-batches is
    aggregated correctly. Snapshots older than the stored one are ignored.
    """
    kpis_df = progress.schedule_kpis(
        schedule.parse_tasks(snapshots, rules), F.col("snapshot_date")
    ).select(
        "project", "snapshot_date", "documents", "issued", "late_issues", "adherence"
    )
    store.declare({"schedule_kpis": kpis_df.schema})

    def process_batch(batch_df: DataFrame, _: int) -> None:
        pinned_store = store.pinned()
        updates_df = materialize(batch_df)
        latest_df = schedule.newest_snapshots(
            updates_df.union(pinned_store.read("schedule_kpis", updates_df))
        )
        current_df = updates_df.join(latest_df, ["project", "snapshot_date"])
        pinned_store.commit(
            {"schedule_kpis": Load.replacing(current_df.select("project"), current_df)}
        )

    return start_stream(kpis_df, store, "schedule_kpis", process_batch, interval)


def follow_reports(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest report workbooks into the four report tables as they arrive.

    A project's rows are overwritten only by a valid report newer than the one already loaded.
    Unreadable or incomplete reports are recorded in ``rejected_reports`` and affect no other table.
    """
    warehouse.create()
    report_files_df = files.withColumn("project", extract_project("file_path"))
    report_files_df = report_files_df.filter(catalog.classify_file_role() == "report")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = batch_df.select(
            "project", "file_path", file_date("file_path").alias("snapshot_date")
        )
        workbooks_df = materialize(read_workbooks(batch_df))
        validation_df = materialize(reports.validate_reports(incoming_df, workbooks_df))
        rejected_df = validation_df.filter("reason IS NOT NULL")
        valid_df = validation_df.filter("reason IS NULL")
        pinned_store = warehouse.pinned()
        newer_df = materialize(
            catalog.filter_newer_reports(valid_df, pinned_store.read("kpis", valid_df))
        )
        tables = reports.extract_report_tables(
            reports.select_report_cells(workbooks_df, newer_df)
        )
        loads = {
            name: Load.replacing(newer_df.select("project"), df)
            for name, df in tables.items()
        }
        loads["rejected_reports"] = Load.replacing(
            rejected_df.select("project", "file_path"), rejected_df
        )
        pinned_store.commit(loads)

    return start_stream(report_files_df, warehouse, "reports", process_batch, interval)
