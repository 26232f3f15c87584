"""Load the warehouse from published comparison reports without rerunning the comparison."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators import sprints
from plumbline.operators.relational import lookup_join, union_by_name
from plumbline.plans.loading import create_warehouse, summarize_stored_reports
from plumbline.runtime import run_concurrently, drops_intermediates, materialize
from plumbline.sources.reports import (
    ReportBucket,
    ReportDefect,
    PublishedReports,
    report_sort_key,
)
from plumbline.sources.warehouse import TABLES

log = logging.getLogger(__name__)

# Commit metadata key that maps each report with read errors in the last load to a failure reason.
UNREADABLE_MARKER_KEY = "load:unreadable_comparisons"
# Warehouse table -> (source report part, extra columns to read in addition to the table's schema).
_REPORT_PARTS = {
    "kpis": ("kpis", ""),
    "discipline_summary": ("discipline_summary", ""),
    "curve": ("curve", ""),
    "sprint_tasks": ("sprint_lists", ", is_removed boolean, row_no bigint"),
}
_ENTRY_KEY = ["project", "report", "bucket"]


class UnreadableReportsError(RuntimeError):
    """Raised when reports exist but none is readable for any project. The warehouse is left unchanged."""


@drops_intermediates()
def load_published_comparison(
    spark: SparkSession, report_folder: str, warehouse_folder: str
) -> DataFrame:
    """Overwrite the four report tables with each project's latest readable comparison report.

    Reports are ordered by run date, then revision, and a project never mixes revisions. Selection reads the
    KPIs first; the remaining parts are read only for the selected reports and the required buckets.

    A missing or corrupt file affects only the projects in its bucket. They fall back to their latest earlier
    report, if any, and are listed in ``rejected_comparisons`` with the file, the reason and the fallback
    report. If read errors leave nothing to load, the job fails without changing the warehouse. Returns one
    row per project summarizing its stored data.
    """
    reports = PublishedReports(spark, report_folder)
    kpis, defects = _read_report_table(
        reports, "kpis", [ReportBucket(name) for name in reports.names]
    )
    entries = _entries(reports, kpis, defects)
    detail_dfs = {table: [] for table in _REPORT_PARTS if table != "kpis"}
    read_buckets = set()
    while True:
        selected, prev_defect_count = _select_latest_readable(entries, defects), len(
            defects
        )
        pending = (
            set(
                map(
                    ReportBucket._make,
                    selected.select("report", "bucket").distinct().collect(),
                )
            )
            - read_buckets
        )
        results = run_concurrently(
            spark,
            (
                partial(_read_report_table, reports, table, pending)
                for table in detail_dfs
            ),
        )
        for dfs, (df, new_defects) in zip(detail_dfs.values(), results):
            dfs.append(df)
            defects += new_defects
        read_buckets |= pending
        if len(defects) == prev_defect_count:
            break

    for defect in defects:
        log.warning("%s is set aside: %s", defect.file_path, defect.reason)
    if defects and selected.isEmpty():
        raise UnreadableReportsError(
            f"no report in {report_folder} can be read; see {defects[0].file_path}"
        )
    tables = {
        table: lookup_join(
            union_by_name(dfs), selected, ["project", "report"], "left_semi"
        )
        for table, dfs in {
            "kpis": [kpis.withColumn("file_path", F.col("report"))],
            **detail_dfs,
        }.items()
    }
    tables["sprint_tasks"] = sprints.select_document_tasks(tables["sprint_tasks"])
    tables["rejected_comparisons"] = _build_rejections(entries, selected, defects)
    warehouse = create_warehouse(spark, warehouse_folder)
    warehouse.replace(
        tables,
        {
            UNREADABLE_MARKER_KEY: {
                defect.report: defect.reason for defect in sorted(defects)
            }
        },
    )
    return summarize_stored_reports(warehouse)


def _read_report_table(
    reports: PublishedReports, table: str, buckets: Collection[ReportBucket]
) -> tuple[DataFrame, list]:
    part, extra_columns = _REPORT_PARTS[table]
    return reports.read(part, TABLES[table].columns + extra_columns, buckets)


def _entries(
    reports: PublishedReports, kpis: DataFrame, defects: Sequence[ReportDefect]
) -> DataFrame:
    """List the projects in each report, falling back to its outcomes where the KPIs are unreadable."""
    if not defects:
        return kpis.select(*_ENTRY_KEY)
    failed_buckets = {ReportBucket(defect.report, defect.bucket) for defect in defects}
    outcomes, _ = reports.read(
        "outcomes", "project string, outcome string", failed_buckets
    )
    return (
        kpis.select(*_ENTRY_KEY)
        .union(outcomes.filter("outcome = 'compared'").select(*_ENTRY_KEY))
        .distinct()
    )


def _join_read_errors(
    entries: DataFrame, defects: Sequence[ReportDefect], how: str
) -> DataFrame:
    names = ["spoilt_report", "spoilt_bucket", "file_path", "reason"]
    columns = {
        name: pa.array([defect[i] for defect in defects], pa.string())
        for i, name in enumerate(names)
    }
    defects_df = entries.sparkSession.createDataFrame(pa.table(columns))
    return entries.join(
        defects_df,
        F.expr("report = spoilt_report AND spoilt_bucket IN (bucket, '')"),
        how,
    )


def _select_latest_readable(
    entries: DataFrame, defects: Sequence[ReportDefect]
) -> DataFrame:
    latest = F.max_by(F.struct("report", "bucket"), report_sort_key("report")).alias(
        "newest"
    )
    readable = _join_read_errors(entries, defects, "left_anti")
    return materialize(
        readable.groupBy("project").agg(latest).select("project", "newest.*")
    )


def _build_rejections(
    entries: DataFrame, selected: DataFrame, defects: Sequence[ReportDefect]
) -> DataFrame:
    """Return one row per defect and project whose load it blocked, with a null project if none is known."""
    loaded = selected.selectExpr("project", "report AS loaded_instead")
    failed = _join_read_errors(entries, defects, "right").join(
        loaded, "project", "left"
    )
    blocked_load = F.isnull("loaded_instead") | (
        report_sort_key("report") > report_sort_key("loaded_instead")
    )
    return failed.filter(blocked_load).selectExpr(
        "project", "spoilt_report AS report", "file_path", "reason", "loaded_instead"
    )
