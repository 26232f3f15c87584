"""Export dashboards as JSON for the web page, and reconciled master schedules as CSV for the planners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.operators import dashboard, master_sheet
from plumbline.operators.relational import lookup_join
from plumbline.plans import dashboards
from plumbline.runtime import drops_intermediates, materialize
from plumbline.sources.exports import Export, file_name, coalesce_scan, publish_files
from plumbline.vocabulary import CURRENT_SPRINT, PAGE_KPIS, PORTFOLIO

RECORD_SEPARATOR = "\r\n"
# Reader options Spark needs to parse RFC 4180 CSV losslessly.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "lineSep": RECORD_SEPARATOR,
    "encoding": "UTF-8",
}
# Schema of the page fields that the export summary reads, apart from the KPIs.
_PAGE_LISTS_SCHEMA = """scope string, project string,
    curve_series struct<planned: array<bigint>, actual: array<bigint>>,
    worklists array<struct<sprint: string, stage: string, doc_name: string>>,
    acted_documents array<struct<action_id: bigint>>,
    menu array<struct<menu_no: bigint>>, timeline array<struct<line_no: bigint>>"""


@drops_intermediates()
def export_dashboard_pages(
    spark: SparkSession, warehouse_folder: str, output_folder: str
) -> Export:
    """Write a warehouse's published dashboards as one JSON file per project and one for the portfolio.

    A file is one object with all the page's datasets, each list whole and in order, and needs nothing else.
    The portfolio's menu names each page's ``file``. A project that is named like the portfolio gets none.
    All files show the same publication, and no schedule is compared again. The rows sum up each file.
    """
    store = dashboards.open_dashboard_store(spark, warehouse_folder).pinned()
    if "cards" not in store.tables():
        raise LookupError(f"{warehouse_folder} has no published dashboards")
    datasets = {
        name: store.read(name) for name in store.tables() if name != "documents"
    }
    file_col = file_name(F.col("project"), ".json").alias("file")
    is_not_portfolio = F.col("project") != PORTFOLIO
    datasets["menu"] = datasets["menu"].select("*", file_col)
    documents = dashboards.build_dashboard_documents(
        datasets["cards"].filter(is_not_portfolio), datasets
    )
    # Fragment boundaries fall between JSON values, so a newline separator keeps the JSON valid.
    lines = documents.select(file_col, "fragment_no", F.col("fragment").alias("line"))
    folder = publish_files(lines, ["fragment_no"], output_folder, "\n")
    return Export(
        folder,
        _summarize_pages(
            spark, folder, dashboard.select_page_kpis(datasets["cards"]).schema
        ),
    )


def export_updated_master(master_cells: DataFrame, output_folder: str) -> str:
    """Write each project's updated master sheet as one CSV file, and return the export folder.

    ``master_cells`` is the output stored by ``reconcile_sheets``. Each file keeps the sheet's columns, with
    the header followed by the rows in order, and uses RFC 4180 quoting so that planners can re-import it.
    """
    file_col = file_name(F.col("project"), ".csv").alias("file")
    records = master_sheet.build_csv_records(master_cells).select("*", file_col)
    return publish_files(
        records, [F.desc("is_header"), "row_no"], output_folder, RECORD_SEPARATOR
    )


def read_master_files(master_cells: DataFrame, folder: str) -> DataFrame:
    """Read these sheets' exported CSV records as ``project``, zero-based ``record_no`` and ``fields``."""
    widths = master_sheet.compute_sheet_widths(master_cells)
    widths = materialize(
        widths.select("*", file_name(F.col("project"), ".csv").alias("file"))
    )
    field_names = [
        f"field_{index}" for index in range(widths.agg(F.max("width")).first()[0] or 1)
    ]
    reader = master_cells.sparkSession.read.options(**_LOSSLESS_CSV_OPTIONS)
    scan = reader.csv(
        folder, ", ".join(f"{name} string" for name in field_names)
    ).select(
        F.col("_metadata.file_name").alias("file"),
        F.array(*(F.coalesce(name, F.lit("")) for name in field_names)).alias("fields"),
    )
    # Multiline CSV files are not split across partitions, so each file's records get consecutive IDs.
    records = materialize(
        coalesce_scan(scan).withColumn("number", F.monotonically_increasing_id())
    )
    file_offsets = (
        records.groupBy("file").agg(F.min("number").alias("first")).join(widths, "file")
    )
    return lookup_join(records, file_offsets, ["file"]).selectExpr(
        "project", "number - first AS record_no", "slice(fields, 1, width) AS fields"
    )


def _summarize_pages(
    spark: SparkSession, folder: str, kpi_schema: StructType
) -> DataFrame:
    schema = StructType.fromDDL(_PAGE_LISTS_SCHEMA).add("kpis", kpi_schema)
    pages = spark.read.json(
        folder, schema, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )
    to_issue = F.filter(
        "worklists",
        lambda item: (item.sprint == CURRENT_SPRINT) & (item.stage == "issue"),
    )
    metrics_by_scope = {
        "project": {
            **{column: F.col("kpis")[name] for column, name in PAGE_KPIS.items()},
            "curve_planned": F.coalesce("curve_series.planned", F.array()),
            "curve_actual": F.coalesce("curve_series.actual", F.array()),
            "to_issue": to_issue["doc_name"],
            "worklist_entries": F.size("worklists").cast("bigint"),
            "acted_entries": F.size("acted_documents").cast("bigint"),
        },
        "portfolio": {
            "menu_entries": F.size("menu").cast("bigint"),
            "timeline_entries": F.size("timeline").cast("bigint"),
        },
    }
    metric_cols = (
        F.when(F.col("scope") == scope, value).alias(name)
        for scope, metrics in metrics_by_scope.items()
        for name, value in metrics.items()
    )
    return coalesce_scan(pages).select(F.col("project").alias("page"), *metric_cols)
