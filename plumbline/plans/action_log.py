"""Record, export and clear the warehouse's action log."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.dates import to_utc
from plumbline.operators.actions import (
    find_invalid_requests,
    build_actions_from_requests,
)
from plumbline.runtime import get_target_parallelism
from plumbline.sources.exports import Export, export_name, coalesce_scan
from plumbline.sources.folders import Folder
from plumbline.sources.store import Load, Projects
from plumbline.sources.task_files import (
    parquet_encoder,
    text_encoder,
    write_from_executors,
)
from plumbline.sources.warehouse import Warehouse

EXPORT_COLUMNS = (
    "action_id",
    "project",
    "doc_name",
    "sprint",
    "stage",
    "status",
    "acted_at",
    "exported_at",
)
EXPORT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "timeZone": "UTC",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def record_actions(warehouse: Warehouse, requests: DataFrame) -> None:
    """Append valid requests to the action log and invalid ones to ``rejected_requests``.

    IDs that are already stored are skipped, so redeliveries and reruns are idempotent.
    """
    warehouse.create()
    warehouse = warehouse.pinned()
    min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()

    def build_incremental_load(rows: DataFrame, table: str, key_column: str) -> Load:
        if table in warehouse.tables():
            # New IDs are usually the highest, so the range filter skips most files of a large log.
            existing_rows = warehouse.read(table).filter(
                F.col(key_column).between(min_id, max_id)
            )
            rows = rows.join(existing_rows, key_column, "left_anti")
        return Load.appended(rows)

    warehouse.commit(
        {
            "actions": build_incremental_load(
                build_actions_from_requests(requests), "actions", "action_id"
            ),
            "rejected_requests": build_incremental_load(
                find_invalid_requests(requests), "rejected_requests", "request_id"
            ),
        }
    )


def export_actions(
    warehouse: Warehouse,
    output_folder: str,
    projects: Projects | None = None,
    run_time: datetime | None = None,
    file_format: str = "parquet",
) -> Export:
    """Export all actions for ``projects`` (default: all projects), then set ``exported_at`` where it is null.

    The export contains the timestamps from before the run, so planners can see which actions are new.
    Timestamps are committed only after the export is published: if the job stops in between, the same
    actions appear as new again. If the log is modified concurrently, no timestamps are updated and the
    job fails with a ``ConflictError``.
    """
    spark = warehouse.spark
    warehouse = warehouse.pinned()
    run_time = to_utc(run_time)
    options = EXPORT_OPTIONS[file_format]
    actions = warehouse.read("actions", projects)
    export_rows = actions.select(*EXPORT_COLUMNS)
    write = partial(_write_export, export_rows, file_format)
    folder, _ = Folder(spark, output_folder).publish_revision(
        f"{run_time:%Y-%m-%dT%H%M%S}", write
    )
    newly_exported = actions.filter("exported_at IS NULL").withColumn(
        "exported_at", F.lit(run_time)
    )
    warehouse.commit(
        {
            "actions": Load.replacing(
                newly_exported.select("project", "action_id"), newly_exported
            )
        }
    )
    written_rows = spark.read.options(**options).load(
        folder, file_format, export_rows.schema, recursiveFileLookup=True
    )
    return Export(folder, coalesce_scan(written_rows))


def clear_actions(warehouse: Warehouse) -> None:
    """Truncate the action log, including export timestamps, to start a new cycle. Other tables are unchanged."""
    warehouse.clear("actions")


def _write_export(shown: DataFrame, file_format: str, draft: str) -> None:
    """Write one folder per project under ``draft``, with one file per Spark partition containing its actions."""
    spark = shown.sparkSession
    options = EXPORT_OPTIONS[file_format]
    sorted_rows = (
        shown.withColumn("export_of", export_name(F.col("project")))
        .repartitionByRange(get_target_parallelism(spark), "export_of", "action_id")
        .sortWithinPartitions("export_of", "action_id")
    )
    file_path = F.format_string(
        f"export_of=%s/part-%05d.{file_format}", "export_of", F.spark_partition_id()
    )
    if file_format == "csv":
        output_columns = [F.to_csv(F.struct(*EXPORT_COLUMNS), options).alias("line")]
        encoder = text_encoder("\n", ",".join(EXPORT_COLUMNS))
    else:
        output_columns = EXPORT_COLUMNS
        encoder = parquet_encoder()
    if write_from_executors(
        sorted_rows.select(file_path.alias("file"), *output_columns), draft, encoder
    ):
        Folder(spark, draft).write_text("_SUCCESS", "")
    else:
        sorted_rows.write.partitionBy("export_of").options(**options).save(
            draft, file_format, "append"
        )
