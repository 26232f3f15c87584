"""Export results as plain text files, one per project, for users and web pages.

Each export is published atomically as a new numbered directory. The highest number is the current export,
so a rerun supersedes earlier files without overwriting or deleting them::

    <output>/00000002/P1-<digest>.csv
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.runtime import get_target_parallelism
from plumbline.sources.folders import Folder
from plumbline.sources.task_files import text_encoder, write_from_executors

_NUMBER_DIGITS = 8
_EXPORT_FOLDER = re.compile(rf"\d{{{_NUMBER_DIGITS}}}(_R\d+)?")


@dataclass(frozen=True)
class Export:
    """A published export: its directory and a DataFrame that reads it back."""

    folder: str
    rows: DataFrame


def export_name(project: Column) -> Column:
    """Build an export name from the project code's first 40 characters, sanitized, and a hash of the full code."""
    sanitized_prefix = F.regexp_replace(F.left(project, F.lit(40)), r"\W", "_")
    return F.concat_ws("-", sanitized_prefix, F.left(F.sha1(project), F.lit(16)))


def file_name(project: Column, suffix: str) -> Column:
    """Build a file name from ``export_name``, stripping leading underscores so readers do not treat it as hidden."""
    return F.concat(F.ltrim(export_name(project), F.lit("_-")), F.lit(suffix))


def get_current_export(spark: SparkSession, output_folder: str) -> str | None:
    """Return the subdirectory name of the latest export, or None if there are no exports."""
    return max(
        filter(_EXPORT_FOLDER.fullmatch, Folder(spark, output_folder).names()),
        default=None,
    )


def publish_files(
    lines_df: DataFrame,
    sort_cols: Sequence[str | Column],
    output_folder: str,
    line_sep: str,
) -> str:
    """Write each ``file``'s ``line`` values as UTF-8, sorted by ``sort_cols``, and return the new export's path.

    Lines are computed across the cluster. Each file has a single writer, which only streams lines
    from a sort that can spill to disk, so memory usage does not grow with file size.
    """
    spark = lines_df.sparkSession
    partitioned_df = lines_df.repartition(get_target_parallelism(spark), "file")
    sorted_df = partitioned_df.sortWithinPartitions("file", *sort_cols).select(
        "file", "line"
    )

    def write(staging_path: str) -> None:
        if not write_from_executors(sorted_df, staging_path, text_encoder(line_sep)):
            _write_and_rename(sorted_df, staging_path, line_sep)

    version = (
        int((get_current_export(spark, output_folder) or "0")[:_NUMBER_DIGITS]) + 1
    )
    return Folder(spark, output_folder).publish_revision(
        f"{version:0{_NUMBER_DIGITS}d}", write
    )[0]


def coalesce_scan(scan_df: DataFrame) -> DataFrame:
    """Coalesce an export scan to at most ``get_target_parallelism`` partitions to avoid many small tasks."""
    return scan_df.coalesce(get_target_parallelism(scan_df.sparkSession))


def _write_and_rename(sorted_df: DataFrame, staging_path: str, line_sep: str) -> None:
    """Write with Spark, then rename each file on the driver. Fallback for storage that only Spark can access."""
    spark = sorted_df.sparkSession
    parts_dir = Folder(spark, f"{staging_path}/parts")
    writer = sorted_df.write.partitionBy("file").option("maxRecordsPerFile", 0)
    writer.text(parts_dir.path, compression="none", lineSep=line_sep)
    staging_dir = Folder(spark, staging_path)
    for path in (
        spark.read.option("recursiveFileLookup", True).text(parts_dir.path).inputFiles()
    ):
        *_, partition, part_file = path.split("/")
        staging_dir.rename(
            f"parts/{partition}/{part_file}", partition.removeprefix("file=")
        )
    parts_dir.remove()
