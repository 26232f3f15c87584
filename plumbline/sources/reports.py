"""Read published comparison reports by bucket, validating every file.

A report has one Parquet directory per part, and all parts use the same project bucketing::

    <folder>/2026-06-10_R1/curve/project_bucket=3/*.parquet
    <folder>/2026-06-10_R1/outcomes/_files.txt

A corrupt file therefore affects only one bucket's projects, and readers open only the buckets they need.
As in any scan, the driver handles file names. File contents are validated on the executors.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterable
from functools import cache
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.numbers import null_to_zero
from plumbline.runtime import materialize
from plumbline.sources.folders import Folder

log = logging.getLogger(__name__)

REPORT_NAME = r"(\d{4}-\d\d-\d\d)(?:_R(\d{1,9}))?"
# Manifest of a report's files at publish time, used to detect missing files.
INVENTORY = "outcomes/_files.txt"
_LISTED_FILE = re.compile(r"\w+/project_bucket=\d+/[\w.-]+\.parquet")
# A corrupt file yields the rows read before the failure, so corruption is detected by row count.
_LENIENT = {
    "ignoreCorruptFiles": True,
    "ignoreMissingFiles": True,
    "parquet.page.verify-checksum.enabled": True,
    "recursiveFileLookup": True,
}


class ReportBucket(NamedTuple):
    """A project bucket across all parts of a report. An empty ``bucket`` means the whole report."""

    report: str
    bucket: str = ""

    def folder(self, part: str) -> str:
        """Return the relative path of this bucket's directory for ``part``."""
        return "/".join(filter(None, [self.report, part, self.bucket]))


class ReportDefect(NamedTuple):
    """An unusable file or directory, the ``ReportBucket`` it affects, and the reason."""

    report: str
    bucket: str
    file_path: str
    reason: str


def report_revision(name: str) -> Column:
    """Extract the revision from the report names in column ``name`` (``file_path`` in the stored KPIs)."""
    return null_to_zero(F.regexp_extract(name, REPORT_NAME, 2).try_cast("int"))


def report_sort_key(name: str) -> Column:
    """Build a chronological sort key (run date, revision) for the report names in column ``name``."""
    return F.struct(F.regexp_extract(name, REPORT_NAME, 1), report_revision(name))


def write_report_manifest(spark: SparkSession, report_folder: str) -> None:
    """Write the file manifest for a report that is about to be published."""
    files = (
        spark.read.option("recursiveFileLookup", True).text(report_folder).inputFiles()
    )
    Folder(spark, report_folder).write_text(
        INVENTORY, "\n".join(sorted(_endings(files, 3)))
    )


class PublishedReports:
    """The published reports in a directory, listed in ``names``. Staging output of interrupted runs is ignored."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        if not self._folder.has():
            raise FileNotFoundError(f"there are no reports at {path}")
        self.names = [
            name for name in self._folder.names() if re.fullmatch(REPORT_NAME, name)
        ]
        self._has, self._inventory = cache(self._folder.has), cache(
            self._read_inventory
        )

    def read(
        self, part: str, columns: str, buckets: Collection[ReportBucket]
    ) -> tuple[DataFrame, list[ReportDefect]]:
        """Return the readable rows of ``part`` in ``buckets``, with ``report`` and ``bucket`` columns added.

        Also returns the defects: files that are missing, empty, or yield fewer rows than their footer declares.
        The rows are materialized, so callers load exactly what was validated. Rows from corrupt files are
        not filtered out.
        """
        missing_buckets = [
            bucket for bucket in buckets if not self._has(f"{bucket.report}/{part}")
        ]
        defects = [
            ReportDefect(*bucket, f"{bucket.report}/{part}", f"it has no {part}")
            for bucket in missing_buckets
        ]
        folders = {
            bucket.folder(part) for bucket in set(buckets).difference(missing_buckets)
        }

        reader = self._spark.read.schema(columns).options(**_LENIENT)
        scan_df = reader.parquet(
            *(f"{self._folder.path}/{name}" for name in folders if self._has(name))
        )
        with_file_df = scan_df.withColumn(
            "_file", F.substring_index("_metadata.file_path", "/", -4)
        )
        materialized_df = materialize(with_file_df)
        # When no data columns are selected, the row count comes from the Parquet footer.
        footer_counts_df, read_counts_df = (
            df.groupBy("_file").count() for df in (with_file_df, materialized_df)
        )
        valid_files = {
            file for file, _ in footer_counts_df.intersect(read_counts_df).collect()
        }

        existing_files = set(_endings(scan_df.inputFiles(), 4))
        reports = {bucket.report for bucket in buckets}
        expected_files = {
            f"{report}/{file}" for report in reports for file in self._inventory(report)
        }
        for file in sorted((existing_files | expected_files) - valid_files):
            report, file_part, bucket, _ = file.split("/")
            if not folders.isdisjoint(
                [f"{report}/{file_part}", f"{report}/{file_part}/{bucket}"]
            ):
                reason = "cannot be read" if file in existing_files else "is lost"
                defects.append(
                    ReportDefect(report, bucket, file, f"a file of its {part} {reason}")
                )

        segments = F.split("_file", "/")
        return (
            materialized_df.withColumns(
                {"report": segments[0], "bucket": segments[2]}
            ).drop("_file"),
            defects,
        )

    def _read_inventory(self, report: str) -> list[str]:
        try:
            return _LISTED_FILE.findall(self._folder.read_text(f"{report}/{INVENTORY}"))
        except (Py4JJavaError, UnicodeDecodeError):
            log.warning(
                "the report %s has no readable list of files, so lost ones go unnoticed",
                report,
            )
            return []


def _endings(files: Iterable[str], num_segments: int) -> Iterable[str]:
    return ("/".join(file.split("/")[-num_segments:]) for file in files)
