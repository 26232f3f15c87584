"""Classification of the files on the planning share, based only on their paths."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.config import WORKBOOK_PATH_PATTERNS
from plumbline.functions.dates import utc_date
from plumbline.functions.paths import (
    parse_closing_date,
    file_date,
    file_name,
    is_workbook,
    extract_project,
    revision,
)
from plumbline.functions.text import case_when, split_part
from plumbline.vocabulary import (
    BASELINE_FOLDER,
    BASELINE_NAME,
    GRID_FOLDER,
    INPUT_FOLDER,
    REPORT_FOLDER,
    REPORT_TITLE,
    SNAPSHOT_FOLDER,
    SPRINT_DIGEST_FOLDER,
    SPRINT_DIGEST_MARKER,
)


def _is_in_project_folder(root_folder: str, subfolder: str | None = None) -> Column:
    """Check whether a file is directly in a project folder under ``root_folder``, or in its ``subfolder`` if given."""
    subfolder_prefix = f"{subfolder}/" if subfolder else ""
    return F.col("file_path").rlike(rf"^{root_folder}/[^/]*/{subfolder_prefix}[^/]*\z")


def is_sprint_digest() -> Column:
    """Check whether a file is one of the sprint digests stored alongside the reports."""
    return file_name("file_path").contains(SPRINT_DIGEST_MARKER) | (
        F.col("project") == SPRINT_DIGEST_FOLDER
    )


def classify_file_role() -> Column:
    """Classify a file as 'baseline', 'snapshot', 'report', 'grid' or 'other' by ``file_path`` and ``project``."""
    path = F.col("file_path")
    baseline_path = F.format_string(
        f"{BASELINE_FOLDER}/%s/{BASELINE_NAME}", "project", "project"
    )
    return (
        F.when(path == baseline_path, "baseline")
        .when(
            _is_in_project_folder(SNAPSHOT_FOLDER)
            & parse_closing_date(path).isNotNull(),
            "snapshot",
        )
        .when(
            _is_in_project_folder(REPORT_FOLDER)
            & path.endswith(".xlsx")
            & ~is_sprint_digest(),
            "report",
        )
        .when(
            _is_in_project_folder(INPUT_FOLDER, GRID_FOLDER) & is_workbook(path), "grid"
        )
        .otherwise("other")
    )


def book_kind(path_patterns: Mapping[str, str] = WORKBOOK_PATH_PATTERNS) -> Column:
    """Return the first workbook kind in ``path_patterns`` that matches, falling back to the file's role."""
    path = F.col("file_path")
    matched_kind = case_when(
        (path.rlike(pattern), kind) for kind, pattern in path_patterns.items()
    )
    return F.coalesce(matched_kind, classify_file_role())


def add_file_metadata(files: DataFrame) -> DataFrame:
    """Derive each file's ``project``, ``role``, ``file_date`` and ``suggested_ref_date``.

    The suggested reference date is the day before the file was last modified.
    """
    role = F.col("role")
    parsed_date = F.when(role == "snapshot", parse_closing_date("file_path")).when(
        role == "report", file_date("file_path")
    )
    return (
        files.withColumn("project", extract_project("file_path"))
        .withColumn("role", classify_file_role())
        .select(
            "file_path",
            "project",
            "role",
            parsed_date.alias("file_date"),
            F.date_sub(utc_date("modified_at"), 1).alias("suggested_ref_date"),
        )
    )


def select_files_by_role(file_metadata: DataFrame, *roles: str) -> DataFrame:
    """Select the file that the jobs use for each project and each of ``roles``.

    These are the baseline, the latest snapshot, the latest report and the first grid by path.
    """
    role, path = F.col("role"), F.col("file_path")
    sort_key = F.struct("file_date", F.when(role == "report", revision(path)), path)
    return (
        file_metadata.filter(role.isin(*roles))
        .groupBy("project", "role")
        .agg(
            F.when(role == "grid", F.min(path))
            .otherwise(F.max_by(path, sort_key))
            .alias("file_path"),
            F.max("file_date").alias("file_date"),
        )
    )


def discover_workbooks(files: DataFrame) -> DataFrame:
    """Return the output of ``add_file_metadata``, with ``is_selected`` flagging the files the jobs would use."""
    file_metadata = add_file_metadata(files)
    selected = select_files_by_role(
        file_metadata, "baseline", "snapshot", "report", "grid"
    )
    flagged = file_metadata.join(
        selected.selectExpr("file_path", "true AS chosen"), "file_path", "left"
    )
    return flagged.selectExpr(
        "file_path",
        "project",
        "role",
        "file_date",
        "chosen IS NOT NULL AS is_selected",
        "suggested_ref_date",
    )


def find_misnamed_schedules(file_metadata: DataFrame) -> DataFrame:
    """Find the workbooks in schedule folders that no job will read, each with the ``reason``."""
    naming_rule = F.when(
        _is_in_project_folder(BASELINE_FOLDER),
        F.format_string(f"be {BASELINE_NAME}", "project"),
    ).when(
        _is_in_project_folder(SNAPSHOT_FOLDER),
        "end in _dd-mm-yyyy.xlsx, with a real date",
    )
    reason = F.concat(F.lit("misnamed: the name must "), naming_rule).alias("reason")
    unclassified = file_metadata.filter(
        (F.col("role") == "other") & is_workbook("file_path")
    )
    return unclassified.select("project", "file_path", reason).filter(
        "reason IS NOT NULL"
    )


def source_files(
    files: DataFrame, path_patterns: Mapping[str, str] = WORKBOOK_PATH_PATTERNS
) -> DataFrame:
    """List every workbook with its ``role``, ``outcome`` ('loaded', 'skipped' or 'misnamed') and ``reason``.

    All registers and reports are loaded. The rest are deduplicated by path, keeping the last snapshot per
    project and date, the first timeline in the portfolio, and each project's first workbook of other kinds.
    """
    role, path = F.col("role"), F.col("file_path")
    file_metadata = add_file_metadata(files).filter(is_workbook(path))
    dedup_key = F.struct(
        role,
        F.when(role != "timeline", F.col("project")),
        "file_date",
        F.when(role.isin("register", "report", "other"), path),
    )
    workbooks = file_metadata.withColumn("role", book_kind(path_patterns)).withColumn(
        "slot", dedup_key
    )
    selected_path = F.when(F.col("slot.role") == "snapshot", F.max(path)).otherwise(
        F.min(path)
    )
    candidates = workbooks.join(
        workbooks.groupBy("slot").agg(selected_path.alias("taken")), "slot"
    )
    skip_reason = F.when(
        role == "other", "skipped: no job reads a file of this name and folder"
    ).when(path != F.col("taken"), F.concat(F.lit("skipped: in favour of "), "taken"))
    outcome = F.when(F.isnotnull("reason"), "misnamed").when(
        skip_reason.isNotNull(), "skipped"
    )
    return candidates.join(
        find_misnamed_schedules(file_metadata).drop("project"), "file_path", "left"
    ).select(
        "file_path",
        "project",
        "role",
        "file_date",
        outcome.otherwise("loaded").alias("outcome"),
        F.coalesce("reason", skip_reason).alias("reason"),
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each project, with its file date as ``snapshot_date``."""
    dated_reports = reports.withColumn("snapshot_date", file_date("file_path"))
    latest = dated_reports.groupBy("project").agg(
        F.max(_recency_sort_key()).alias("newest")
    )
    return latest.select("project", "newest.file_path", "newest.snapshot_date")


def filter_newer_reports(reports: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each project's latest report if it is newer than the source of its ``stored`` row.

    Stored rows without a ``file_path`` came directly from a schedule and are compared by its date.
    """
    stored_versions = stored.select("project", _recency_sort_key().alias("held"))
    candidates = get_latest_reports(reports).join(stored_versions, "project", "left")
    return candidates.filter(
        F.isnull("held") | (_recency_sort_key() > F.col("held"))
    ).drop("held")


def _recency_sort_key() -> Column:
    """Build a key that sorts reports from oldest to newest: by date (nulls first), revision, then path."""
    return F.struct(
        "snapshot_date", revision("file_path").alias("revision"), "file_path"
    )


def next_report_revision(files: DataFrame, run_date: date) -> DataFrame:
    """Return each project's lowest unused report revision for ``run_date``, and its path."""

    def build_report_path(revision_no: Column) -> Column:
        suffix = F.when(
            revision_no > 0, F.format_string("_R%d", revision_no)
        ).otherwise("")
        template = f"{REPORT_FOLDER}/%s/{REPORT_TITLE} {run_date:%d-%m-%Y}%s.xlsx"
        return F.format_string(template, "project", suffix)

    revision_no = revision("file_path").try_cast("int")
    existing_revisions = (
        files.filter(split_part("file_path", "/", 2).isNotNull())
        .withColumn("project", extract_project("file_path"))
        .filter(F.col("project") != SPRINT_DIGEST_FOLDER)
        .select(
            "project",
            F.when(
                F.col("file_path") == build_report_path(revision_no), revision_no
            ).alias("own"),
        )
    )
    # The lowest unused revision is either 0 or an existing revision plus 1, so only those are checked.
    candidates = existing_revisions.selectExpr(
        "project",
        "stack(3, 0L, false, bigint(own), true, own + 1L, false) AS (revision, is_taken)",
    )
    return (
        candidates.groupBy("project", "revision")
        .agg(F.bool_or("is_taken").alias("is_taken"))
        .filter("NOT is_taken")
        .groupBy("project")
        .agg(F.min("revision").cast("int").alias("revision"))
        .withColumn("next_path", build_report_path(F.col("revision")))
    )
