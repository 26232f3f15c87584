"""Weekly comparison of each project's latest schedule snapshot against its baseline."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.config import SCHEDULE_RULES, ScheduleRules
from plumbline.operators import catalog, curves, finance, progress, schedule, sprints
from plumbline.operators.relational import lookup_join
from plumbline.plans.ingestion import read_schedules
from plumbline.runtime import run_concurrently, drops_intermediates, materialize
from plumbline.sources.folders import Folder
from plumbline.sources.inputs import read_input
from plumbline.sources.reports import write_report_manifest
from plumbline.sources.share import open_share
from plumbline.sources.store import (
    Projects,
    filter_by_projects,
    build_projects_df,
    write_by_project,
)

# A single reference date for all projects, or a DataFrame with one ``ref_date`` per ``project``.
RefDates = date | DataFrame
# Per-project reference date overrides: a mapping keyed by project code, or a DataFrame as above.
ProjectDates = Mapping[str, date] | DataFrame


@dataclass(frozen=True)
class Schedules:
    """The snapshot and baseline tables, plus the projects present in both with their latest snapshot date."""

    snapshots: DataFrame
    baseline: DataFrame
    projects: DataFrame
    rules: ScheduleRules = SCHEDULE_RULES

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        input_folder: str,
        rules: ScheduleRules = SCHEDULE_RULES,
        projects: Projects | None = None,
        snapshots_until: date | None = None,
    ) -> Schedules:
        """Read the schedule tables, optionally filtered by ``projects`` and an inclusive snapshot date cutoff."""
        snapshots = read_input(spark, input_folder, "schedule_tasks", projects)
        if snapshots_until is not None:
            snapshots = snapshots.filter(F.col("snapshot_date") <= snapshots_until)
        baseline = read_input(spark, input_folder, "baseline_tasks", projects)
        return cls(
            snapshots,
            baseline,
            schedule.find_comparable_projects(snapshots, baseline),
            rules,
        )

    def compared(self) -> DataFrame:
        """Return the typed comparison rows, intended for a single consumer."""
        rows = schedule.build_comparison_rows(
            self.snapshots, self.baseline, self.rules, self.projects
        )
        return self._typed(rows)

    def compared_once(self, *columns: str) -> DataFrame:
        """Like ``compared``, but materialize the current rows' ``columns`` (default: all) for multiple consumers."""
        selected = list(
            dict.fromkeys(["project", "row_no", *self.rules.compare_by, *columns])
        )
        current = self._typed(
            schedule.select_current_rows(self.snapshots, self.projects)
        )
        baseline = self._typed(self.baseline)
        if columns:
            current = current.select("snapshot_date", *selected)
            baseline = baseline.select(*selected)
        current = materialize(current)
        if self.rules.count_removed:
            baseline = materialize(
                schedule.find_missing_task_candidates(
                    baseline, current, self.rules.compare_by
                )
            )
        return schedule.append_removed_tasks(
            current, baseline, self.projects, self.rules
        )

    def standing(self, requested: Projects | None = None) -> DataFrame:
        """Return the comparability ``outcome`` of each ``requested`` project (default: all in either table)."""
        requested_df = (
            None
            if requested is None
            else build_projects_df(self.baseline.sparkSession, requested)
        )
        return progress.check_project_comparability(
            self.snapshots, self.baseline, requested_df
        )

    def _typed(self, rows: DataFrame) -> DataFrame:
        return schedule.parse_tasks(rows, self.rules).drop(
            *schedule.DATE_TEXT_COLUMNS.values()
        )


@dataclass(frozen=True)
class ComparisonReport:
    """A published comparison report: its output folder and one outcome row per project."""

    folder: str
    outcomes: DataFrame


def resolve_reference_dates(
    projects: DataFrame,
    ref_date: date | None,
    project_dates: ProjectDates | None,
    default: str,
) -> RefDates:
    """Resolve each project's date from ``project_dates``, then ``ref_date``, then the column named by ``default``."""
    if ref_date is not None and project_dates is None:
        return ref_date
    if not isinstance(project_dates, DataFrame):
        map_args = [
            F.lit(item) for pair in (project_dates or {}).items() for item in pair
        ]
        entries = F.explode(F.create_map(*map_args).cast("map<string, date>"))
        project_dates = projects.sparkSession.range(1).select(
            entries.alias("project", "ref_date")
        )
    joined = projects.join(
        project_dates.select("project", "ref_date"), "project", "left"
    )
    return joined.select(
        "project", F.coalesce("ref_date", F.lit(ref_date), default).alias("ref_date")
    )


def build_report_tables(
    comparison: DataFrame, ref_dates: RefDates
) -> dict[str, DataFrame]:
    """Build the warehouse's four report tables directly from typed comparison rows."""
    rows = _with_ref_date(comparison, ref_dates)
    ref_date = F.col("ref_date")
    return {
        "kpis": _with_ref_date(progress.schedule_kpis(rows, ref_date), ref_dates),
        "discipline_summary": progress.discipline_summary(comparison),
        "curve": curves.s_curve(rows, ref_date),
        "sprint_tasks": sprints.select_document_tasks(
            sprints.sprint_lists(rows, ref_date)
        ),
    }


def build_progress_tables(
    schedules: Schedules, register: DataFrame, ref_dates: RefDates
) -> dict[str, DataFrame]:
    """Build the report tables and ``financial_progress`` from a single materialized comparison."""
    comparison = materialize(schedules.compared().drop("actual_finish"))
    financial_progress = finance.financial_progress(
        schedules.projects, comparison, register
    )
    return {
        **build_report_tables(comparison, ref_dates),
        "financial_progress": financial_progress,
    }


@drops_intermediates()
def compare_schedules(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    ref_date: date,
    run_date: date,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
    projects: Projects | None = None,
    project_dates: ProjectDates | None = None,
) -> ComparisonReport:
    """Compare schedules and publish the progress report under the run date's first unused revision.

    The report covers ``projects`` (default: all) as of ``ref_date``, unless overridden in ``project_dates``.
    It is published atomically as a folder with one Parquet dataset per section. Projects missing a baseline
    or a snapshot are listed in ``outcomes`` and do not fail the job.
    """
    schedules = Schedules.read(spark, input_folder, schedule_rules, projects)
    ref_dates = resolve_reference_dates(
        schedules.projects, ref_date, project_dates, "snapshot_date"
    )
    return _publish(
        schedules, schedules.standing(projects), ref_dates, output_folder, run_date
    )


@drops_intermediates()
def compare_share(
    spark: SparkSession,
    share_root: str,
    output_folder: str,
    run_date: date,
    ref_date: date | None = None,
    schedule_rules: ScheduleRules = SCHEDULE_RULES,
    projects: Projects | None = None,
    project_dates: ProjectDates | None = None,
) -> ComparisonReport:
    """Publish the progress report directly from the share's workbooks, for unattended runs.

    Only each project's baseline and latest export are read. A project's reference date defaults to the day
    before its export was saved. A project with a missing or invalid file is listed in ``outcomes`` with the
    reason; there is no fallback to an older file, and the other projects are still processed.
    """
    share = open_share(spark, share_root)
    files = filter_by_projects(catalog.discover_workbooks(share), projects)
    selected_files = materialize(
        files.filter("is_selected AND role IN ('baseline', 'snapshot')")
    )
    baseline, snapshots, errors = read_schedules(share, selected_files)

    exports = selected_files.filter("role = 'snapshot'").withColumnRenamed(
        "file_date", "snapshot_date"
    )
    requested_df = None if projects is None else build_projects_df(spark, projects)
    statuses = progress.check_project_comparability(
        exports, selected_files.filter("role = 'baseline'"), requested_df
    )
    error_messages = F.sort_array(
        F.collect_list(F.concat_ws(": ", "file_path", "reason"))
    )
    reasons = errors.groupBy("project").agg(
        F.array_join(error_messages, "; ").alias("reason")
    )
    outcome = F.expr(
        "if(outcome = 'compared' AND reason IS NOT NULL, 'bad_file', outcome)"
    )
    statuses = materialize(
        statuses.join(reasons, "project", "left").withColumn("outcome", outcome)
    )

    valid_exports = exports.join(
        statuses.filter("outcome = 'compared'"), "project", "left_semi"
    )
    schedules = Schedules(
        snapshots,
        baseline,
        valid_exports.select("project", "snapshot_date"),
        schedule_rules,
    )
    ref_dates = resolve_reference_dates(
        valid_exports, ref_date, project_dates, "suggested_ref_date"
    )
    return _publish(schedules, statuses, ref_dates, output_folder, run_date)


def _publish(
    schedules: Schedules,
    statuses: DataFrame,
    ref_dates: RefDates,
    output_folder: str,
    run_date: date,
) -> ComparisonReport:
    spark = statuses.sparkSession
    ref_date = F.col("ref_date")

    def write_report(staging_dir: str) -> StructType:
        diff = schedule.schedule_diff(
            schedules.compared_once(), schedules.baseline, schedules.rules
        )
        diff = _with_ref_date(diff, ref_dates)
        write_by_project(
            progress.add_stage_flags(diff, ref_date), f"{staging_dir}/base"
        )
        # Derive the other datasets from the written base dataset so the comparison is computed only once.
        rows = spark.read.schema(diff.schema).parquet(f"{staging_dir}/base")
        dated_statuses = statuses.join(
            _with_ref_date(schedules.projects, ref_dates), "project", "left"
        )
        datasets = {
            "kpis": _with_ref_date(progress.schedule_kpis(rows, ref_date), ref_dates),
            "discipline_summary": progress.discipline_summary(rows),
            "curve": curves.s_curve(rows, ref_date),
            "completed": progress.filter_completed_tasks(rows),
            "overdue": progress.filter_overdue_tasks(rows, ref_date),
            "sprint_lists": sprints.sprint_lists(rows, ref_date),
            "outcomes": progress.build_comparison_outcomes(
                dated_statuses, rows, ref_date
            ),
        }
        writes = (
            partial(write_by_project, df, f"{staging_dir}/{name}")
            for name, df in datasets.items()
        )
        run_concurrently(spark, writes)
        write_report_manifest(spark, staging_dir)
        return datasets["outcomes"].schema

    folder, schema = Folder(spark, output_folder).publish_revision(
        run_date.isoformat(), write_report
    )
    return ComparisonReport(
        folder,
        spark.read.schema(schema).parquet(f"{folder}/outcomes").select(*schema.names),
    )


def _with_ref_date(rows: DataFrame, ref_dates: RefDates) -> DataFrame:
    if isinstance(ref_dates, DataFrame):
        return lookup_join(rows, ref_dates, ["project"])
    return rows.withColumn("ref_date", F.lit(ref_dates))
