"""Trend, history and forecast queries over schedule snapshots, excluding the baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.config import SCHEDULE_RULES, ScheduleRules
from plumbline.operators import finance, milestones, schedule, trends
from plumbline.plans import history
from plumbline.queries import REF_DATE
from plumbline.runtime import new_scratch_path
from plumbline.sources.inputs import read_input
from plumbline.sources.store import TableStore

# Inclusive date range of the snapshots that ``upsert_milestones`` treats as late-arriving.
LATE_SNAPSHOT_RANGE = (date(2026, 5, 20), date(2026, 6, 3))


def load_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the task rows of every snapshot."""
    return schedule.parse_tasks(read_input(spark, data_dir, "schedule_tasks"))


def load_current_snapshots(
    spark: SparkSession, data_dir: str, rules: ScheduleRules = SCHEDULE_RULES
) -> DataFrame:
    """Load and parse the task rows of each project's latest snapshot."""
    return schedule.parse_tasks(
        schedule.select_current_rows(read_input(spark, data_dir, "schedule_tasks")),
        rules,
    )


def adherence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document counts and schedule adherence for every snapshot."""
    return trends.adherence_history(load_all_snapshots(spark, data_dir))


def completion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's issue rate and the days until all its documents are issued."""
    return trends.completion_forecast(load_all_snapshots(spark, data_dir))


def schedule_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality errors that distort each snapshot's progress metrics."""
    return trends.schedule_quality_audit(load_all_snapshots(spark, data_dir))


def slip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 slippage against the original plan, by stage and discipline."""
    return trends.slip_quantiles(load_all_snapshots(spark, data_dir))


def active_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of in-progress documents per month and stage, with totals."""
    return trends.estimate_active_document_counts(load_all_snapshots(spark, data_dir))


def weekly_achievements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document stages finished or reopened since the previous snapshot."""
    return milestones.weekly_achievements(load_all_snapshots(spark, data_dir))


def sprint_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each snapshot's current sprint was delivered by the next snapshot."""
    return milestones.sprint_delivery(load_all_snapshots(spark, data_dir))


def document_status(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Return each document's pending stage, assigned resources and days overdue."""
    return milestones.document_status(load_current_snapshots(spark, data_dir), ref_date)


def financial_s_curve(
    spark: SparkSession, data_dir: str, ref_date: date = REF_DATE
) -> DataFrame:
    """Compute planned and earned contract value over time."""
    register_df = read_input(spark, data_dir, "doc_register")
    return finance.financial_s_curve(
        load_current_snapshots(spark, data_dir), register_df, ref_date
    )


def milestone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each document stage."""
    store = TableStore(spark, new_scratch_path(spark, "history"))
    history.publish_milestone_history(
        store, read_input(spark, data_dir, "schedule_tasks")
    )
    return store.read("milestone_history")


def upsert_milestones(
    spark: SparkSession,
    data_dir: str,
    late_range: tuple[date, date] = LATE_SNAPSHOT_RANGE,
) -> DataFrame:
    """Upsert snapshots into a latest-state table, merging those dated within ``late_range`` last."""
    snapshots_df = read_input(spark, data_dir, "schedule_tasks")
    store = TableStore(spark, new_scratch_path(spark, "milestones"))
    snapshot_date, (late_start, late_end) = F.col("snapshot_date"), late_range
    for batch_filter in (
        snapshot_date < late_start,
        snapshot_date > late_end,
        snapshot_date.between(late_start, late_end),
    ):
        history.merge_snapshots(store, snapshots_df.filter(batch_filter))
    return store.read("milestones").drop("row_no")
