"""Statistics over the full snapshot history. All functions take parsed schedule rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.aggregates import counts
from plumbline.functions.text import trimmed
from plumbline.operators.milestones import SNAPSHOT_KEY
from plumbline.operators.progress import schedule_kpis
from plumbline.operators.schedule import DATE_TEXT_COLUMNS
from plumbline.vocabulary import NO_DATE

# Slopes below this magnitude are floating-point noise and are treated as zero.
FLAT_SLOPE_TOLERANCE = 1e-9
# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def adherence_history(tasks: DataFrame) -> DataFrame:
    """Return document counts and adherence as of each snapshot date, with the previous snapshot's adherence."""
    project_window = Window.partitionBy("project").orderBy("snapshot_date")
    return schedule_kpis(tasks, F.col("snapshot_date")).select(
        *SNAPSHOT_KEY,
        "documents",
        "issued",
        "due",
        "adherent",
        "adherence",
        F.lag("adherence").over(project_window).alias("previous_adherence"),
    )


def completion_forecast(tasks: DataFrame) -> DataFrame:
    """Estimate each project's document issue rate by least squares and forecast the days to completion.

    ``days_left`` is null when documents remain but the rate is unknown or not positive.
    """
    epoch_day = F.unix_date("snapshot_date")
    slope = F.regr_slope("issued", epoch_day)
    issue_rates = (
        schedule_kpis(tasks, F.col("snapshot_date"))
        .groupBy("project")
        .agg(
            F.count("*").alias("snapshots"),
            F.when(F.abs(slope) < FLAT_SLOPE_TOLERANCE, 0.0)
            .otherwise(slope)
            .alias("issues_per_day"),
            F.max_by(F.expr("documents - issued"), epoch_day).alias("remaining"),
        )
    )
    return issue_rates.selectExpr(
        "*",
        """CASE WHEN remaining = 0 THEN 0D
                WHEN issues_per_day > 0 THEN remaining / issues_per_day END AS days_left""",
    )


def schedule_quality_audit(tasks: DataFrame) -> DataFrame:
    """Count, per snapshot, the rows with each data quality problem that silently distorts the metrics."""
    invalid_date_flags = (
        F.isnull(name) & ~trimmed(F.col(text)).isin("", NO_DATE)
        for name, text in DATE_TEXT_COLUMNS.items()
    )
    milestone_key = F.when(
        F.expr("stage IS NOT NULL AND doc_name IS NOT NULL"),
        F.struct(trimmed("doc_name"), "stage"),
    )
    return (
        tasks.withColumns(
            {
                "has_bad_date": reduce(or_, invalid_date_flags),
                "milestone": milestone_key,
            }
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *counts(
                task_rows="true",
                bad_dates="has_bad_date",
                bad_progress="progress IS NULL OR progress < 0 OR progress > 1",
                reversed_dates="finish_date < start_date",
                no_discipline="stage IS NOT NULL AND discipline IS NULL",
                unplanned_issues="stage = 'issue' AND r0_finish IS NULL",
                done_but_open="is_done AND is_open",
            ),
            F.expr(
                "count(milestone) - count(DISTINCT milestone) AS repeated_milestones"
            ),
        )
    )


def slip_quantiles(
    tasks: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of slippage (days from original to current finish) by stage and discipline.

    Slippage is in whole days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    group_keys = ["stage", "discipline"]
    histogram = (
        tasks.groupBy(*group_keys, F.datediff("finish_date", "r0_finish").alias("slip"))
        .agg(F.count("*").alias("tasks"))
        .filter("stage IS NOT NULL AND slip IS NOT NULL")
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("tasks").over(group_window.orderBy("slip")),
            "total": F.sum("tasks").over(group_window),
        }
    )
    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("tasks").alias("task_rows"),
        *(
            F.expr(f"min(slip) FILTER (WHERE 100 * up_to >= {p} * total) AS p{p}")
            for p in percentiles
        ),
    )


def estimate_active_document_counts(tasks: DataFrame) -> DataFrame:
    """Estimate the distinct in-progress documents per month and stage, with totals labeled 'all'.

    One HyperLogLog sketch is built per month and stage, and the totals merge those sketches.
    """
    active_tasks = tasks.filter(
        "stage IS NOT NULL AND doc_name IS NOT NULL AND is_open AND start_date <= snapshot_date"
    )
    doc_name = trimmed("doc_name")
    document_hash = F.xxhash64("project", F.length(doc_name), doc_name)
    month = F.date_format("snapshot_date", "yyyy-MM").alias("month_label")
    return (
        active_tasks.groupBy(month, "stage")
        .agg(
            F.count("*").alias("tasks"),
            F.hll_sketch_agg(document_hash, HLL_PRECISION_BITS).alias("sketch"),
        )
        .cube("month_label", "stage")
        .agg(
            F.sum("tasks").alias("task_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("documents"),
        )
        .fillna("all")
    )
