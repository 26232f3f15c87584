"""KPIs and chart series for the project and portfolio dashboards.

Inputs follow the warehouse table schemas, whether they are read from the warehouse or computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.aggregates import collect_ordered_list
from plumbline.functions.numbers import (
    nearest_whole,
    round_one_decimal,
    null_to_zero,
    to_percent,
    safe_divide,
)
from plumbline.operators.curves import get_final_progress
from plumbline.operators.ordering import with_rank
from plumbline.operators.relational import lookup_join
from plumbline.vocabulary import PAGE_KPIS, PORTFOLIO

# Maps each funnel stage to the discipline summary column that it sums.
FUNNEL_COLUMNS = {
    "issued": "issue_done",
    "reviewed": "review_done",
    "commented": "comment_done",
    "approved": "approval_done",
}


def compute_approval_funnel(projects: DataFrame, summary: DataFrame) -> DataFrame:
    """Count the documents that completed each stage, and approvals per 100 issues, for each of ``projects``."""
    approval_pct = round_one_decimal(safe_divide(F.col("approved") * 100, "issued"))
    return _compute_stage_totals(projects, summary).select(
        "project", *FUNNEL_COLUMNS, approval_pct.alias("approval_pct")
    )


def add_expected_counts(summary: DataFrame, curve_as_of: DataFrame) -> DataFrame:
    """Add each discipline's expected issue and approval counts, based on its project's planned ratios."""
    planned_ratios = curve_as_of.select(
        "project", "issue_planned_ratio", "approval_planned_ratio"
    )
    expected_columns = {
        f"{stage}s_expected": nearest_whole(
            F.col("issue_total") * null_to_zero(f"{stage}_planned_ratio")
        )
        for stage in ("issue", "approval")
    }
    with_ratios = lookup_join(summary, planned_ratios, ["project"], "left")
    return with_ratios.withColumns(expected_columns).drop(
        "issue_planned_ratio", "approval_planned_ratio"
    )


def build_discipline_chart_series(expected_counts: DataFrame) -> DataFrame:
    """Collect each project's expected and actual counts into aligned arrays, ordered by discipline."""
    series_columns = {
        "labels": "discipline",
        "issues_expected": "issues_expected",
        "issues_actual": "issue_done",
        "approvals_expected": "approvals_expected",
        "approvals_actual": "approval_done",
    }
    bars = collect_ordered_list(
        F.struct(*series_columns.values()), ["discipline"]
    ).alias("bars")
    return (
        expected_counts.groupBy("project")
        .agg(bars)
        .selectExpr(
            "project",
            *(f"bars.{column} AS {name}" for name, column in series_columns.items()),
        )
    )


def build_kpi_cards(
    kpis: DataFrame,
    curve_as_of: DataFrame,
    pending: DataFrame,
    funnel: DataFrame,
    financial: DataFrame,
    health: DataFrame,
) -> DataFrame:
    """Build one KPI card per project in ``kpis``, keeping projects that are missing from other inputs."""
    metric_sources = {
        "issue_actual_ratio": curve_as_of,
        "pending": pending,
        "approval_pct": funnel,
        "financial_pct": financial,
        "health_pct": health,
    }
    cards = kpis
    for column, source_df in metric_sources.items():
        cards = cards.join(source_df.select("project", column), "project", "left")
    return cards.select(
        "project",
        F.col("snapshot_date").alias("last_update"),
        null_to_zero("documents").alias("documents"),
        to_percent("adherence").alias("adherence_pct"),
        to_percent("issue_actual_ratio").alias("issue_actual_pct"),
        *(
            null_to_zero(name).alias(name)
            for name in ("pending", "approval_pct", "financial_pct")
        ),
        "health_pct",
    )


def select_page_kpis(cards: DataFrame) -> DataFrame:
    """Select the metrics from ``build_kpi_cards`` under the column names that the web page expects."""
    return cards.select("project", *PAGE_KPIS).withColumnsRenamed(PAGE_KPIS)


def build_project_menu(projects: DataFrame) -> DataFrame:
    """Build the dashboard menu: the portfolio as ``menu_no`` 1, then ``projects`` in lexicographic order."""
    portfolio = projects.sparkSession.range(1, numPartitions=1).select(
        F.lit(PORTFOLIO).alias("project"), F.lit(False).alias("is_project")
    )
    entries = portfolio.union(projects.selectExpr("project", "true").distinct())
    return with_rank(entries, [], ["is_project", "project"], "menu_no")


def build_portfolio_summary(
    projects: DataFrame, menu: DataFrame, summary: DataFrame, curve: DataFrame
) -> DataFrame:
    """Summarize progress and document counts for each of ``projects``, with zeros where data is missing."""
    return (
        _compute_stage_totals(projects.select("project").distinct(), summary)
        .join(get_final_progress(curve), "project", "left")
        .join(menu.filter("is_project"), "project", "left")
        .select(
            "project",
            "menu_no",
            to_percent("issue_actual_ratio").alias("progress_pct"),
            "planned",
            *FUNNEL_COLUMNS,
            F.format_string("%d / %d", "issued", "planned").alias("documents_label"),
        )
    )


def _compute_stage_totals(projects: DataFrame, summary: DataFrame) -> DataFrame:
    stage_columns = {"planned": "issue_total", **FUNNEL_COLUMNS}
    totals = summary.groupBy("project").agg(
        *(F.sum(column).alias(name) for name, column in stage_columns.items())
    )
    return projects.select("project").join(totals, "project", "left").fillna(0)
