"""S-curves: daily cumulative counts of planned and actual issues and approvals.

Tasks are aggregated by day before any window is applied, and schedule dates span at most a hundred
years, so every window partition and array here has a bounded size regardless of project size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.aggregates import counts, collect_ordered_list
from plumbline.functions.dates import date_sequence
from plumbline.functions.numbers import null_to_zero

CURVE_STAGES = ("issue", "approval")
CURVE_SERIES = tuple(
    f"{stage}_{side}" for stage in CURVE_STAGES for side in ("planned", "actual")
)
CURVE_COUNTS = tuple(f"{series}_cum" for series in CURVE_SERIES)
CURVE_RATIOS = tuple(f"{series}_ratio" for series in CURVE_SERIES)
# The typed task columns needed to compute a curve.
CURVE_INPUT_COLUMNS = (
    "stage",
    "is_done",
    "start_date",
    "finish_date",
    "r0_start",
    "r0_finish",
    "baseline_finish",
)


def compute_daily_counts(tasks: DataFrame, ref_date: date | Column) -> DataFrame:
    """Count originally planned and completed issues and approvals per project and ``day``.

    Each project also gets a row with a null ``day``, which holds the bounds of its date range.
    """
    events = (
        tasks.withColumn("ref_date", F.lit(ref_date))
        .selectExpr(
            "project",
            "snapshot_date",
            "ref_date",
            "stage",
            "r0_start",
            "start_date",
            "greatest(r0_finish, finish_date, baseline_finish) AS last_day",
            "stack(3, 'range', CAST(NULL AS date), 'planned', r0_finish,"
            " 'actual', if(is_done, finish_date, NULL)) AS (side, day)",
        )
        .filter(f"side = 'range' OR (day IS NOT NULL AND stage IN {CURVE_STAGES})")
    )
    series_conditions = {
        name: "stage = '{}' AND side = '{}'".format(*name.split("_"))
        for name in CURVE_SERIES
    }
    return events.groupBy("project", "snapshot_date", "ref_date", "day").agg(
        F.min("r0_start").alias("first_planned"),
        F.min("start_date").alias("first_started"),
        F.max("last_day").alias("last_day"),
        *counts(**series_conditions),
    )


def s_curve(tasks: DataFrame, ref_date: date | Column) -> DataFrame:
    """Build one row per project and calendar day, from its first planned start to its last finish.

    ``tasks`` holds the typed rows of one snapshot per project. Actual totals stop growing after
    ``ref_date``, which may be a column with one value per project. Ratios are relative to the stage's
    final planned total and may exceed 1; ``_trend`` is 1 when ahead of plan and -1 when behind.
    """
    project_window = Window.partitionBy("project")
    day_window = project_window.orderBy("day")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day = F.col("day")

    date_bounds = {
        "first_day": F.coalesce(
            F.min("first_planned").over(project_window),
            F.min("first_started").over(project_window),
        ),
        "last_day": F.max("last_day").over(project_window),
    }
    daily_counts = (
        compute_daily_counts(tasks, ref_date)
        .withColumns(date_bounds)
        .filter("coalesce(day, first_day) BETWEEN first_day AND last_day")
    )

    # Totals change only on days with events. Compute running sums over those days, starting from
    # the null-day row, then forward-fill them until the next event day.
    window_columns = {
        "held_until": F.coalesce(
            F.date_sub(F.lead("day").over(day_window), 1), "last_day"
        )
    }
    for stage in CURVE_STAGES:
        reported_count = F.when(
            day <= F.col("ref_date"), F.col(f"{stage}_actual")
        ).otherwise(0)
        window_columns[f"{stage}_planned_cum"] = F.sum(f"{stage}_planned").over(
            cumulative_window
        )
        window_columns[f"{stage}_actual_cum"] = F.sum(reported_count).over(
            cumulative_window
        )
        window_columns[f"{stage}_scope"] = F.sum(f"{stage}_planned").over(
            project_window
        )
    fill_dates = date_sequence(F.coalesce("day", "first_day"), F.col("held_until"))
    filled = daily_counts.withColumns(window_columns).withColumn(
        "curve_date", F.explode(fill_dates)
    )

    metric_templates = (
        "if(curve_date = day, {0}_planned, 0) AS {0}_planned",
        "if(curve_date = day, {0}_actual, 0) AS {0}_actual",
        "{0}_planned_cum",
        "{0}_actual_cum",
        "{0}_planned_cum / greatest({0}_scope, 1) AS {0}_planned_ratio",
        "{0}_actual_cum / greatest({0}_scope, 1) AS {0}_actual_ratio",
        "int(sign({0}_actual_cum - {0}_planned_cum)) AS {0}_trend",
    )
    return filled.selectExpr(
        "project",
        "snapshot_date",
        "curve_date",
        *(
            template.format(stage)
            for stage in CURVE_STAGES
            for template in metric_templates
        ),
    )


def get_curve_as_of(curve: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Return each project's last curve point on or before ``cutoff``, by default its snapshot date.

    A curve that starts after the cutoff falls back to its final point, flagged ``is_fallback``.
    """
    cutoff_date = F.col("snapshot_date") if cutoff is None else F.lit(cutoff)
    is_within_cutoff = F.coalesce(F.col("curve_date") <= cutoff_date, F.lit(False))
    point = F.struct(
        cutoff_date.alias("cutoff_date"),
        "curve_date",
        (~is_within_cutoff).alias("is_fallback"),
        "issue_planned_cum",
        "issue_actual_cum",
        *CURVE_RATIOS,
    )
    latest_point = F.max_by(
        point, F.struct(is_within_cutoff, *_get_curve_sort_columns(curve))
    )
    return (
        curve.groupBy("project")
        .agg(latest_point.alias("point"))
        .select("project", "point.*")
    )


def get_final_progress(curve: DataFrame) -> DataFrame:
    """Return each project's ``issue_actual_ratio`` on the last day of its curve."""
    final_ratio = F.max_by(
        "issue_actual_ratio", F.struct(*_get_curve_sort_columns(curve))
    )
    return curve.groupBy("project").agg(final_ratio.alias("issue_actual_ratio"))


def earned_schedule(curve: DataFrame, ref_date: date) -> DataFrame:
    """Compute each project's lag in days as of ``ref_date``: the time gap between planned and actual curves.

    ``next_due`` is the first day on which planned issues exceed the number issued so far, or null
    once the plan is met. ``days_behind`` counts from that day and is negative if it is in the future.
    """
    day = F.col("curve_date")
    issued_count = F.max(F.when(day <= F.lit(ref_date), F.col("issue_actual_cum")))
    return (
        curve.withColumn(
            "issued", null_to_zero(issued_count.over(Window.partitionBy("project")))
        )
        .groupBy("project", "issued")
        .agg(
            F.max("issue_planned_cum").alias("planned"),
            F.min(F.when(F.expr("issue_planned_cum > issued"), day)).alias("next_due"),
        )
        .withColumn("days_behind", F.datediff(F.lit(ref_date), "next_due"))
    )


def build_curve_chart_series(curve: DataFrame) -> DataFrame:
    """Collect each project's issue curve into aligned arrays of dd/mm labels, planned and actual totals."""
    point = F.struct(
        F.date_format("curve_date", "dd/MM").alias("label"),
        null_to_zero("issue_planned_cum").alias("planned"),
        F.col("issue_actual_cum").alias("actual"),
    )
    series = curve.groupBy("project").agg(
        F.max("snapshot_date").alias("last_update"),
        collect_ordered_list(point, _get_curve_sort_columns(curve)).alias("points"),
    )
    return series.selectExpr(
        "project",
        "last_update",
        "points.label AS labels",
        "points.planned",
        "points.actual",
    )


def portfolio_s_curve(curve: DataFrame, ref_date: date) -> DataFrame:
    """Sum all project curves, and count the projects running and behind plan on each day.

    Daily counts are summed rather than cumulative totals, so a finished project keeps its final
    values without being forward-filled over the remaining dates.
    """
    day = F.col("curve_date")
    is_reported = day <= F.lit(ref_date)
    daily_sums = [
        F.sum(
            F.when(is_reported, F.col(name)) if name.endswith("actual") else name
        ).alias(name)
        for name in CURVE_SERIES
    ]
    daily_totals = curve.groupBy("curve_date").agg(
        *daily_sums,
        *counts(running="true", behind="issue_actual_cum < issue_planned_cum"),
    )
    # An unpartitioned window is safe: there is one row per day, regardless of portfolio size.
    date_window = Window.orderBy("curve_date")
    running_totals = daily_totals.select(
        day.alias("day"),
        F.coalesce(F.date_sub(F.lead(day).over(date_window), 1), day).alias(
            "held_until"
        ),
        "running",
        "behind",
        *(
            null_to_zero(F.sum(name).over(date_window)).alias(f"{name}_cum")
            for name in CURVE_SERIES
        ),
    )
    return running_totals.withColumn(
        "curve_date", F.explode(F.sequence("day", "held_until"))
    ).selectExpr(
        "curve_date",
        *CURVE_COUNTS,
        "if(curve_date = day, running, 0) AS projects_running",
        "if(curve_date = day, behind, 0) AS projects_behind",
    )


def _get_curve_sort_columns(curve: DataFrame) -> list[str]:
    """Return the sort columns. Curves loaded from report sheets may repeat a date, so ``row_no`` breaks ties."""
    return ["curve_date", "row_no"] if "row_no" in curve.columns else ["curve_date"]
