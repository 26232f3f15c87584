"""Compute earned value by weighting each register document by its share of the contract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numbers import (
    number,
    round_one_decimal,
    null_to_zero,
    round_float_error,
)
from plumbline.functions.text import trimmed
from plumbline.operators.relational import get_first_row_per_key, lookup_join


def compute_earned_value(register: DataFrame, completed_tasks: DataFrame) -> DataFrame:
    """Return the count and percentage weight of register rows matching a completed task, per project.

    Names are trimmed and matched case-sensitively. Projects with no matches are omitted.
    """
    completed_names = (
        completed_tasks.select("project", trimmed("task").alias("doc_name"))
        .dropna()
        .distinct()
    )
    documents = register.select(
        "project", trimmed("doc_name").alias("doc_name"), "weight"
    )
    earned = lookup_join(
        documents, completed_names, ["project", "doc_name"], "left_semi"
    )
    return earned.groupBy("project").agg(
        F.count("*").alias("earned_rows"),
        round_one_decimal(round_float_error(null_to_zero(F.sum("weight")) * 100)).alias(
            "financial_pct"
        ),
    )


def financial_progress(
    projects: DataFrame, compared_tasks: DataFrame, register: DataFrame
) -> DataFrame:
    """Return the earned value of each project, defaulting to 0.

    A document earns its weight when its completion is entered as the plain number 1.
    """
    earned = compute_earned_value(
        register, compared_tasks.filter(number("pct_text") == 1)
    )
    return projects.select("project").join(earned, "project", "left").fillna(0)


def financial_s_curve(
    current_tasks: DataFrame, register: DataFrame, ref_date: date | Column
) -> DataFrame:
    """Return daily and cumulative planned and earned weight per project, omitting days with neither.

    Dates come from each document's summary row in the typed ``current_tasks``. Its weight is planned on the
    original baseline finish date, and earned on the actual finish date if it is done by ``ref_date``.
    """
    finish_date = F.col("finish_date")
    task_dates = current_tasks.filter("task IS NOT NULL").select(
        "project",
        "task",
        "row_no",
        F.col("r0_finish").alias("planned_on"),
        F.when(F.col("is_done") & (finish_date <= F.lit(ref_date)), finish_date).alias(
            "earned_on"
        ),
    )
    weights = register.filter("weight IS NOT NULL").select(
        "project", trimmed("doc_name").alias("task"), "weight"
    )
    join_keys = ["project", "task"]
    daily_totals = (
        lookup_join(
            weights, get_first_row_per_key(task_dates, join_keys, ["row_no"]), join_keys
        )
        .selectExpr(
            "project",
            "stack(2, planned_on, weight, 0D, earned_on, 0D, weight)"
            " AS (curve_date, planned, earned)",
        )
        .filter("curve_date IS NOT NULL")
        .groupBy("project", "curve_date")
        .agg(F.sum("planned").alias("planned"), F.sum("earned").alias("earned"))
    )
    cumulative_window = Window.partitionBy("project").orderBy("curve_date")
    return daily_totals.withColumns(
        {
            f"{metric}_cum": F.sum(metric).over(cumulative_window)
            for metric in ("planned", "earned")
        }
    )
