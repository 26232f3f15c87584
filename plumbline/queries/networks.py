"""Dependency graph and outline hierarchy queries for master schedules and supplier plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators import dependencies, outline
from plumbline.operators.relational import union_by_name
from plumbline.sources.inputs import read_input


def predecessor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the predecessor strings of the master and supplier plans into an edge list."""
    return dependencies.parse_predecessor_links(
        _read_all_plan_tasks(spark, data_dir)
    ).select(
        "plan_name",
        "project",
        "row_no",
        "token_no",
        "task_id",
        "predecessor_id",
        "suffix",
    )


def link_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dependency links in each master schedule that its task dates violate."""
    return dependencies.link_date_conflicts(read_input(spark, data_dir, "master_tasks"))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the master and supplier tasks that belong to a dependency cycle."""
    return dependencies.find_dependency_cycles(
        _read_all_plan_tasks(spark, data_dir), ["plan_name", "project"]
    )


def blocking_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct and transitive successors of each master task."""
    return dependencies.blocking_tasks(read_input(spark, data_dir, "master_tasks"))


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earliest times, slack and critical tasks for each master schedule."""
    return dependencies.compute_critical_path(
        read_input(spark, data_dir, "master_tasks")
    )


def outline_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each master schedule's hierarchy, rolling up task counts and dates to every summary row."""
    return outline.compute_outline_rollup(read_input(spark, data_dir, "master_tasks"))


def _read_all_plan_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(
        read_input(spark, data_dir, f"{plan_name}_tasks").withColumn(
            "plan_name", F.lit(plan_name)
        )
        for plan_name in ("master", "supplier")
    )
