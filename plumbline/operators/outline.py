"""Rebuild a plan's task hierarchy from its outline levels."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.functions.dates import schedule_date
from plumbline.operators import kernels
from plumbline.operators.ordering import BLOCK_COL, assign_blocks
from plumbline.runtime import materialize

# Pickle the kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(kernels)

_NESTING_SCHEMA = """ancestors array<bigint>, levels array<int>, is_leaf boolean, is_first boolean,
    is_open boolean"""


def build_outline_tree(df: DataFrame) -> DataFrame:
    """Add ``ancestors`` (root first), ``parent_row`` and ``is_leaf`` to the rows that have an outline level.

    Each block is nested independently. Only a block's first row and the rows whose subtrees are still open
    at its end affect other blocks, so a second pass over those few rows finds each block's inherited ancestors.
    """
    passthrough_cols = [
        name
        for name in df.columns
        if name not in ("project", "row_no", "outline_level")
    ]
    blocked_df = assign_blocks(
        df.dropna(subset="outline_level"), ["project"]
    ).withColumnRenamed(BLOCK_COL, "block")
    local_trees = materialize(
        _nest_within_groups(blocked_df, ["project", "block"], passthrough_cols)
    )

    multi_block_projects = (
        local_trees.where("is_first").groupBy("project").count().where("count > 1")
    )
    boundary_rows = local_trees.where("is_first OR is_open").join(
        multi_block_projects, "project", "left_semi"
    )
    block_context = (
        _nest_within_groups(boundary_rows, ["project"], ["block"])
        .groupBy("project", "block")
        .agg(
            F.min_by(F.arrays_zip("ancestors", "levels"), "row_no").alias("above"),
            F.max("row_no").alias("last_row"),
            F.max_by("is_leaf", "row_no").alias("ends_in_leaf"),
        )
    )
    inherited_ancestors_expr = (
        """filter(above, row -> row.levels < coalesce(get(levels, 0), outline_level))"""
    )
    return (
        local_trees.join(block_context, ["project", "block"], "left")
        .selectExpr(
            "project",
            "row_no",
            "outline_level",
            *passthrough_cols,
            f"concat(coalesce({inherited_ancestors_expr}.ancestors, array()), ancestors) AS ancestors",
            "if(row_no = last_row, ends_in_leaf, is_leaf) AS is_leaf",
        )
        .withColumn("parent_row", F.expr("try_element_at(ancestors, -1)"))
    )


def compute_outline_rollup(tasks: DataFrame) -> DataFrame:
    """Return each outline row with the leaf count and date range of the leaves in its subtree."""
    tree = build_outline_tree(
        tasks.select(
            "project",
            "row_no",
            "outline_level",
            schedule_date("start_text").alias("start_date"),
            schedule_date("finish_text").alias("finish_date"),
        )
    )
    subtree_totals = (
        tree.where("is_leaf")
        .withColumn("row_no", F.explode("ancestors"))
        .groupBy("project", "row_no")
        .agg(
            F.count("*").alias("below"),
            F.min("start_date").alias("first_start"),
            F.max("finish_date").alias("last_finish"),
        )
    )
    return tree.join(subtree_totals, ["project", "row_no"], "left").selectExpr(
        "project",
        "row_no",
        "parent_row",
        "ancestors",
        "if(is_leaf, 1, below) AS leaves",
        "if(is_leaf, start_date, first_start) AS first_start",
        "if(is_leaf, finish_date, last_finish) AS last_finish",
    )


def _nest_within_groups(
    df: DataFrame, group_cols: list[str], passthrough_cols: list[str]
) -> DataFrame:
    df = df.select(*group_cols, "row_no", "outline_level", *passthrough_cols)
    schema = StructType([*df.schema, *StructType.fromDDL(_NESTING_SCHEMA)]).toNullable()
    return df.groupBy(*group_cols).applyInArrow(
        kernels.make_outline_nesting_fn(to_arrow_schema(schema)), schema
    )
