"""Test blockwise running aggregates against standard window functions over entire groups."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plumbline.operators import ordering
from plumbline.runtime import BLOCK_ROWS_SETTING
from tests.results import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(3)
    values = [
        (project, row_no, rng.choice([None, None, None, rng.randint(0, 99)]))
        for project, size in (("hot", 300), ("small", 3), ("single", 1))
        for row_no in rng.sample(range(-200, 700), size)
    ]
    return spark.createDataFrame(values, "project string, row_no bigint, value int")


@pytest.mark.parametrize("block_rows", [1, 16, 10_000])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_are_independent_of_block_size(
    rows, configure, block_rows, backwards
):
    configure(BLOCK_ROWS_SETTING, block_rows)
    value = F.col("value")
    actual_df = ordering.with_running_aggregates(
        rows,
        ["project"],
        backwards=backwards,
        filled=ordering.running_count(value >= 0),
        most=ordering.running_max(value),
        least_before=ordering.running_min(value, own_row=False),
    )
    window = Window.partitionBy("project").orderBy(
        F.desc("row_no") if backwards else "row_no"
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.count(value).over(window),
        F.max(value).over(window),
        F.min(value).over(preceding),
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize("keys", [[], ["project"]])
def test_ranks_are_consecutive_across_partitions(rows, configure, keys):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    order_cols = ["value", "project", "row_no"]
    expected_df = rows.select(
        "*", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    )
    assert_rows_equal(
        ordering.with_rank(rows, keys, order_cols, "rank"), collect_rows(expected_df)
    )


@pytest.mark.parametrize("block_rows", [1, 7])
def test_ranks_are_independent_of_block_size(rows, configure, block_rows):
    configure(BLOCK_ROWS_SETTING, block_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected_df = rows.select(
        "*", F.row_number().over(Window.partitionBy("project").orderBy("row_no"))
    )
    assert_rows_equal(
        ordering.with_rank(rows, ["project"], ["row_no"], "rank"),
        collect_rows(expected_df),
    )


def test_ranked_rows_are_not_shuffled_or_sorted_again(rows):
    plan = (
        ordering.with_rank(rows, ["project"], ["row_no"], "rank")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        operator in plan.toString()
        for operator in ("hashpartitioning", "Sort ", "Window")
    )


def test_block_offsets_include_preceding_section(rows, configure):
    configure(BLOCK_ROWS_SETTING, 7)
    sectioned_df = rows.withColumn("part", F.expr("pmod(row_no, 5)"))
    order_cols = ["part", "row_no"]
    ordinals_df = ordering.assign_block_ordinals(sectioned_df, ["project"], order_cols)
    offsets_df = ordering.compute_block_offsets(
        ordinals_df, ["project"], section="part"
    )
    window = Window.partitionBy("project").orderBy(*order_cols)
    reference_rows = collect_rows(
        sectioned_df.select(
            "project", "part", F.row_number().over(window), F.lag("part").over(window)
        )
    )
    offset_rows = set(
        collect_rows(
            offsets_df.select("project", "part", "first_rank", "section_before")
        )
    )
    assert (
        {row for row in reference_rows if row[1] != row[3]}
        <= offset_rows
        <= set(reference_rows)
    )


def test_block_count_and_size_are_bounded_for_sparse_row_numbers(spark, configure):
    configure(BLOCK_ROWS_SETTING, 100)
    sparse_df = spark.range(1_000).selectExpr(
        "'P' AS project", "if(id < 300, id, id * 1000000) AS row_no"
    )
    sizes = dict(
        collect_rows(
            ordering.assign_blocks(sparse_df, ["project"])
            .groupBy(ordering.BLOCK_COL)
            .count()
        )
    )
    assert len(sizes) <= 14 and max(sizes.values()) == 100


def test_head_and_tail_overlap_for_small_groups(rows):
    head_tail_df = ordering.select_head_and_tail(rows, ["project"], ["row_no"], 2)
    line_numbers_df = head_tail_df.groupBy("project", "list_name").agg(
        F.sort_array(F.collect_list("line_no"))
    )
    assert_rows_equal(
        line_numbers_df,
        [
            ("hot", "first", [1, 2]),
            ("hot", "last", [299, 300]),
            ("small", "first", [1, 2]),
            ("small", "last", [2, 3]),
            ("single", "first", [1]),
            ("single", "last", [1]),
        ],
    )
