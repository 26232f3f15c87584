"""Test the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from plumbline.cli import discover_queries
from plumbline.operators.relational import lookup_join, join_on_row_no
from plumbline.runtime import materialize
from plumbline.sources.store import TableStore
from tests.results import assert_rows_equal, collect_rows

ORDER_DEPENDENT_OUTPUTS = [
    "schedule_diff",
    "supplier_packages",
    "locate_issue_tasks",
    "stage_worklists",
]
MATCHING_OUTPUTS = [
    "match_packages",
    "near_name_matches",
    "translate_predecessors",
    "sheet_records",
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged(configure):
    configure("spark.sql.maxMetadataStringLength", 2_000)


@pytest.fixture
def steps_of(spark, tiny_data, monkeypatch):
    """Provide a function that runs a query and returns the physical plans of its writes and its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    def collect_plans(name: str) -> list[str]:
        result_df = discover_queries()[name](spark, tiny_data)
        return [*plans, get_executed_plan(result_df)]

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return collect_plans


@pytest.mark.parametrize(
    "name",
    [
        *ORDER_DEPENDENT_OUTPUTS,
        *MATCHING_OUTPUTS,
        "s_curve",
        "report_kpis",
        "resource_health",
    ],
)
def test_no_python_udfs_cartesian_joins_or_forced_broadcasts(steps_of, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|Broadcast", "".join(steps_of(name))
    )


@pytest.mark.parametrize(
    "name", ["schedule_head_tail", "schedule_diff", "expected_by_discipline"]
)
def test_snapshots_are_scanned_only_for_dates_and_current_rows(steps_of, name):
    assert "".join(steps_of(name)).count("schedule_tasks.parquet") == 2


def test_per_document_link_lists_are_not_shuffled(steps_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    [master_plan] = [
        plan for plan in steps_of("reconcile_schedules") if "AS translated" in plan
    ]
    post_join_plan = master_plan.partition("Join")[0]
    assert "translated" in post_join_plan and "Exchange" not in post_join_plan


def test_diff_computes_change_tags_before_joining_remaining_columns(steps_of):
    *write_plans, result_plan = steps_of("schedule_diff")
    [tagging_plan] = [plan for plan in write_plans if "AS change_tag" in plan]
    assert "doc_name" not in tagging_plan and "AS change_tag" not in result_plan


def test_diff_shuffles_full_rows_once_by_row_number_range(steps_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    last_shuffle = re.search("Exchange.*", steps_of("schedule_diff")[-1]).group()
    assert re.search(r"row_no#\d+L div", last_shuffle) and "_block" not in last_shuffle


def test_diff_does_not_shuffle_full_baseline_rows_that_are_still_scheduled(steps_of):
    full_row_scan_pattern = re.compile(
        r"baseline_tasks\.parquet.*ReadSchema: \S*doc_name"
    )
    [plan] = filter(full_row_scan_pattern.search, steps_of("schedule_diff"))
    assert "LeftSemi" in plan and "Exchange hashpartitioning" not in plan


def test_join_on_row_no_matches_lookup_join(spark):
    left_df = spark.range(-200, 200).selectExpr(
        "nullif(id % 3, 0) AS project", "nullif(id div 2, 7) AS row_no"
    )
    right_df = (
        left_df.union(left_df)
        .where("row_no % 5 != 0")
        .withColumn("value", F.col("row_no") * 10)
    )
    expected_df = lookup_join(left_df, right_df, ["project", "row_no"], "left")
    assert_rows_equal(
        join_on_row_no(left_df, right_df, ["project"], "left"),
        collect_rows(expected_df),
    )


def test_dashboard_document_is_written_once_without_window_over_json(steps_of):
    plans = [
        plan for plan in steps_of("dashboard_document") if re.search(r"\bjson#", plan)
    ]
    assert (
        len(plans) == 3
    ), "the projects' items, the portfolio's items, and all fragments"
    assert "Window" not in plans[-1]


@pytest.mark.parametrize("name", [*ORDER_DEPENDENT_OUTPUTS, "integrated_timeline"])
def test_windows_run_within_blocks_or_over_block_summaries(steps_of, name):
    plan = "".join(steps_of(name))
    windows = re.findall(r"windowspecdefinition\((.*?)specified", plan)
    assert windows and all("_block" in window for window in windows)


def test_scans_prune_columns_and_push_down_filters(spark, tiny_data):
    plan = get_executed_plan(discover_queries()["schedule_kpis"](spark, tiny_data))
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    expected_columns = {
        "project",
        "snapshot_date",
        "task",
        "pct_text",
        "discipline",
        "r0_finish_text",
    }
    assert set(re.findall(r"(\w+):", read_schemas)) == expected_columns
    assert "EqualTo(book_kind,grid)" in get_executed_plan(
        discover_queries()["resource_matrix"](spark, tiny_data)
    )


def test_reading_one_project_prunes_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace({"t": spark.range(50).selectExpr("string(id) AS project")})
    plan = get_executed_plan(store.read("t", ["7"]))
    assert re.search(r"PartitionFilters: \[[^\]]*project_bucket#\d+ = \d", plan)
    assert "EqualTo(project,7)" in plan
    projects_df = materialize(spark.sql("SELECT '7' AS project"))
    assert "dynamicpruningexpression(project_bucket" in get_executed_plan(
        store.read("t", projects_df)
    )


def test_skewed_key_is_split_when_joining_to_an_aggregate(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS project"
    )
    joined_df = lookup_join(
        skewed_df,
        skewed_df.groupBy("project").agg(F.max("id").alias("last")),
        ["project"],
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)
