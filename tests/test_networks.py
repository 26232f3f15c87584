"""Test the critical path against brute force, and the dependency and outline jobs on very long chains."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest

from plumbline.operators import dependencies, outline
from plumbline.operators.network import LINKS_PER_NODE_ID, Network
from plumbline.queries import networks
from plumbline.runtime import BLOCK_ROWS_SETTING
from tests.results import assert_rows_equal, collect_rows
from tests.tables import to_dataframe, lines


def extract_number(pattern: str, text: str | None) -> float:
    match = re.search(pattern, text or "", re.ASCII)
    return float(match[0].replace(",", ".")) if match else 0.0


def brute_force_schedule_times(rows: list[dict]) -> list[tuple]:
    """Compute one project's schedule times by relaxing every link until convergence."""
    tasks = {
        row["task_id"]: row for row in sorted(rows, key=lambda row: -row["row_no"])
    }
    durations = {
        task: extract_number(r"^\d+(,\d+)?", row["duration_text"])
        for task, row in tasks.items()
    }
    links = []
    for task, row in tasks.items():
        for token in (row["predecessors"] or "").split(";"):
            link = re.fullmatch(r"([0-9]+)(.*)", token.strip(), re.DOTALL)
            if link and int(link[1]) in tasks:
                pred, link_type = int(link[1]), link[2][:2]
                pred_offset = 0 if link_type in ("II", "IT") else durations[pred]
                succ_offset = durations[task] if link_type in ("TT", "IT") else 0
                links.append(
                    (
                        pred,
                        pred_offset + extract_number(r"[+-]\d+(,\d+)?", link[2]),
                        task,
                        succ_offset,
                    )
                )

    blocked = set(tasks)
    while (
        still_blocked := {succ for pred, _, succ, _ in links if pred in blocked}
    ) != blocked:
        blocked = still_blocked
    links = [link for link in links if link[2] not in blocked]
    early_start = dict.fromkeys(tasks.keys() - blocked, 0.0)
    previous = None
    while early_start != previous:
        previous = dict(early_start)
        for pred, from_offset, succ, to_offset in links:
            early_start[succ] = max(
                early_start[succ], early_start[pred] + from_offset - to_offset
            )
    project_finish = max(
        (start + durations[task] for task, start in early_start.items()), default=0
    )
    late_start = {task: project_finish - durations[task] for task in early_start}
    previous = None
    while late_start != previous:
        previous = dict(late_start)
        for pred, from_offset, succ, to_offset in links:
            late_start[pred] = min(
                late_start[pred], late_start[succ] + to_offset - from_offset
            )

    scheduled = [
        (
            task,
            durations[task],
            start,
            start + durations[task],
            late_start[task] - start,
            late_start[task] - start < 1e-6,
        )
        for task, start in early_start.items()
    ]
    return scheduled + [
        (task, durations[task], None, None, None, None) for task in blocked
    ]


@pytest.mark.parametrize(
    ("data", "block_rows"), [("small_data", 32_768), ("awkward_data", 16)]
)
def test_critical_path_matches_brute_force(spark, request, configure, data, block_rows):
    configure(BLOCK_ROWS_SETTING, block_rows)
    data_dir = request.getfixturevalue(data)
    rows_by_project = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/master_tasks.parquet").to_pylist():
        rows_by_project[row["project"]].append(row)
    expected = [
        (project, *times)
        for project, rows in rows_by_project.items()
        for times in brute_force_schedule_times(rows)
    ]
    assert_rows_equal(networks.critical_path(spark, data_dir), expected)


def test_critical_path_matches_hand_computed_values(spark):
    master_rows = lines(
        "task_id duration_text predecessors",
        (1, "4 dias", "99"),
        (2, "2,5 dias", "1TI+1 dia"),
        (3, "1 dia", "1II+2 dias"),
        (4, "6 dias", "1TT"),
        (5, "50 dias", "2;6"),
        (6, "1 dia", "5"),
        (7, "1 dia", "6"),
    )
    assert_rows_equal(
        dependencies.compute_critical_path(
            to_dataframe(spark, "master_tasks", master_rows)
        ).drop("project", "duration"),
        [
            (1, 0.0, 4.0, 0.0, True),
            (2, 5.0, 7.5, 0.0, True),
            (3, 2.0, 3.0, 4.5, False),
            (4, 0.0, 6.0, 1.5, False),
            *((task, None, None, None, None) for task in (5, 6, 7)),
        ],
    )


def build_task_chain(spark, length: int, shuffled: bool, closed: bool = False):
    """Build a chain in which each task depends on the previous one, with sparse IDs and row numbers."""
    ids = [task * 10**9 for task in range(length)]
    predecessors = {
        succ: str(pred) for pred, succ in pairwise(ids + ids[:1] if closed else ids)
    }
    row_numbers = Random(5).sample(ids, length) if shuffled else ids
    tasks = [
        {
            "project": "P",
            "row_no": row_no,
            "task_id": task,
            "predecessors": predecessors.get(task),
        }
        for task, row_no in zip(ids, row_numbers)
    ]
    return ids, to_dataframe(
        spark, "master_tasks", [{**task, "duration_text": "1"} for task in tasks]
    )


parametrize_long_chains = pytest.mark.parametrize(
    ("length", "shuffled"), [(5_000, True), (40_000, False)]
)


@parametrize_long_chains
def test_every_task_in_long_chain_is_critical(spark, length, shuffled):
    ids, master_df = build_task_chain(spark, length, shuffled)
    times_df = dependencies.compute_critical_path(master_df).select(
        "task_id", "early_start", "is_critical"
    )
    assert_rows_equal(
        times_df, [(task, float(index), True) for index, task in enumerate(ids)]
    )


@parametrize_long_chains
def test_counts_transitive_successors_in_long_chain(spark, length, shuffled):
    ids, master_df = build_task_chain(spark, length, shuffled)
    successors_df = dependencies.blocking_tasks(master_df).select(
        "task_id", "all_successors"
    )
    assert_rows_equal(
        successors_df, [(task, length - 1 - index) for index, task in enumerate(ids)]
    )


def test_chain_with_many_cross_block_edges_is_contracted(spark, configure):
    configure(BLOCK_ROWS_SETTING, 500)
    ids, master_df = build_task_chain(spark, 2_000, shuffled=True)
    successors_df = dependencies.blocking_tasks(master_df).select(
        "task_id", "all_successors"
    )
    assert_rows_equal(successors_df, zip(ids, reversed(range(2_000))))


@pytest.mark.parametrize("reach", [1, 3])
def test_graph_spanning_64_blocks_converges_in_few_passes(
    spark, configure, monkeypatch, reach
):
    configure(BLOCK_ROWS_SETTING, 200)
    original_solve = Network._solve
    passes = []
    ids = range(64 * 200)
    monkeypatch.setattr(
        Network, "_solve", lambda *args: passes.append(1) or original_solve(*args)
    )
    tasks = [
        (task, ";".join(map(str, range(max(task - reach, 0), task)))) for task in ids
    ]
    master_df = to_dataframe(
        spark, "master_tasks", lines("task_id predecessors", *tasks)
    )
    successors_df = dependencies.blocking_tasks(master_df).select(
        "task_id", "all_successors"
    )
    assert_rows_equal(successors_df, zip(ids, reversed(ids)))
    assert len(passes) <= 12


def test_chain_with_few_branches_solves_each_block_a_bounded_number_of_times(
    spark, configure, monkeypatch
):
    configure(BLOCK_ROWS_SETTING, 100)
    original_solve = Network._solve
    results = []
    ids = range(40 * 100)
    monkeypatch.setattr(
        Network,
        "_solve",
        lambda *args: results.append(original_solve(*args)) or results[-1],
    )
    tasks = [
        (task, f"{task - 1};{task - 2}" if task % 250 == 0 else str(task - 1))
        for task in ids
    ]
    master_df = to_dataframe(
        spark, "master_tasks", lines("task_id predecessors", *tasks)
    )
    successors_df = dependencies.blocking_tasks(master_df).select(
        "task_id", "all_successors"
    )
    assert_rows_equal(successors_df, zip(ids, reversed(ids)))
    # Using a separate `lane` per block would solve every task twenty times on average.
    assert sum(
        result.count() for result in results if "lane" in result.columns
    ) < 3 * len(ids)


def test_successor_counts_match_brute_force_with_cross_block_branches_and_cycles(
    spark, configure
):
    configure(BLOCK_ROWS_SETTING, 64)
    rng, rows, expected = Random(7), [], []
    for project, branch_probability in enumerate([0, 0, 0.02, 0.02, 0.1, 0.3]):
        successors = defaultdict(set)
        for task in range(150):
            predecessors = [task - 1 if rng.random() < 0.85 else rng.randrange(150)]
            predecessors += [task + rng.randint(-20, 8)] * (
                rng.random() < branch_probability
            )
            rows += lines(
                "task_id predecessors",
                (task, ";".join(map(str, predecessors))),
                project=str(project),
            )
            rows[-1]["row_no"] = task
            for predecessor in predecessors:
                successors[predecessor].add(task)
        for task in range(150):
            reachable = [task]
            for node in reachable:
                reachable += successors[node].difference(reachable)
            expected.append(
                (str(project), task, len(successors[task] - {task}), len(reachable) - 1)
            )
    assert_rows_equal(
        dependencies.blocking_tasks(to_dataframe(spark, "master_tasks", rows)), expected
    )


def test_dense_graph_is_partitioned_into_blocks_with_bounded_edge_count(
    spark, configure, monkeypatch
):
    configure(BLOCK_ROWS_SETTING, 500)
    build_network = Network.of
    built_networks = []
    ids = range(216)
    monkeypatch.setattr(
        Network,
        "of",
        lambda links: built_networks.append(build_network(links)) or built_networks[0],
    )
    tasks = [(task, ";".join(map(str, range(task)))) for task in ids]
    master_df = to_dataframe(
        spark, "master_tasks", lines("task_id predecessors", *tasks)
    )
    successors_df = dependencies.blocking_tasks(master_df).select(
        "task_id", "all_successors"
    )
    assert_rows_equal(successors_df, zip(ids, reversed(ids)))
    edges = collect_rows(
        built_networks[0].edges.selectExpr("source div 500", "target div 500")
    )
    intra_block_counts = Counter(source for source, target in edges if source == target)
    assert (
        max(intra_block_counts.values()) <= 500 * (LINKS_PER_NODE_ID + 1) < len(edges)
    )


@parametrize_long_chains
def test_long_closed_chain_is_detected_as_one_cycle(spark, length, shuffled):
    ids, master_df = build_task_chain(spark, length, shuffled, closed=True)
    assert_rows_equal(
        dependencies.find_dependency_cycles(master_df),
        [("P", task, 0, length) for task in ids],
    )


def test_deep_outline_preserves_ancestors_across_blocks(spark, configure):
    configure(BLOCK_ROWS_SETTING, 50)
    depth = 400
    levels = [*range(10, 10 * depth + 1, 10), 15]
    master_df = to_dataframe(
        spark, "master_tasks", lines("outline_level", *zip(levels), task_id=1)
    )
    nested_rows = [
        (row_no, list(range(1, row_no)), 1) for row_no in range(2, depth + 1)
    ]
    rollup_df = outline.compute_outline_rollup(master_df).select(
        "row_no", "ancestors", "leaves"
    )
    assert_rows_equal(rollup_df, [(1, [], 2), *nested_rows, (depth + 1, [1], 1)])
