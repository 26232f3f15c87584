"""Task dependency graph analysis: cycles, bottlenecks and the critical path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.dates import schedule_date
from plumbline.functions.links import (
    duration,
    parse_lag,
    is_to_finish,
    is_from_start,
    parse_link_suffix,
    parse_predecessor_id,
    min_start_offset,
)
from plumbline.functions.text import trimmed
from plumbline.operators.network import (
    NODE_KEY,
    Network,
    assign_node_ids_from_counts,
    assign_node_ids,
    resolve_links,
)
from plumbline.operators.relational import get_first_row_per_key, lookup_join
from plumbline.runtime import materialize

# Slack below this threshold is floating-point error and is treated as zero.
SLACK_TOLERANCE = 1e-6


def parse_predecessor_links(tasks: DataFrame) -> DataFrame:
    """Explode ``predecessors`` into one row per link, with ``token_no``, ``predecessor_id`` and ``suffix``.

    Tokens without a leading id are dropped but still count towards ``token_no``. Duplicates and
    unknown ids are kept.
    """
    passthrough_columns = [name for name in tasks.columns if name != "predecessors"]
    tokens = tasks.select(
        *passthrough_columns,
        F.posexplode(F.split("predecessors", ";")).alias("token_no", "token"),
    )
    token = trimmed("token")
    return tokens.select(
        *passthrough_columns,
        "token_no",
        parse_predecessor_id(token).alias("predecessor_id"),
        parse_link_suffix(token).alias("suffix"),
    ).filter("predecessor_id IS NOT NULL")


def link_date_conflicts(tasks: DataFrame) -> DataFrame:
    """Find the links that a plan's own dates violate, with how early the successor is in ``days_early``.

    A link is satisfied when the successor's linked date is at least the lag, in calendar days, after that
    of the predecessor's first row. Links with an unknown id or an unparseable date cannot be checked.
    """
    dated_tasks = tasks.withColumns(
        {"start": schedule_date("start_text"), "finish": schedule_date("finish_text")}
    )
    predecessors = get_first_row_per_key(
        dated_tasks, ["project", "task_id"], ["row_no"]
    ).selectExpr(
        "project",
        "task_id AS predecessor_id",
        "start AS earlier_start",
        "finish AS earlier_finish",
    )
    suffix = F.col("suffix")
    predecessor_date = F.when(is_from_start(suffix), F.col("earlier_start")).otherwise(
        F.col("earlier_finish")
    )
    successor_date = F.when(is_to_finish(suffix), F.col("finish")).otherwise(
        F.col("start")
    )
    links = lookup_join(
        parse_predecessor_links(dated_tasks),
        predecessors,
        ["project", "predecessor_id"],
    )
    return links.select(
        "project",
        "row_no",
        "token_no",
        "task_id",
        "predecessor_id",
        "suffix",
        (parse_lag(suffix) - F.datediff(successor_date, predecessor_date)).alias(
            "days_early"
        ),
    ).filter("days_early > 0")


def find_dependency_cycles(
    tasks: DataFrame, plan_keys: Sequence[str] = ("project",)
) -> DataFrame:
    """Find the tasks in dependency cycles, grouped by strongly connected component.

    A component's ``cycle_id`` is its smallest task id. The ``plan_keys`` columns identify each plan.
    """
    nodes, network = _build_task_graph(tasks, plan_keys)
    cycle_nodes = materialize(network.cycles().join(nodes, NODE_KEY))
    components = cycle_nodes.groupBy("graph", "label").agg(
        F.min("name").alias("cycle_id"), F.count("*").alias("cycle_size")
    )
    return lookup_join(cycle_nodes, components, ["graph", "label"]).selectExpr(
        *plan_keys, "name AS task_id", "cycle_id", "cycle_size"
    )


def blocking_tasks(tasks: DataFrame) -> DataFrame:
    """Count the direct and transitive successors of each task."""
    nodes, network = _build_task_graph(tasks, ["project"])
    direct_counts = (
        network.edges.filter("source != target")
        .groupBy("graph", F.col("source").alias("node"))
        .agg(F.count("*").alias("direct"))
    )
    transitive_counts = network.reversed().ancestor_counts(nodes)
    return (
        nodes.join(transitive_counts, NODE_KEY)
        .join(direct_counts, NODE_KEY, "left")
        .selectExpr(
            "project",
            "name AS task_id",
            "coalesce(direct, 0) AS direct_successors",
            "ancestors AS all_successors",
        )
    )


def compute_critical_path(tasks: DataFrame) -> DataFrame:
    """Compute each task's earliest start and finish, its slack, and whether it is critical.

    Times start at 0 and use the same unit as the durations. Every link type is converted to a minimum
    start-to-start offset, so both passes are longest-path computations: the forward pass gives the
    earliest start, and the backward pass the time still required after a start. Tasks in or downstream
    of a cycle get nulls.
    """
    task_rows = tasks.withColumn("duration", duration("duration_text"))
    task_rows = task_rows.selectExpr(
        "project AS graph", "task_id AS name", "row_no", "duration", "predecessors"
    )
    # Only a task's first row is used, so the length of its predecessor list bounds its in-degree.
    unique_tasks = get_first_row_per_key(task_rows, ["graph", "name"], ["row_no"])
    nodes = assign_node_ids_from_counts(
        unique_tasks.withColumn("n_links", F.array_size(F.split("predecessors", ";")))
    )
    sources = nodes.selectExpr(
        "graph",
        "name AS predecessor_id",
        "node AS source",
        "duration AS source_duration",
    )
    links = lookup_join(
        parse_predecessor_links(nodes), sources, ["graph", "predecessor_id"]
    )
    start_offset = min_start_offset(
        F.col("suffix"), F.col("source_duration"), F.col("duration")
    )
    network = Network.of(
        links.withColumns({"target": F.col("node"), "weight": start_offset})
    )

    early_starts = network.longest_paths(nodes.withColumn("length", F.lit(0)))
    early_times = materialize(
        nodes.join(early_starts, NODE_KEY, "left").selectExpr(
            *NODE_KEY,
            "name",
            "duration",
            "length AS early_start",
            "length + duration AS early_finish",
        )
    )
    scheduled_nodes = early_times.filter("early_start IS NOT NULL")
    reversed_network = network.leading_to(scheduled_nodes).reversed()
    remaining_times = reversed_network.longest_paths(
        scheduled_nodes.withColumnRenamed("duration", "length")
    )
    project_finishes = scheduled_nodes.groupBy("graph").agg(
        F.max("early_finish").alias("project_finish")
    )

    raw_slack = F.expr("project_finish - length - early_start")
    return (
        lookup_join(
            early_times.join(remaining_times, NODE_KEY, "left"),
            project_finishes,
            ["graph"],
            "left",
        )
        .withColumn("slack", F.when(raw_slack < 0, 0.0).otherwise(raw_slack))
        .selectExpr(
            "graph AS project",
            "name AS task_id",
            "duration",
            "early_start",
            "early_finish",
            "slack",
            f"slack < {SLACK_TOLERANCE} AS is_critical",
        )
    )


def _build_task_graph(
    tasks: DataFrame, plan_keys: Sequence[str]
) -> tuple[DataFrame, Network]:
    """Build a graph with one node per plan and task id, using the links from all of a task's rows."""
    graph_key = (
        F.col(plan_keys[0]) if len(plan_keys) == 1 else F.to_json(F.array(*plan_keys))
    )
    task_rows = tasks.withColumns({"graph": graph_key, "name": F.col("task_id")})
    links = _build_named_edges(task_rows)
    nodes = assign_node_ids(
        task_rows.select("graph", "name", "row_no", *plan_keys), links
    )
    return nodes, Network.of(resolve_links(links, nodes))


def _build_named_edges(task_rows: DataFrame) -> DataFrame:
    links = parse_predecessor_links(task_rows)
    return links.selectExpr(
        "graph", "predecessor_id AS source", "name AS target", "1 AS weight"
    )
