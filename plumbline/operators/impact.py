"""Trace how delays introduced by a reconciliation propagate through the master schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.dates import schedule_date
from plumbline.operators.dependencies import parse_predecessor_links
from plumbline.operators.network import (
    NODE_KEY,
    Network,
    assign_node_ids,
    resolve_links,
)
from plumbline.operators.reconcile import build_task_updates
from plumbline.operators.relational import union_by_name
from plumbline.runtime import materialize

# Node types: a master task, the set of tasks mapped to a package ID, and a package's predecessor list.
_TASK, _MAPPED_TO, _LINKS_OF = range(3)


def compute_reconciliation_impact(
    master: DataFrame, mapped_tasks: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the delayed tasks in the updated master schedule and all their downstream tasks.

    ``hops`` is the minimum number of links from a delayed task, and ``source_id`` is the lowest
    delayed task ID at that distance.

    A link between two packages connects every task in one to every task in the other. To avoid
    this cross product, the search goes through intermediate package nodes, which add no extra hops.
    """
    updates = materialize(build_task_updates(mapped_tasks, links))
    relinked = updates.filter("package_row IS NOT NULL")
    unchanged = master.join(relinked, ["project", "row_no"], "left_anti")
    packages = mapped_tasks.select("project", "package_row", "package_id").distinct()

    node_dfs = [
        _build_nodes(master, _TASK, "task_id", "row_no"),
        _build_nodes(packages, _MAPPED_TO, "package_id", "package_row"),
        _build_nodes(packages, _LINKS_OF, "package_row", "package_row"),
    ]
    edge_dfs = [
        _build_edges(
            parse_predecessor_links(unchanged),
            (_TASK, "predecessor_id"),
            (_TASK, "task_id"),
            1,
        ),
        # Predecessor references start with a digit, so they cannot refer to a negative task ID.
        _build_edges(
            mapped_tasks.filter("task_id >= 0"),
            (_TASK, "task_id"),
            (_MAPPED_TO, "package_id"),
            0,
        ),
        _build_edges(
            links, (_MAPPED_TO, "predecessor_id"), (_LINKS_OF, "package_row"), 0
        ),
        _build_edges(relinked, (_LINKS_OF, "package_row"), (_TASK, "task_id"), 1),
    ]
    nodes = assign_node_ids(
        union_by_name(node_dfs), union_by_name(edge_dfs), ["kind", "row_no"]
    )
    network = Network.of(resolve_links(union_by_name(edge_dfs), nodes))

    task_nodes = nodes.filter(F.col("kind") == _TASK).select(*NODE_KEY, "id")
    delayed = updates.filter(schedule_date("new_finish") > schedule_date("old_finish"))
    delayed_ids = delayed.selectExpr("project AS graph", "task_id AS id").distinct()
    seeds = task_nodes.join(delayed_ids, ["graph", "id"]).withColumnRenamed(
        "id", "label"
    )
    return (
        network.nearest_seeds(seeds)
        .join(task_nodes, NODE_KEY)
        .selectExpr(
            "graph AS project",
            "id AS task_id",
            "int(distance) AS hops",
            "label AS source_id",
        )
    )


def _node_name_sql(node_type: int, id_col: str) -> str:
    return f"concat({node_type}, ':', {id_col})"


def _build_nodes(
    df: DataFrame, node_type: int, id_col: str, order_col: str
) -> DataFrame:
    return df.selectExpr(
        "project AS graph",
        f"{_node_name_sql(node_type, id_col)} AS name",
        f"{node_type} AS kind",
        f"{id_col} AS id",
        f"{order_col} AS row_no",
    )


def _build_edges(
    df: DataFrame, source: tuple[int, str], target: tuple[int, str], hops: int
) -> DataFrame:
    return df.selectExpr(
        "project AS graph",
        f"{_node_name_sql(*source)} AS source",
        f"{_node_name_sql(*target)} AS target",
        f"{hops} AS weight",
    )
