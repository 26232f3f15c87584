"""Distributed connected components over an edge list, without collecting the graph on one machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.runtime import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
_BATCHES_PER_CONTRACTION = 100


class DisjointSets:
    """Vectorized union-find over ``range(size)``. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        """Return the root of each member's set."""
        current = self._parents[members]
        while not np.array_equal(current, parents := self._parents[current]):
            self._parents[current] = self._parents[parents]
            current = self._parents[current]
        self._parents[members] = current
        return current

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def links(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root member to its root, with members mapped to ``node_ids``."""
        parents = node_ids[self.roots(np.arange(len(node_ids)))]
        is_non_root = parents != node_ids
        return pa.record_batch(
            {"node": node_ids[is_non_root], "parent": parents[is_non_root]}
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` follows ``EDGE_SCHEMA``; edge direction is ignored. In each iteration, tasks contract
    their local edges into stars, and pointer jumping then redirects every edge to its parent's smallest
    parent. The iteration count is logarithmic in the longest path. Edges are partitioned by child, never
    by hub, and a hub's own parent is found by partial aggregation, so no task receives a whole component.
    """
    while True:
        stars_df = materialize(
            edges_df.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        hubs_df = stars_df.select(
            F.col("parent").alias("node"), F.lit(None).cast("bigint").alias("parent")
        )
        grouped_by_node = stars_df.unionByName(hubs_df).groupBy("node")
        children_df = grouped_by_node.agg(
            F.min("parent").alias("root"),
            (
                (F.min("parent") != F.max("parent")) | F.bool_or(F.isnull("parent"))
            ).alias("unsettled"),
        )
        children_df = materialize(children_df.filter(F.isnotnull("root")))
        if children_df.filter("unsettled").isEmpty():
            return children_df.select("node", "root")
        grandparents_df = children_df.filter("unsettled").select(
            F.col("node").alias("parent"), "root"
        )
        joined_df = stars_df.join(grandparents_df, "parent", "left")
        edges_df = joined_df.select(
            "node", F.coalesce("root", "parent").alias("parent")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        endpoints = np.concatenate(
            [
                batch[column].to_numpy()
                for column in ("node", "parent")
                for batch in batch_group
            ]
        )
        node_ids, node_indices = np.unique(endpoints, return_inverse=True)
        disjoint_sets = DisjointSets(len(node_ids))
        disjoint_sets.unite(*np.split(node_indices, 2))
        yield disjoint_sets.links(node_ids)
