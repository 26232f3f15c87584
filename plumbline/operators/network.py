"""Path computations over many directed graphs of any size.

One Spark job per link would need as many jobs as the longest chain has nodes, and a large programme
would not fit in one task per graph. Graphs are therefore partitioned into blocks of consecutive nodes.
Each block is solved within one task, so a graph that fits in one block is solved in a single pass.

A larger graph is contracted first: each block replaces the nodes it can bypass with shortcut edges. The
remaining *core* is renumbered, partitioned into fewer blocks and solved recursively, and one more pass
over all blocks then fills in the bypassed nodes. A chain shrinks to two nodes per block if its nodes are
numbered in order, and by a third or more if they are scattered, so the recursion depth is logarithmic in
its length. Only a core too interconnected to shrink falls back to passing messages between blocks until
the results converge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.functions.numbers import null_to_zero
from plumbline.operators import kernels
from plumbline.operators.ordering import running_sum, with_rank, with_running_aggregates
from plumbline.operators.relational import (
    get_first_row_per_key,
    lookup_join,
    create_empty_df,
    union_by_name,
)
from plumbline.runtime import block_rows, run_concurrently, materialize, materialize_all

# Pickle the kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(kernels)

# Nodes with more cross-block edges than this stay in the core, so no task collects all of a hub's edges.
HUB_EDGE_THRESHOLD = 64
# A node reserves one extra ID in its block per this many incoming links.
LINKS_PER_NODE_ID = 32
# Contraction is only worthwhile when it bypasses at least this fraction of a graph's nodes.
MIN_CONTRACTION_RATIO = 0.1
# The number of bits in Spark's bitmap aggregates.
BITMAP_BITS = 32_768
NODE_KEY = ["graph", "node"]
_LANE_KEY = ["graph", "lane"]


def assign_node_ids(
    df: DataFrame, links: DataFrame, order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Keep the first row per ``graph`` and ``name``, and assign ``node`` IDs that increase with ``order``.

    A name that is the ``target`` of many ``links`` reserves several IDs. Since a block is a range of IDs,
    this also bounds its number of internal edges, however dense the graph is.
    """
    in_degrees = links.groupBy("graph", F.col("target").alias("name")).agg(
        F.count("*").alias("n_links")
    )
    high_in_degrees = in_degrees.where(F.col("n_links") >= LINKS_PER_NODE_ID)
    nodes = get_first_row_per_key(df, ["graph", "name"], order).join(
        high_in_degrees, ["graph", "name"], "left"
    )
    return assign_node_ids_from_counts(nodes, order)


def assign_node_ids_from_counts(
    nodes: DataFrame, order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Like ``assign_node_ids``, given one row per name with an upper bound on its in-degree in ``n_links``."""
    node_id = running_sum(F.floor(null_to_zero("n_links") / LINKS_PER_NODE_ID) + 1)
    return materialize(
        with_running_aggregates(nodes, ["graph"], order, node=node_id).drop("n_links")
    )


def resolve_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace the names in ``source`` and ``target`` with node IDs, dropping links with unknown names."""
    for endpoint in ("source", "target"):
        node_ids = nodes.selectExpr("graph", f"name AS {endpoint}", "node")
        links = (
            lookup_join(links, node_ids, ["graph", endpoint])
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    return links


@dataclass(frozen=True)
class PathAlgorithm:
    """The specification of a block-wise path computation.

    ``kernel`` solves one block and returns the result ``columns``. ``gather`` aggregates messages on external
    edges into extra seeds: each message has the edge's target as ``node`` and its source's result, which is
    null until available. ``better`` selects the weight to keep when two paths connect the same nodes.
    ``lane_seeds`` have no node and are replicated to every block that their lane reaches.
    """

    kernel: Callable
    columns: str
    gather: Callable[[DataFrame], DataFrame] | None = None
    better: Callable[[float, float], float] = min
    lane_seeds: DataFrame | None = None

    def passed_on(self, results: DataFrame, edges: DataFrame) -> DataFrame:
        """Propagate ``results`` along ``edges`` and return the resulting seeds for the target nodes."""
        sources = results.withColumnRenamed("node", "source")
        messages = lookup_join(
            edges.dropna(subset="target"), sources, ["graph", "source"], "left"
        )
        return self.gather(messages.withColumnRenamed("target", "node"))


@dataclass(frozen=True)
class Network:
    """Distinct edges (``graph``, ``source``, ``target``, ``weight``) between node IDs.

    If ``may_cross`` is false, every edge is known to lie within a block and the cross-block check is skipped.
    """

    edges: DataFrame
    block_nodes: int
    may_cross: bool = True

    @classmethod
    def of(cls, links: DataFrame) -> Network:
        """Build a network from ``links``, deduplicating parallel edges by keeping the maximum weight."""
        weight = F.max("weight").cast("double").alias("weight")
        edges = materialize(links.groupBy("graph", "source", "target").agg(weight))
        network = cls(edges, block_rows(links.sparkSession))
        return replace(network, may_cross=network._crosses())

    def reversed(self) -> Network:
        """Return the network with every edge reversed."""
        reversed_edges = self.edges.selectExpr(
            "graph", "target AS source", "source AS target", "weight"
        )
        return replace(self, edges=reversed_edges)

    def leading_to(self, nodes: DataFrame) -> Network:
        """Return the subnetwork of edges whose target is in ``nodes``."""
        targets = nodes.selectExpr("graph", "node AS target")
        return replace(
            self,
            edges=lookup_join(self.edges, targets, ["graph", "target"], "left_semi"),
        )

    def longest_paths(self, seeds: DataFrame) -> DataFrame:
        """Compute each node's ``length``: the maximum over paths to it of seed ``length`` plus edge weights.

        Every node needs a seed. Nodes on or downstream of a cycle have no such length and are omitted.
        """

        def gather(messages: DataFrame) -> DataFrame:
            # An infinite seed marks a node as unresolved until all its predecessors have a length.
            length = F.max(F.coalesce(F.expr("length + weight"), F.lit(math.inf)))
            return messages.groupBy(*NODE_KEY).agg(length.alias("length"))

        seeds = seeds.selectExpr(*NODE_KEY, "double(length) AS length")
        return self._settle(
            seeds,
            PathAlgorithm(kernels.longest_paths, "length double", gather, better=max),
        )

    def nearest_seeds(self, seeds: DataFrame) -> DataFrame:
        """Find each reachable node's shortest ``distance`` from a seed, breaking ties by lowest ``label``."""

        def gather(messages: DataFrame) -> DataFrame:
            nearest = F.expr(
                "min(struct(distance + weight AS distance, label)) AS best"
            )
            return (
                messages.dropna()
                .groupBy(*NODE_KEY)
                .agg(nearest)
                .select(*NODE_KEY, "best.*")
            )

        seeds = seeds.selectExpr(*NODE_KEY, "0D AS distance", "label")
        return self._settle(
            seeds,
            PathAlgorithm(
                kernels.nearest_seeds, "distance double, label bigint", gather
            ),
        )

    def ancestor_counts(self, nodes: DataFrame) -> DataFrame:
        """Count the other nodes that can reach each of ``nodes``, as ``ancestors``.

        Node pairs are never enumerated. In a single-block graph, each node is one bit of a bitmap. In a larger
        graph, plain counts are propagated along chains, and only nodes with several outgoing edges, which
        could be double-counted, are assigned a bit.
        """
        nodes = nodes.select(*NODE_KEY)
        origins = nodes.selectExpr("*", "node AS number")
        if not self._crosses():
            totals = self._reaching(origins)
        else:
            multi_block_graphs = materialize(
                self._crossing().select("graph").distinct()
            )
            intra_block = replace(
                self, edges=_anti_join_on_graph(self.edges, multi_block_graphs)
            )
            multi_block = replace(
                self,
                edges=_semi_join_on_graph(self.edges, multi_block_graphs).where(
                    "source != target"
                ),
            )
            totals = intra_block._reaching(
                _anti_join_on_graph(origins, multi_block_graphs)
            )
            totals = totals.unionByName(
                multi_block._reaching_along_chains(
                    materialize(_semi_join_on_graph(nodes, multi_block_graphs))
                )
            )
        return totals.selectExpr(*NODE_KEY, "reaching - 1 AS ancestors")

    def cycles(self) -> DataFrame:
        """Return the nodes that lie on a cycle, with one ``label`` per strongly connected component."""
        seeds = self.edges.selectExpr("graph", "source AS node").distinct()
        local_cycles = self._solve(
            seeds, PathAlgorithm(kernels.cycle_members, "label bigint")
        )
        cross_block_cycles = [
            members.selectExpr("*", "true AS is_wide")
            for members in self._cycles_across_blocks()
        ]
        if not cross_block_cycles:
            return local_cycles
        all_cycles = union_by_name(
            [local_cycles.selectExpr("*", "false AS is_wide"), *cross_block_cycles]
        )
        return all_cycles.groupBy(*NODE_KEY).agg(
            F.max_by("label", "is_wide").alias("label")
        )

    def _reaching(self, origins: DataFrame) -> DataFrame:
        """For each node at or downstream of ``origins``, count the origins that reach it, as ``reaching``.

        An origin's ``number`` maps it to a bit in one lane, and each lane's bitmaps propagate through the graph
        independently. If ``origins`` has a ``carried`` column, each origin is weighted by that value.
        """
        bits_per_lane = min(self.block_nodes, BITMAP_BITS)
        lane_seeds = None

        def gather(messages: DataFrame) -> DataFrame:
            return (
                messages.where("bitmap IS NOT NULL")
                .groupBy("graph", "lane", "node")
                .agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
            )

        origin_bits = origins.selectExpr(
            "*",
            f"number div {bits_per_lane} AS lane",
            f"number % {bits_per_lane} AS bit",
        )
        if "carried" in origins.columns:
            set_bits_expr = "explode(filter(sequence(0L, 62L), power -> bit_get(carried - 1, power) = 1)) AS power"
            bit_planes = (
                origin_bits.where("carried > 1")
                .selectExpr("*", set_bits_expr)
                .groupBy("graph", "lane", "power")
            )
            lane_seeds = materialize(
                bit_planes.agg(F.bitmap_construct_agg("bit")).toDF(
                    *_LANE_KEY, "bit", "bitmap"
                )
            )
        seeds = origin_bits.selectExpr(
            *_LANE_KEY, "node", "bit", "binary(NULL) AS bitmap"
        )
        algorithm = PathAlgorithm(
            kernels.reaching_bits,
            "bits bigint, bitmap binary",
            gather,
            lane_seeds=lane_seeds,
        )
        return (
            self._settle(seeds, algorithm)
            .groupBy(*NODE_KEY)
            .agg(F.sum("bits").alias("reaching"))
        )

    def _reaching_along_chains(self, nodes: DataFrame) -> DataFrame:
        """Compute ``_reaching`` with all ``nodes`` as origins, assigning bits only to forks and cycle nodes.

        A node with one outgoing edge passes its count to its successor, until a fork or cycle node represents
        the accumulated count as one weighted bit. A node's total is its own chain count plus the weights of the
        origins that reach it. The two overlap only if the fork that ends its chain leads back to it, which
        holds exactly when the same origins reach both.
        """

        def gather(messages: DataFrame) -> DataFrame:
            return messages.groupBy(*NODE_KEY).agg(
                F.sum(F.coalesce("carried", F.lit(math.inf))).alias("carried")
            )

        out_degrees = self.edges.groupBy("graph", "source").agg(
            F.count("*"), F.min("target")
        )
        out_degrees = materialize(out_degrees.toDF("graph", "source", "ways", "target"))
        chain_edges = out_degrees.where("ways = 1").selectExpr(
            "graph", "source", "target", "0D AS weight"
        )
        chains = replace(self, edges=chain_edges)
        algorithm = PathAlgorithm(kernels.carried_counts, "carried double", gather)
        counts = chains._settle(nodes.withColumn("carried", F.lit(1.0)), algorithm)
        counts = materialize(counts.selectExpr(*NODE_KEY, "bigint(carried) AS carried"))

        forks = out_degrees.where("ways > 1").selectExpr(
            "graph", "source AS node", "source AS label"
        )
        cycle_nodes = nodes.join(counts, NODE_KEY, "left_anti")
        edge_counts = chain_edges.join(
            counts.withColumnRenamed("node", "source"), ["graph", "source"]
        )
        cycle_inflows = lookup_join(
            edge_counts.selectExpr("graph", "target AS node", "carried"),
            cycle_nodes,
            NODE_KEY,
        )
        contributions = union_by_name(
            [
                counts.join(forks, NODE_KEY),
                cycle_inflows,
                cycle_nodes.withColumn("carried", F.lit(1)),
            ]
        )
        origins = materialize(
            contributions.groupBy(*NODE_KEY).agg(F.sum("carried").alias("carried"))
        )
        if origins.isEmpty():
            return counts.withColumnRenamed("carried", "reaching")

        numbered_origins = with_rank(origins, ["graph"], ["node"], "number").withColumn(
            "number", F.col("number") - 1
        )
        searches = [
            partial(self._reaching, numbered_origins),
            partial(chains.reversed().nearest_seeds, forks),
        ]
        reach_counts, chain_ends = materialize_all(
            *run_concurrently(nodes.sparkSession, searches)
        )
        chain_ends = lookup_join(
            chain_ends,
            reach_counts.toDF("graph", "label", "reaching_fork"),
            ["graph", "label"],
        )
        totals = counts.join(reach_counts, NODE_KEY, "full").join(
            chain_ends, NODE_KEY, "left"
        )
        return totals.fillna(0, ["carried", "reaching"]).selectExpr(
            *NODE_KEY, "reaching + if(reaching = reaching_fork, 0, carried) AS reaching"
        )

    def _cycles_across_blocks(self) -> Iterator[DataFrame]:
        """Yield the labelled nodes of cycles that contain a back edge to an earlier block.

        The targets of back edges act as pivots, and the minimum label is propagated from them forwards and
        backwards. A node whose two labels match is in that pivot's strongly connected component. No cycle
        connects nodes with different label pairs, so the next iteration keeps only edges within the same pair.
        """
        is_back_edge = self._block("target") < self._block("source")
        back_edges = self.edges.where(is_back_edge)
        edges = _semi_join_on_graph(self.edges, back_edges).withColumn(
            "weight", F.lit(0.0)
        )
        while self.may_cross and not back_edges.isEmpty():
            remaining = replace(self, edges=materialize(edges))
            pivots = remaining.edges.where(is_back_edge).selectExpr(
                "graph", "target AS node", "target AS label"
            )
            searches = (
                partial(network.nearest_seeds, pivots.distinct())
                for network in (remaining, remaining.reversed())
            )
            forward, backward = run_concurrently(edges.sparkSession, searches)
            labels = materialize(
                forward.select(*NODE_KEY, "label").join(
                    backward.selectExpr(*NODE_KEY, "label AS back_label"), NODE_KEY
                )
            )
            # A pivot trivially matches itself, so emit it only when another node is in its component.
            cycle_members = labels.where("label = back_label AND node != label")
            yield cycle_members.selectExpr(
                "graph", "explode(array(node, label)) AS node", "label"
            )

            sources, targets = (
                labels.where("label != back_label").withColumnRenamed("node", endpoint)
                for endpoint in ("source", "target")
            )
            labelled_edges = lookup_join(remaining.edges, sources, ["graph", "source"])
            edges = lookup_join(
                labelled_edges, targets, targets.columns, "left_semi"
            ).select(*self.edges.columns)
            back_edges = edges.where(is_back_edge)

    def _settle(self, seeds: DataFrame, algorithm: PathAlgorithm) -> DataFrame:
        """Solve all graphs in a single pass, by contraction, or by message passing between blocks."""
        if not self._crosses():
            return self._solve(seeds, algorithm)

        multi_block_graphs = materialize(self._crossing().select("graph").distinct())
        intra_block = replace(
            self, edges=_anti_join_on_graph(self.edges, multi_block_graphs)
        )
        multi_block = replace(
            self, edges=_semi_join_on_graph(self.edges, multi_block_graphs)
        )
        multi_block_seeds, contracted = materialize_all(
            _semi_join_on_graph(seeds, multi_block_graphs),
            multi_block._contracted(algorithm),
        )
        endpoints = contracted.selectExpr(
            "graph", "target IS NULL AS bypassed", "explode(array(source, target))"
        )
        contraction_ratios = (
            endpoints.dropna()
            .distinct()
            .groupBy("graph")
            .agg(F.expr("avg(int(bypassed)) AS share"))
        )
        if contraction_ratios.where(F.col("share") >= MIN_CONTRACTION_RATIO).isEmpty():
            results = multi_block._by_relay(multi_block_seeds, algorithm)
        else:
            results = multi_block._through_core(
                multi_block_seeds, contracted, algorithm
            )
        return intra_block._solve(
            _anti_join_on_graph(seeds, multi_block_graphs), algorithm
        ).unionByName(results)

    def _contracted(self, algorithm: PathAlgorithm) -> DataFrame:
        """Return the core's edges, plus a row with a null target for each bypassed node.

        For each cross-block edge, a hash decides which block may bypass its endpoint and pins the other
        endpoint. Bypassed nodes in different blocks are therefore never adjacent, so all blocks can be
        contracted in parallel.
        """
        # Renumbering shifts the block boundaries, so different endpoints take priority at each level.
        priorities = [
            F.struct(F.xxhash64(block), block)
            for block in map(self._block, ("source", "target"))
        ]
        endpoints = self._crossing().withColumn("leads", priorities[0] < priorities[1])
        endpoints = endpoints.selectExpr(
            "graph", "stack(2, source, leads, target, NOT leads) AS (node, wins)"
        )
        eligibility = endpoints.groupBy(*NODE_KEY).agg(
            (F.bool_and("wins") & (F.count("*") <= HUB_EDGE_THRESHOLD)).alias("free")
        )
        edges = self.edges.dropna(subset="target")
        for endpoint in ("source", "target"):
            pinned_nodes = eligibility.where("NOT free").toDF(
                "graph", endpoint, f"{endpoint}_free"
            )
            edges = lookup_join(
                edges, pinned_nodes, ["graph", endpoint], "left"
            ).fillna({f"{endpoint}_free": True})

        is_contractible = F.expr("source_free OR target_free")
        edge_cols = ["source", "target", "weight"]
        block = self._block("if(source_free, source, target)").alias("block")
        contractible = edges.where(is_contractible).select(
            "graph", block, *edge_cols, "source_free", "target_free"
        )
        schema = StructType.fromDDL(
            "graph string, block bigint, source bigint, target bigint, weight double"
        )
        contract_block = kernels.make_block_contraction_fn(
            algorithm.better, to_arrow_schema(schema)
        )
        contracted = contractible.groupBy("graph", "block").applyInArrow(
            contract_block, schema
        )
        return union_by_name([contracted, edges.where(~is_contractible)]).select(
            "graph", *edge_cols
        )

    def _through_core(
        self, seeds: DataFrame, contracted: DataFrame, algorithm: PathAlgorithm
    ) -> DataFrame:
        """Propagate the bypassed nodes' seeds into the core, solve it, and propagate its results back."""
        bypassed = contracted.where("target IS NULL").select("graph", "source")
        endpoints = self.edges.selectExpr(
            "graph", "explode(array(source, target)) AS name"
        ).dropna()
        retained_nodes = materialize(
            endpoints.union(seeds.select(*NODE_KEY)).subtract(bypassed)
        )
        core_nodes = assign_node_ids(retained_nodes, contracted, ["name"])

        def with_core_ids(df: DataFrame, *columns: str) -> DataFrame:
            for column in columns:
                core_ids = core_nodes.selectExpr(
                    "graph", f"name AS {column}", f"node AS core_{column}"
                )
                df = lookup_join(df, core_ids, ["graph", column], "left")
            return df

        edges, mapped_seeds, shortcuts = materialize_all(
            with_core_ids(self.edges, "source", "target"),
            with_core_ids(seeds, "node"),
            resolve_links(contracted, core_nodes),
        )
        from_fringe = edges.where("core_source IS NULL")
        into_core = from_fringe.selectExpr(
            "graph", "source", "core_target AS target", "weight"
        )
        from_core = edges.where("core_source IS NOT NULL AND core_target IS NULL")
        out_of_core = from_core.selectExpr(
            "graph", "core_source AS source", "target", "weight"
        )
        # Edges between the core and the fringe (the bypassed nodes) are kept with a null target, which
        # tells each side which of its results the other needs.
        fringe_target_expr = "if(core_target IS NULL, target, NULL) AS target"
        fringe = replace(
            self,
            edges=from_fringe.selectExpr(
                "graph", "source", fringe_target_expr, "weight"
            ),
        )
        core = replace(
            self,
            edges=union_by_name([shortcuts, out_of_core.select("graph", "source")]),
        )

        fringe_seeds = mapped_seeds.where("core_node IS NULL").select(seeds.columns)
        direct_seeds = mapped_seeds.dropna(subset="core_node").withColumn(
            "node", F.col("core_node")
        )
        propagated_seeds = algorithm.passed_on(
            fringe._solve(fringe_seeds, algorithm), into_core
        )
        core_seeds = materialize(
            union_by_name([direct_seeds.select(seeds.columns), propagated_seeds])
        )
        core_results = materialize(core._settle(core_seeds, algorithm))
        fringe_results = fringe._solve(
            union_by_name(
                [fringe_seeds, algorithm.passed_on(core_results, out_of_core)]
            ),
            algorithm,
        )
        remapped_results = lookup_join(core_results, core_nodes, NODE_KEY).withColumn(
            "node", F.col("name")
        )
        return fringe_results.unionByName(remapped_results.drop("name"))

    def _by_relay(self, seeds: DataFrame, algorithm: PathAlgorithm) -> DataFrame:
        """Re-solve blocks with new messages until convergence, storing only results that other blocks read."""
        seeds, edges, cross_edges = materialize_all(seeds, self.edges, self._crossing())
        network = replace(self, edges=edges)
        boundary_nodes = cross_edges.selectExpr("graph", "source AS node").distinct()
        boundary_results = create_empty_df(
            seeds.sparkSession, network._solve(seeds, algorithm).schema
        )
        messages = algorithm.passed_on(boundary_results, cross_edges)
        active_groups = self._groups(seeds)
        while not active_groups.isEmpty():
            active_seeds = self._in_groups(
                union_by_name([seeds, messages]), active_groups, "left_semi"
            )
            updates = lookup_join(
                network._solve(active_seeds, algorithm, active_groups),
                boundary_nodes,
                NODE_KEY,
                "left_semi",
            )
            boundary_results = materialize(
                self._in_groups(
                    boundary_results, active_groups, "left_anti"
                ).unionByName(updates)
            )
            previous_messages = messages
            messages = materialize(algorithm.passed_on(boundary_results, cross_edges))
            active_groups = self._groups(messages.subtract(previous_messages))
        return network._solve(union_by_name([seeds, messages]), algorithm)

    def _solve(
        self,
        seeds: DataFrame,
        algorithm: PathAlgorithm,
        groups: DataFrame | None = None,
    ) -> DataFrame:
        """Run the algorithm's kernel on the seeds and internal edges of each block, or only of ``groups``.

        Seeds with a ``lane`` are solved per lane, and their kernel also receives the nodes whose edges
        leave the block or have a null target.
        """
        group_cols = _get_group_columns(seeds)
        is_internal = self._block("target").eqNullSafe(self._block("source"))
        edges = self.edges.where(is_internal)
        if "lane" in group_cols:
            edges = union_by_name(
                [
                    edges,
                    self.edges.where(~is_internal).select("graph", "source").distinct(),
                ]
            )
            groups = self._groups(seeds) if groups is None else groups
        edges = edges.withColumn("block", self._block("source"))
        if groups is not None:
            edges = edges.join(groups, ["graph", "block"])

        key_ddl = ", ".join(f"{name} bigint" for name in (*group_cols[1:], "node"))
        schema = StructType.fromDDL(f"graph string, {key_ddl}, {algorithm.columns}")
        value_cols = [name for name in seeds.columns if name not in group_cols]
        seeds = seeds.withColumn("block", self._block("node")).select(
            *group_cols, *value_cols
        )
        if algorithm.lane_seeds is not None:
            seeds = union_by_name([seeds, groups.join(algorithm.lane_seeds, _LANE_KEY)])
        edges = edges.select(*group_cols, "source", "target", "weight")
        # toDF assigns new attribute IDs, avoiding ambiguous columns when both cogroup sides share lineage.
        cogrouped = seeds.groupBy(*group_cols).cogroup(
            edges.toDF(*edges.columns).groupBy(*group_cols)
        )
        solve_block = kernels.make_arrow_cogroup_fn(
            algorithm.kernel, to_arrow_schema(schema)
        )
        return cogrouped.applyInArrow(solve_block, schema).drop("block")

    def _crosses(self) -> bool:
        return self.may_cross and not self._crossing().isEmpty()

    def _crossing(self) -> DataFrame:
        return self.edges.where(self._block("source") != self._block("target"))

    def _groups(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("block", self._block("node"))
            .select(*_get_group_columns(df))
            .distinct()
        )

    def _in_groups(self, df: DataFrame, groups: DataFrame, how: str) -> DataFrame:
        blocked_df = df.withColumn("block", self._block("node"))
        return blocked_df.join(groups, groups.columns, how).select(*df.columns)

    def _block(self, node_expr: str) -> Column:
        return F.expr(f"{node_expr} div {self.block_nodes}")


def _semi_join_on_graph(df: DataFrame, other: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose ``graph`` appears in ``other``."""
    return lookup_join(df, other.select("graph").distinct(), ["graph"], "left_semi")


def _anti_join_on_graph(df: DataFrame, other: DataFrame) -> DataFrame:
    return lookup_join(df, other.select("graph").distinct(), ["graph"], "left_anti")


def _get_group_columns(df: DataFrame) -> list[str]:
    return ["graph", "lane", "block"] if "lane" in df.columns else ["graph", "block"]
