"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

A *cell* is a node of one tree. Each pass computes cell sizes in Spark and splits oversized cells several
levels deeper, using a separate random hyperplane through the cell's centroid for each node. A vector close to
a hyperplane *spills* into both children. Trees are built on all rows and stay distributed, so there is no
sampling and no index to broadcast.

Real embeddings often lie in a narrow cone. In that case the spill margin scales down with the cell's
*spread*, so that child cells still shrink. Each split then separates more true pairs, and the cell recovers
that recall by *forking*: it is split in several independent ways.

Each vector appears in a leaf of every tree, so candidates are first filtered using 32-byte *sketches*. Full
vectors are shuffled only to leaves where they have a candidate match. There the cosine similarity is
verified, and the resulting links are merged with union-find.

Hyperplanes cannot split a dense cluster of near-duplicates. Members within half the threshold angle of the
centroid are all linked to each other, so links in such a *clique* are counted without pairwise comparison. A
looser cluster, where forking would cost more than splitting saves, remains a single leaf. It is compared in
tiles, once rather than once per tree. Pairs are counted in place and never emitted: each pair is assigned to
the largest leaf that contains both vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import accumulate, pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.llm.buckets import CompareFn, compare_in_tiles
from plumbline.llm.characters import mix64
from plumbline.llm.components import DisjointSets, connected_components
from plumbline.llm.tasks import (
    flatten_lists,
    enumerate_groups,
    matrix_to_lists,
    split_batches,
)
from plumbline.runtime import materialize

_LEVELS_PER_PASS = 6
_DIRECTIONS = 1_024
_PARTIAL_SUMS = ["cell", "size", "axis", "total"]
# Minimum ratio of a cell's spread to its spill margin. Below it, too many members spill into both children.
_LEAST_WIDTH = 6
# Fraction of a narrow cell's rows that each child receives.
_NARROW_CHILD = NormalDist().cdf(1 / _LEAST_WIDTH)
_HALF_NORMAL = [NormalDist().inv_cdf(0.5 + (step + 0.5) / 400) for step in range(200)]
_SKETCH_BITS = 256
# False-negative rate of the sketch filter for a pair exactly at the threshold.
_SKETCH_LOSS = 1e-6
_FEW_PAIRS_PER_ROW = 32
# Tolerance applied to derived cosine bounds, so that floating-point error cannot change the result.
_ROUNDING = 1e-9
_PLACE = [
    "node",
    "scope",
    "cell",
    "size",
    "clique",
    "is_settled",
    "main_size",
    "earlier",
]


@dataclass(frozen=True)
class ForestConfig:
    """Similarity threshold and search parameters.

    ``spill`` is the margin around a hyperplane, in standard deviations of the projected difference of a
    pair at the threshold. Cells fork until such a pair stays together with probability ``level_recall`` per
    tree level. Increasing either value, or ``trees``, improves recall. ``block_rows`` limits the tile size.
    """

    min_cosine: float = 0.98
    trees: int = 8
    leaf_rows: int = 128
    spill: float = 0.25
    block_rows: int = 512
    level_recall: float = 0.9
    seed: int = 0

    @property
    def margin(self) -> float:
        """The spill margin for unit vectors projected onto a direction with standard normal components."""
        return self.spill * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def least_spread(self) -> float:
        """The minimum spread at which a pass, including its forks, at least halves the candidate pairs."""
        pair_fraction = (2 * _NARROW_CHILD**2) ** _LEVELS_PER_PASS
        viable_spreads = (
            step / 100
            for step in range(1, 100)
            if self.forks(step / 100) * pair_fraction <= 0.5
        )
        return next(viable_spreads, 1.0)

    def forks(self, spread: float, levels: int = _LEVELS_PER_PASS) -> float:
        """Return the average number of independent splits for a cell that is split ``levels`` deep.

        Projected onto a direction, a pair's midpoint and half-difference are independent and normally
        distributed. The pair is separated if the half-difference exceeds the midpoint by the margin.
        """
        half_distance = math.sqrt(2 - 2 * self.min_cosine) / 2
        margin = min(self.margin, spread / _LEAST_WIDTH)
        midpoint_std = math.sqrt(max(spread**2 - half_distance**2, 0))
        scale = math.sqrt(2) * max(half_distance, _ROUNDING)
        split_recall = 1 - np.mean(
            [math.erfc((midpoint_std * z + margin) / scale) for z in _HALF_NORMAL]
        )
        if split_recall >= self.level_recall:
            return 1.0
        return math.log1p(-(self.level_recall**levels)) / math.log1p(
            -max(split_recall**levels, _ROUNDING)
        )

    @property
    def sketch_distance(self) -> int:
        """The maximum Hamming distance between candidate sketches. Each bit differs with probability angle / pi."""
        bits = _SKETCH_BITS
        flip_prob = math.acos(self.min_cosine) / math.pi
        pmf = (
            math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
            for n in range(bits + 1)
        )
        return next(
            n for n, cdf in enumerate(accumulate(pmf)) if cdf >= 1 - _SKETCH_LOSS
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and the ``kept`` flag for each ``vec_id``.

    Two rows can be linked only if they have the same non-null ``label`` and ``embedding`` dimension. Every
    link meets the cosine threshold in double precision. Each component is identified by its smallest id,
    which is the row that is kept. Vectors that are null, empty or zero, or contain a null or non-finite value,
    have no links. Duplicate ids are resolved by taking the maximum (label, embedding). Rows with a null id
    collapse into one row that has no links and is not kept. Empty input produces empty output.
    """
    members = materialize(_prepare_members(vectors))
    points = members.filter("usable").groupBy("content")
    points = points.agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.any_value("scope").alias("scope"),
        F.any_value("vector").alias("vector"),
    )
    points = materialize(points)
    leaves, cores = _grow_leaves(points, forest)
    cliques = _assign_cliques(points, cores)
    links = materialize(_compare_leaves(points, leaves, cliques, forest)).unionByName(
        cliques
    )
    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    roots = connected_components(
        links.filter("node != parent").select("node", "parent")
    )
    results = points.join(link_counts, "node", "left").join(roots, "node", "left")
    results = results.select(
        "content",
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return members.join(materialize(results), "content", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _prepare_members(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id. Exact duplicates share a 128-bit ``content`` hash; comparable vectors share a ``scope``."""
    rows = vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    rows = rows.agg(F.max(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    rows = rows.withColumn(
        "usable",
        (is_valid & F.isnotnull("label") & F.isnotnull("vec_id")).eqNullSafe(True),
    )
    salts = (
        F.xxhash64(F.lit(salt), F.when(~F.col("usable"), F.col("vec_id")))
        for salt in (1, 2)
    )
    hash_parts = (F.xxhash64(salt, "usable", "label", "embedding") for salt in salts)
    return rows.select(
        "vec_id",
        "usable",
        F.array(*hash_parts).alias("content"),
        F.xxhash64("label", F.size("embedding")).alias("scope"),
        F.col("embedding").alias("vector"),
    )


def _grow_leaves(
    points: DataFrame, forest: ForestConfig
) -> tuple[DataFrame, list[DataFrame]]:
    """Build the trees and return the leaf assignments (``node``, ``cell``, ``size``) and dense cluster cores.

    Only point-to-cell assignments are carried between passes. Vectors are joined in for oversized cells only.
    """
    tree_points = points.withColumn(
        "tree", F.explode(F.sequence(F.lit(1), F.lit(forest.trees)))
    )
    root_cell = F.xxhash64("scope", "tree", F.lit(forest.seed)).alias("cell")
    members = tree_points.select(
        "node", root_cell, F.lit(None).cast("bigint").alias("parent_size")
    )
    leaves, cores = [], []
    while True:
        cell_sizes = materialize(
            members.groupBy("cell", "parent_size").agg(F.count("*").alias("size"))
        )
        assignments = members.join(cell_sizes, "cell").select("node", "cell", "size")
        oversized = cell_sizes.filter(
            (F.col("size") > forest.leaf_rows) & ~F.expr("size <=> parent_size")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, leaves, assignments), cores
        rows = members.join(oversized, "cell", "left_semi").join(
            points.select("node", "vector"), "node"
        )
        cell_stats = materialize(_compute_cell_stats(rows))
        is_wide = F.col("spread") > _LEAST_WIDTH * forest.margin
        non_core = []
        levels = F.ceil(F.log2(F.col("size") / forest.leaf_rows)) + 1
        to_split = cell_stats.filter(is_wide).withColumn("levels", levels)
        narrow_cells = cell_stats.filter(~is_wide & (F.col("size") > forest.block_rows))
        if not narrow_cells.isEmpty():
            # A core forms a leaf with every point that could link to it. Non-core points continue to the next pass.
            positions, zone_stats = _locate_in_cells(
                rows.join(narrow_cells, "cell"), forest.min_cosine
            )
            is_dense = F.expr("2 * core_size >= size")
            dense_rows = positions.join(zone_stats.filter(is_dense), "cell")
            reachable = dense_rows.filter("in_reach").selectExpr(
                "node", "cell", "reach_size AS size"
            )
            assignments = assignments.join(
                zone_stats.filter(is_dense), "cell", "left_anti"
            ).unionByName(reachable)
            non_core = [
                dense_rows.filter("NOT in_core").select(
                    "node", F.xxhash64("cell"), "size"
                )
            ]
            cores.append(
                dense_rows.filter("in_core").select(
                    "node", F.struct("core_size", "cell").alias("core")
                )
            )

            # Splitting a narrow cell of two blocks would replicate as many rows as tiling it does.
            should_split = (F.col("spread") >= forest.least_spread) & (
                F.col("size") > 2 * forest.block_rows
            )
            splittable = zone_stats.filter(should_split & ~is_dense).join(
                narrow_cells.select("cell", "centre"), "cell"
            )
            levels = F.round(
                F.log(forest.block_rows / F.col("size")) / math.log(_NARROW_CHILD)
            )
            to_split = to_split.union(
                splittable.withColumn("levels", levels.cast("bigint")).select(
                    to_split.columns
                )
            )
        leaves.append(
            assignments.join(to_split, "cell", "left_anti").select(
                "node", "cell", "size"
            )
        )
        children = rows.join(to_split, "cell").mapInArrow(
            partial(_route_to_children, forest), members.schema
        )
        members = materialize(reduce(DataFrame.union, non_core, children))


def _locate_in_cells(rows: DataFrame, min_cosine: float) -> tuple[DataFrame, DataFrame]:
    """Return each member's zone flags and radius, and each cell's zone counts and ``spread`` (median radius).

    A member is ``in_core`` if it is within half the threshold angle of ``centre``, and ``in_reach`` if within
    1.5 times that angle. By the triangle inequality, all core members are linked to each other, and none is
    linked to a point that is not ``in_reach``.
    """
    angle = math.acos(min_cosine)
    bounds = (
        math.cos(angle / 2) + _ROUNDING,
        math.cos(min(3 * angle / 2, math.pi)) - _ROUNDING,
    )
    schema = StructType.fromDDL(
        "node bigint, cell bigint, in_core boolean, in_reach boolean, radius double"
    )

    def assign_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _batch_by_dimension(batches):
            cosines = np.einsum(
                "ij,ij->i", unit_vectors, _normalize_rows(batch["centre"])
            )
            zone_masks = (cosines >= bound for bound in bounds)
            # Rounding keeps the cardinality of the radii low, so the exact median needs little memory.
            radii = np.linalg.norm(
                _subtract_centroids(batch, unit_vectors), axis=1
            ).round(2)
            yield pa.record_batch(
                [batch["node"], batch["cell"], *zone_masks, radii], schema.names
            )

    positions = materialize(rows.mapInArrow(assign_zones, schema))
    zone_counts = (
        F.count_if(f"in_{zone}").alias(f"{zone}_size") for zone in ("core", "reach")
    )
    spread = F.median("radius").alias("spread")
    return positions, materialize(
        positions.groupBy("cell").agg(F.count("*").alias("size"), *zone_counts, spread)
    )


def _assign_cliques(points: DataFrame, cores: list[DataFrame]) -> DataFrame:
    """Assign each ``node`` to its largest core.

    ``parent`` is the smallest node in the core, and ``partners`` is the row count of the core's other nodes.
    """
    if not cores:
        return points.limit(0).selectExpr(
            "node", "node AS parent", "copies AS partners"
        )
    largest_cores = (
        reduce(DataFrame.union, cores).groupBy("node").agg(F.max("core").alias("core"))
    )
    members = materialize(largest_cores.join(points.select("node", "copies"), "node"))
    totals = members.groupBy("core").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("total")
    )
    members_with_totals = members.join(materialize(totals), "core")
    return members_with_totals.selectExpr(
        "node", "parent", "total - copies AS partners"
    )


def _compute_cell_stats(rows: DataFrame) -> DataFrame:
    """Compute each cell's ``size``, ``centre`` and ``spread`` (standard deviation along a random direction)."""
    schema = "cell bigint, size bigint, axis bigint, total double"
    sorted_rows = rows.select("cell", "vector").sortWithinPartitions("cell")
    axis_stats = sorted_rows.mapInArrow(_compute_partial_sums, schema).groupBy(
        "cell", "axis"
    )
    # Round away differences caused by summation order, so that every run builds the same trees.
    axis_stats = axis_stats.agg(
        F.sum("size").alias("size"),
        F.round(F.sum("total") / F.sum("size"), 9).alias("mean"),
    )
    return axis_stats.groupBy("cell", "size").agg(
        F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias("centre"),
        F.expr("round(sqrt(greatest(1 - sum(mean * mean), 0)), 2) AS spread"),
    )


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of same-dimension vectors, each with its matrix of L2-normalized rows."""
    for batch in split_batches(batches, "vector"):
        dimensions = flatten_lists(batch["vector"])[1]
        for dimension in np.unique(dimensions):
            sub_batch = batch.filter(dimensions == dimension)
            yield sub_batch, _normalize_rows(sub_batch["vector"])


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    rows = flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    # Scale first to avoid overflow or underflow when squaring very large or very small values.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _subtract_centroids(batch: pa.RecordBatch, unit_vectors: np.ndarray) -> np.ndarray:
    return unit_vectors - flatten_lists(batch["centre"])[0].reshape(unit_vectors.shape)


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, unit_vectors in _batch_by_dimension(batches):
        order = np.argsort(batch["cell"].to_numpy())
        sorted_cells = batch["cell"].to_numpy()[order]
        cells, starts, sizes = np.unique(
            sorted_cells, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(unit_vectors[order], starts)
        cell_idx, axis = np.indices(totals.shape).reshape(2, -1)
        yield pa.record_batch(
            [cells[cell_idx], sizes[cell_idx], axis, totals.ravel()], _PARTIAL_SUMS
        )


def _route_to_children(
    forest: ForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    directions = {}
    count_forks = np.vectorize(cache(forest.forks), [float])
    for batch, unit_vectors in _batch_by_dimension(batches):
        dimension = unit_vectors.shape[1]
        if dimension not in directions:
            directions[dimension] = np.random.default_rng(forest.seed).standard_normal(
                (_DIRECTIONS, dimension)
            )
        centred = _subtract_centroids(batch, unit_vectors)
        cells = batch["cell"].to_numpy().view(np.uint64)
        spreads = batch["spread"].to_numpy()
        levels = np.minimum(batch["levels"].to_numpy(), _LEVELS_PER_PASS)
        margins = np.minimum(forest.margin, spreads / _LEAST_WIDTH)
        # Round the fractional fork count up or down deterministically, using a hash of the cell id.
        rows, fork_idx = enumerate_groups(
            (count_forks(spreads, levels) + mix64(cells) / 2.0**64).astype(np.int64)
        )
        cells = cells[rows] + mix64(fork_idx.view(np.uint64))
        for level in range(_LEVELS_PER_PASS):
            projections = np.einsum(
                "ij,ij->i", centred[rows], directions[dimension][cells % _DIRECTIONS]
            )
            is_active = levels[rows] > level
            margin = margins[rows]
            routes = np.stack(
                [
                    ~is_active,
                    is_active & (projections <= margin),
                    is_active & (projections > -margin),
                ]
            )
            child, source_idx = np.nonzero(routes)
            rows, cells = rows[source_idx], cells[source_idx]
            cells = np.where(child, mix64(cells + child.view(np.uint64)), cells)
        replicated = batch.select(["node", "size"]).take(rows)
        columns = {
            "node": replicated["node"],
            "cell": cells.view(np.int64),
            "parent_size": replicated["size"],
        }
        yield pa.record_batch(columns)


def _compare_leaves(
    points: DataFrame, leaves: DataFrame, cliques: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Return the link count and union-find ``parent`` of each linked ``node`` in each tile.

    A *resolved group* is either a clique, whose internal links are excluded here, or a set of nodes already
    compared in a larger leaf (their ``home``). Members of a leaf's majority group (``main``) are not tiled
    against each other at all.
    """

    def compare_tiled(
        rows: DataFrame, compare_fn: CompareFn, schema: StructType | str
    ) -> DataFrame:
        leaf_keys, size = ["scope", "cell"], F.col("size")
        resolved_cols = F.col("is_settled"), F.expr("coalesce(main_size, 0)")
        return compare_in_tiles(
            rows,
            leaf_keys,
            "node",
            size,
            forest.block_rows,
            compare_fn,
            schema,
            resolved_cols,
        )

    leaves = materialize(leaves)
    oversized = leaves.filter(F.col("size") > forest.leaf_rows)
    largest_leaves = oversized.groupBy("node").agg(
        F.expr("max(struct(size, cell)) AS home")
    )
    node_groups = materialize(
        cliques.select("node", "parent").join(largest_leaves, "node", "full")
    )
    group_id = F.expr("if(home > struct(size, cell), home.cell, parent)")
    leaf_groups = leaves.join(node_groups, "node").groupBy(
        "cell", "size", group_id.alias("main")
    )
    majority_groups = leaf_groups.agg(F.count(group_id).alias("main_size")).filter(
        "2 * main_size > size"
    )
    annotated_leaves = leaves.join(
        materialize(majority_groups.drop("size")), "cell", "left"
    )
    node_leaves = annotated_leaves.filter("size > coalesce(main_size, 1)").groupBy(
        "node"
    )
    node_leaves = node_leaves.agg(
        F.collect_list(F.struct("cell", "size", "main", "main_size")).alias("places")
    )
    node_leaves = node_leaves.join(node_groups, "node", "left").withColumn(
        "clique", F.coalesce("parent", "node")
    )
    sketch_fn = partial(_compute_sketches, forest.seed)
    schema = "node bigint, scope bigint, sketch array<bigint>"
    sketches = points.select("node", "scope", "vector").mapInArrow(sketch_fn, schema)
    leaf_rows = sketches.join(node_leaves, "node").select("*", F.inline("places"))
    prior_leaves = F.expr(
        "filter(places, other -> struct(other.size, other.cell) > struct(size, cell)).cell"
    )
    is_resolved = (group_id == F.col("main")).eqNullSafe(True)
    leaf_rows = leaf_rows.withColumns(
        {"earlier": prior_leaves, "is_settled": is_resolved}
    ).select(*_PLACE, "sketch")

    candidates = compare_tiled(
        leaf_rows,
        partial(_prefilter_tiles, forest.sketch_distance),
        leaf_rows.drop("sketch").schema,
    )
    candidate_vectors = candidates.distinct().join(
        points.select("node", "copies", "vector"), "node"
    )
    verify_fn = partial(_link_tiles, forest.min_cosine)
    return compare_tiled(
        candidate_vectors, verify_fn, "node bigint, parent bigint, partners bigint"
    )


def _compute_sketches(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a SimHash sketch of each vector: one sign bit per random hyperplane."""
    get_planes = cache(
        lambda dim: np.random.default_rng([seed, dim]).standard_normal(
            (dim, _SKETCH_BITS)
        )
    )
    for batch, unit_vectors in _batch_by_dimension(batches):
        words = np.packbits(
            unit_vectors @ get_planes(unit_vectors.shape[1]) > 0, axis=1
        ).view(np.int64)
        yield batch.select(["node", "scope"]).append_column(
            "sketch", matrix_to_lists(words)
        )


def _prefilter_tiles(
    max_distance: int, tiles: pa.RecordBatch, starts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose sketch is within ``max_distance`` bits of a row they may not have been compared with yet."""
    is_candidate = np.zeros(len(tiles), bool)
    words = flatten_lists(tiles["sketch"])[0].view(np.uint64).reshape(len(tiles), -1)
    for start, end in pairwise([*starts, len(tiles)]):
        bit_diffs = (
            np.bitwise_count(word[:, None] ^ word).astype(np.int16)
            for word in words[start:end].T
        )
        pair_mask = _filter_owned_pairs(
            tiles[start:end], sum(bit_diffs) <= max_distance
        )
        # Skip this step when many sketches match, as in a narrow cone: every row would remain a candidate anyway.
        if np.count_nonzero(pair_mask) <= _FEW_PAIRS_PER_ROW * (end - start):
            pair_mask = _drop_seen_pairs(tiles[start:end], pair_mask)
        is_candidate[start:end] = pair_mask.any(axis=0) | pair_mask.any(axis=1)
    yield tiles.select(_PLACE).filter(is_candidate)


def _link_tiles(
    min_cosine: float, tiles: pa.RecordBatch, starts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    nodes, node_idx = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    copies = tiles["copies"].to_numpy()
    union_find = DisjointSets(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for start, end in pairwise([*starts, len(tiles)]):
        vectors = _normalize_rows(tiles["vector"][start:end])
        pair_mask = _drop_seen_pairs(
            tiles[start:end],
            _filter_owned_pairs(tiles[start:end], vectors @ vectors.T >= min_cosine),
        )
        left, right = (rows + start for rows in np.nonzero(pair_mask))
        np.add.at(link_counts, node_idx[left], copies[right])
        np.add.at(link_counts, node_idx[right], copies[left])
        union_find.unite(node_idx[left], node_idx[right])
    linked = np.flatnonzero(link_counts)
    parents = nodes[union_find.roots(linked)]
    yield pa.record_batch(
        {"node": nodes[linked], "parent": parents, "partners": link_counts[linked]}
    )


def _filter_owned_pairs(tile: pa.RecordBatch, pair_mask: np.ndarray) -> np.ndarray:
    """Restrict ``pair_mask`` to the pairs owned by this tile, excluding pairs within a clique."""
    cliques = tile["clique"].to_numpy()
    pair_mask &= cliques[:, None] != cliques
    first_block, second_block = divmod(tile["tile"][0].as_py(), 1 << 32)
    if first_block == second_block:
        pair_mask = np.triu(pair_mask, 1)
    else:
        in_second = tile["second_block"].to_numpy(zero_copy_only=False)
        pair_mask &= ~in_second[:, None] & in_second
    return pair_mask


def _drop_seen_pairs(tile: pa.RecordBatch, pair_mask: np.ndarray) -> np.ndarray:
    """Remove pairs that share an ``earlier`` leaf from ``pair_mask``."""
    if len(rows := np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))):
        leaves, counts = flatten_lists(tile["earlier"].take(rows))
        distinct_leaves, columns = np.unique(leaves, return_inverse=True)
        membership = np.zeros((len(rows), len(distinct_leaves)), np.float32)
        membership[np.repeat(np.arange(len(rows)), counts), columns] = 1
        membership = membership[:, membership.sum(axis=0) > 1]
        pair_mask[np.ix_(rows, rows)] &= membership @ membership.T == 0
    return pair_mask
