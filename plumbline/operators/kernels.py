"""In-memory kernels that ``network`` and ``outline`` run on a single block of bounded size.

These algorithms are inherently sequential, so they cannot be written as column expressions. Spark
partitions the data into blocks and passes results between them. This module is shipped to the
executors with the tasks that use it, so it imports nothing from the package.
"""

from __future__ import annotations

import heapq
import math
import operator
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, product

import pyarrow as pa

AdjacencyList = dict[int, list[tuple[int, float]]]
# Trial contraction limits: the block's edge growth factor, and the net edges added per contracted node.
_TRIAL_GROWTH = 4
_TRIAL_SHORTCUTS = 1_024
_ROWS_AT_A_TIME = 10_000


def make_arrow_cogroup_fn(kernel: Callable, schema: pa.Schema) -> Callable:
    """Wrap a network kernel as an Arrow cogroup function over one block's seeds and edges.

    Both tables and ``schema`` start with the grouping key columns. An edge with a null target marks
    a node whose result is exported to other blocks.
    """

    def apply_kernel(key: tuple, seeds: pa.Table, edges: pa.Table) -> pa.Table:
        successors, exported = defaultdict(list), set()
        for source, target, weight in _rows(edges, len(key)):
            if target is None:
                exported.add(source)
            else:
                successors[source].append((target, weight))
        return _table(key, kernel(_rows(seeds, len(key)), successors, exported), schema)

    return apply_kernel


def longest_paths(
    seeds: Iterable[tuple], successors: AdjacencyList, _: set[int]
) -> Iterator[tuple]:
    """Yield each node's maximum seed value plus path weight, in topological order.

    Nodes on or downstream of a cycle are never visited. Nodes downstream of an infinite seed are omitted.
    """
    return _propagate_in_topological_order(seeds, successors, max, -math.inf)


def carried_counts(
    seeds: Iterable[tuple], successors: AdjacencyList, _: set[int]
) -> Iterator[tuple]:
    """Yield the sum of seed values at or upstream of each node, given zero weights and out-degree <= 1.

    Omits the same nodes as ``longest_paths``.
    """
    return _propagate_in_topological_order(seeds, successors, operator.add, 0.0)


def nearest_seeds(
    seeds: Iterable[tuple], successors: AdjacencyList, _: set[int]
) -> Iterator[tuple]:
    """Yield each reachable node's minimum (distance, label) using multi-source Dijkstra."""
    heap = sorted((distance, label, node) for node, distance, label in seeds)
    visited = set()
    while heap:
        distance, label, node = heapq.heappop(heap)
        if node not in visited:
            visited.add(node)
            yield node, distance, label
            for target, weight in successors[node]:
                heapq.heappush(heap, (distance + weight, label, target))


def cycle_members(
    seeds: Iterable[tuple], successors: AdjacencyList, _: set[int]
) -> Iterator[tuple]:
    """Yield each node on a cycle, labelled with the lowest node ID in its strongly connected component."""
    for component in _find_strongly_connected_components(
        [node for (node,) in seeds], successors
    ):
        label = min(component)
        if len(component) > 1 or any(
            target == label for target, _ in successors[label]
        ):
            yield from ((node, label) for node in component)


def reaching_bits(
    seeds: Iterable[tuple], successors: AdjacencyList, exported: set[int]
) -> Iterator[tuple]:
    """Yield the weighted count of seed bits that reach each node, plus the bitmap for exported nodes.

    A seed holds either a single bit index or a bitmap from another block. A seed with a null node is a
    weight mask for bits that represent multiple nodes: each set bit counts for ``2 ** bit`` extra nodes.
    """
    bitmaps, weight_masks = defaultdict(int), {}
    for node, bit, bitmap in seeds:
        if node is None:
            weight_masks[bit] = int.from_bytes(bitmap, "little")
        else:
            bitmaps[node] |= (
                1 << bit if bitmap is None else int.from_bytes(bitmap, "little")
            )
    for component in _find_strongly_connected_components(list(bitmaps), successors):
        component_bits = 0
        for node in component:
            component_bits |= bitmaps.pop(node, 0)
        count = component_bits.bit_count()
        num_bytes = (component_bits.bit_length() + 7) // 8
        count += sum(
            (component_bits & mask).bit_count() << power
            for power, mask in weight_masks.items()
        )
        component_nodes = set(component)
        for node in component:
            yield node, count, (
                component_bits.to_bytes(num_bytes, "little")
                if node in exported
                else None
            )
            for target, _ in successors[node]:
                if target not in component_nodes:
                    bitmaps[target] |= component_bits


def make_block_contraction_fn(
    better: Callable[[float, float], float], schema: pa.Schema
) -> Callable:
    """Return a function that contracts a block's eligible nodes without increasing its edge count.

    Input rows are (source, target, weight, source is contractible, target is contractible). The output
    contains the remaining edges, including shortcuts, and a row with a null target for each contracted
    node. ``better`` selects which weight to keep for parallel edges.
    """

    def contract_block(key: tuple, table: pa.Table) -> pa.Table:
        edges = list(_rows(table, len(key)))
        remaining_edges, contracted = _contract_nodes(edges, better, _TRIAL_SHORTCUTS)
        if len(remaining_edges) > len(edges):
            remaining_edges, contracted = _contract_nodes(edges, better, 0)
        return _table(
            key,
            [*remaining_edges, *((node, None, None) for node in contracted)],
            schema,
        )

    return contract_block


def make_outline_nesting_fn(schema: pa.Schema) -> Callable:
    """Return a function that finds the ancestors of each (row_no, level, ...) row within its group.

    It also flags whether each row is a leaf and whether its subtree is still open at the end of the group.
    """

    def resolve_ancestors(key: tuple, table: pa.Table) -> pa.Table:
        rows = sorted(_rows(table, len(key)), key=lambda row: row[0])
        ancestors, levels, output_rows = [], [], []
        for position, (row_no, level, *rest) in enumerate(rows, start=1):
            while levels and levels[-1] >= level:
                ancestors.pop()
                levels.pop()
            is_leaf = position == len(rows) or rows[position][1] <= level
            output_rows.append(
                (row_no, level, *rest, ancestors[:], levels[:], is_leaf, position == 1)
            )
            ancestors.append(row_no)
            levels.append(level)
        open_row_nos = set(ancestors)
        return _table(
            key, ((*row, row[0] in open_row_nos) for row in output_rows), schema
        )

    return resolve_ancestors


def _propagate_in_topological_order(
    seeds: Iterable[tuple],
    successors: AdjacencyList,
    combine: Callable[[float, float], float],
    identity: float,
) -> Iterator[tuple]:
    values = defaultdict(lambda: identity)
    for node, value in seeds:
        values[node] = combine(values[node], value)
    in_degree = Counter(
        target for out_edges in successors.values() for target, _ in out_edges
    )
    ready = [node for node in values if not in_degree[node]]
    while ready:
        node = ready.pop()
        if values[node] < math.inf:
            yield node, values[node]
        for target, weight in successors[node]:
            values[target] = combine(values[target], values[node] + weight)
            in_degree[target] -= 1
            if not in_degree[target]:
                ready.append(target)


def _contract_nodes(
    edges: list[tuple], better: Callable, max_extra_edges: int
) -> tuple[list[tuple], list[int]]:
    """Replace nodes with shortcuts, adding at most ``max_extra_edges`` each. Every cycle keeps a node."""
    out_edges = defaultdict(dict)
    in_edges = defaultdict(dict)
    contractible = set()
    for source, target, weight, *contractible_flags in edges:
        out_edges[source][target] = in_edges[target][source] = weight
        contractible.update(compress((source, target), contractible_flags))
    edge_budget = (_TRIAL_GROWTH - 1) * len(edges)
    contracted = []
    queue = deque(sorted(contractible))
    while queue:
        node = queue.popleft()
        sources, targets = in_edges[node], out_edges[node]
        edge_delta = len(sources) * len(targets) - len(sources) - len(targets)
        if (
            node not in contractible
            or node in targets
            or edge_delta > min(max_extra_edges, edge_budget)
        ):
            continue
        for source in sources:
            del out_edges[source][node]
        for target in targets:
            del in_edges[target][node]
        edge_budget += len(sources) + len(targets)
        for (source, in_weight), (target, out_weight) in product(
            sources.items(), targets.items()
        ):
            edge_budget -= target not in out_edges[source]
            weight = better(
                in_weight + out_weight,
                out_edges[source].get(target, in_weight + out_weight),
            )
            out_edges[source][target] = in_edges[target][source] = weight
        contractible.remove(node)
        contracted.append(node)
        queue.extend(sorted([*in_edges.pop(node), *out_edges.pop(node)]))
    return [
        (source, *edge)
        for source, targets in out_edges.items()
        for edge in targets.items()
    ], contracted


def _find_strongly_connected_components(
    roots: list[int], successors: AdjacencyList
) -> Iterator[list[int]]:
    """Yield the strongly connected components reachable from ``roots``, in topological order.

    Uses Kosaraju's algorithm with explicit stacks instead of recursion, as a path may span the whole block.
    """
    postorder = []
    visited = set()
    predecessors = defaultdict(list)
    stack = [(root, False) for root in roots]
    while stack:
        node, is_expanded = stack.pop()
        if is_expanded:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            for target, _ in successors[node]:
                predecessors[target].append(node)
                stack.append((target, False))

    unassigned = visited
    for root in reversed(postorder):
        if root in unassigned:
            unassigned.remove(root)
            component = [root]
            for node in component:
                new_members = unassigned.intersection(predecessors[node])
                unassigned -= new_members
                component.extend(new_members)
            yield component


def _rows(table: pa.Table, num_key_cols: int) -> Iterator[tuple]:
    for batch in table.to_batches(_ROWS_AT_A_TIME):
        yield from zip(*(column.to_pylist() for column in batch.columns[num_key_cols:]))


def _table(key: tuple, rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows))
    if not columns:
        return schema.empty_table()
    return pa.table(
        [*(pa.repeat(key_value, len(columns[0])) for key_value in key), *columns],
        schema=schema,
    )
