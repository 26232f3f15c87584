"""Running aggregates and row numbers over groups that are too large for one task.

Row order in a sheet is significant, but a window over a whole project would sort a programme's rows in a
single task. Instead, range partitioning splits each group into blocks of consecutive rows. Windows run
within blocks, and a second window, over one summary row per block, adds the totals of preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numbers import null_to_zero
from plumbline.operators.relational import lookup_join
from plumbline.runtime import block_rows, materialize

BLOCK_COL = "_block"
ORDINAL_COL = "_ordinal"
OFFSET_COL = "_offset"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value``; ``merge`` combines two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    own_row: bool = True


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of ``value``, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: null_to_zero(a) + null_to_zero(b)
    )


def running_count(condition: Column) -> RunningAggregate:
    """Define a running count of the rows that meet ``condition``, including the current row."""
    return running_sum(condition.cast("bigint"))


def running_max(value: Column, own_row: bool = True) -> RunningAggregate:
    """Define a running maximum of non-null ``value``. To forward-fill, pass a struct with the sort key first."""
    return RunningAggregate(value, F.max, F.greatest, own_row)


def running_min(value: Column, own_row: bool = True) -> RunningAggregate:
    """Define a running minimum of non-null ``value``."""
    return RunningAggregate(value, F.min, F.least, own_row)


def assign_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Add ``BLOCK_COL``, a block ID that increases with ``order`` and covers at most ``block_rows`` rows of a group."""
    return assign_block_ordinals(df, keys, order).drop(ORDINAL_COL)


def assign_block_ordinals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``BLOCK_COL`` as in ``assign_blocks``, plus an ``ORDINAL_COL`` that is consecutive within each block.

    Ordinals are assigned after range partitioning, so gaps in the input row numbers do not matter. The range
    bounds are sampled, so the result is materialized; otherwise a retried task could produce different blocks.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    indexed_df = sorted_df.withColumn(ORDINAL_COL, F.monotonically_increasing_id())
    return materialize(
        indexed_df.withColumn(
            BLOCK_COL, F.expr(f"{ORDINAL_COL} div {block_rows(df.sparkSession)}")
        )
    )


def compute_block_offsets(
    indexed_df: DataFrame, keys: Sequence[str], section: str | None = None
) -> DataFrame:
    """Compute, per group and block, the ``OFFSET_COL`` that converts ordinals to ranks.

    ``indexed_df`` is the output of ``assign_block_ordinals``. ``section`` optionally names the first sort
    column. The result then has one row per section in each block, with the ``first_rank`` of its rows and,
    in ``section_before``, the section of the row that precedes them.
    """
    segment_cols = [BLOCK_COL, section] if section else [BLOCK_COL]
    sizes = indexed_df.groupBy(*keys, *segment_cols).agg(
        F.min(ORDINAL_COL).alias(ORDINAL_COL), F.count("*").alias("_rows")
    )
    segment_window = Window.partitionBy(*keys).orderBy(*segment_cols)
    first_rank = F.sum("_rows").over(segment_window) - F.col("_rows") + 1
    columns = {OFFSET_COL: first_rank - F.col(ORDINAL_COL)}
    if section:
        columns |= {
            "first_rank": first_rank,
            "section_before": F.lag(section).over(segment_window),
        }
    return materialize(sizes.withColumns(columns).drop(ORDINAL_COL, "_rows"))


def with_rank_from_offsets(
    indexed_df: DataFrame, offsets: DataFrame, keys: Sequence[str], rank_col: str
) -> DataFrame:
    """Add ``rank_col`` using offsets from ``compute_block_offsets``. Their section column, if any, must be in ``keys``."""
    joined = lookup_join(indexed_df, offsets, [*keys, BLOCK_COL])
    return joined.withColumn(rank_col, F.col(ORDINAL_COL) + F.col(OFFSET_COL)).drop(
        BLOCK_COL, ORDINAL_COL, OFFSET_COL
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("row_no",),
    *,
    backwards: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of the running ``aggregates``, partitioned by ``keys``, which must be non-null.

    ``order`` must be unique within a group; nulls sort first. With no ``keys``, all rows form one group.
    For several scans in the same order, call ``assign_blocks`` once and pass in its result.
    """
    if BLOCK_COL in df.columns:
        return _compute_prefix_scan(df, keys, order, aggregates, backwards)
    return _compute_prefix_scan(
        assign_blocks(df, keys, order), keys, order, aggregates, backwards
    ).drop(BLOCK_COL)


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rank_col: str
) -> DataFrame:
    """Number each group's rows from 1, with ``keys`` and ``order`` as in ``with_running_aggregates``.

    No window runs over the input rows; they are only joined to their block's offset. As long as the offsets
    are small enough to broadcast, range partitioning is the only shuffle of the full data.
    """
    indexed_df = assign_block_ordinals(df, keys, order)
    ranked = with_rank_from_offsets(
        indexed_df, compute_block_offsets(indexed_df, keys), keys, rank_col
    )
    return ranked.select(*dict.fromkeys([*keys, *df.columns, rank_col]))


def select_head_and_tail(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's first and last ``limit`` rows, with ``list_name`` and ``line_no``.

    Spark also applies the row number limit before the shuffle, so few rows are shuffled.
    """

    def select_top_n(list_name: str, direction: Callable[[str], Column]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*map(direction, order))
        )
        ranked = df.withColumn("_place", row_number).filter(F.col("_place") <= limit)
        return ranked.withColumn("list_name", F.lit(list_name))

    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_length"))
    head = select_top_n("first", F.asc).withColumn(
        "line_no", F.col("_place").cast("bigint")
    )
    tail = select_top_n("last", F.desc).join(group_sizes, list(keys))
    tail = tail.withColumn("line_no", F.expr("_length - _place + 1")).drop("_length")
    return head.unionByName(tail).drop("_place")


def _compute_prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    backwards: bool,
) -> DataFrame:
    direction = F.desc if backwards else F.asc
    prefix_cols = {name: f"_before_{name}" for name in aggregates}
    df = df.withColumns({name: spec.value for name, spec in aggregates.items()})

    block_summaries = df.groupBy(*keys, BLOCK_COL).agg(
        *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
    )
    block_window = Window.partitionBy(*keys).orderBy(direction(BLOCK_COL))
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_exprs = [
        spec.aggregate(name).over(preceding_blocks).alias(prefix_cols[name])
        for name, spec in aggregates.items()
    ]
    # Single-block groups have no prefix and are dropped, which keeps this side of the join small.
    prefixes = block_summaries.select(*keys, BLOCK_COL, *prefix_exprs).dropna(
        "all", subset=list(prefix_cols.values())
    )

    row_window = Window.partitionBy(*keys, BLOCK_COL).orderBy(*map(direction, order))
    results = {}
    for name, spec in aggregates.items():
        running_window = row_window.rowsBetween(
            Window.unboundedPreceding, 0 if spec.own_row else -1
        )
        results[name] = spec.merge(
            F.col(prefix_cols[name]), spec.aggregate(name).over(running_window)
        )
    joined = df.join(prefixes, [*keys, BLOCK_COL], "left")
    return joined.withColumns(results).drop(*prefix_cols.values())
