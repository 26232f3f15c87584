"""Comparing the members of buckets inside tasks, however large a bucket is."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.runtime import get_target_parallelism

CompareFn = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def compare_in_tiles(
    members: DataFrame,
    bucket: Sequence[str],
    member: str,
    bucket_size: Column,
    block_rows: int,
    compare: CompareFn,
    schema: StructType | str,
    settled: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Lets ``compare`` see every two members of a bucket together, in tiles of bounded size.

    A bucket is dealt into blocks of about ``block_rows`` by a hash of ``member``. Each block is a
    tile, and so is each pair of blocks, so a hot bucket spreads over the cluster and no pair is lost.
    ``bucket_size`` may be an estimate, but must be the same throughout a bucket.

    ``settled`` marks members that need not meet each other, and gives their number in the bucket. They have
    blocks of their own, which are paired only with those of the rest.

    ``compare`` gets a batch of whole tiles and the row at which each starts. The added column
    ``second_block`` marks the rows of the later block, in tiles that have two.
    """
    is_settled, settled_size = settled or (F.lit(False), F.lit(0))
    blocks = F.greatest(F.ceil((bucket_size - settled_size) / block_rows), F.lit(1))
    settled_blocks = F.ceil(settled_size / block_rows)
    draw = F.xxhash64(member, F.lit("block"))
    own = F.when(is_settled, blocks + F.pmod(draw, settled_blocks)).otherwise(
        F.pmod(draw, blocks)
    )
    others = F.sequence(
        F.lit(0), blocks + F.when(is_settled, 0).otherwise(settled_blocks) - 1
    )
    paired = members.withColumn("own", own).withColumn("other", F.explode(others))
    tiles = paired.select(
        *members.columns,
        (F.shiftleft(F.least("own", "other"), 32) + F.greatest("own", "other")).alias(
            "tile"
        ),
        (F.col("own") > F.col("other")).alias("second_block"),
    )
    keys = [*bucket, "tile"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in _align_batches_to_groups(batches, keys):
            yield from compare(batch, starts)

    spread = tiles.repartition(get_target_parallelism(members.sparkSession), *keys)
    return spread.sortWithinPartitions(*keys).mapInArrow(run, schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recuts batches that are sorted by integer ``keys`` so that none ends within a group."""
    unfinished = None
    for batch in filter(len, batches):
        batch = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        changes = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
        starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
        if len(starts) > 1:
            yield batch[: starts[-1]], starts[:-1]
        unfinished = batch[starts[-1] :]
    if unfinished is not None:
        yield unfinished, np.zeros(1, np.int64)
