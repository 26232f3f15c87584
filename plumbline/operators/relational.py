"""Skew-tolerant join and deduplication helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS_PER_SHUFFLE_BLOCK = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    The join uses null-safe equality. This also forces a separate shuffle on each side, even when
    ``lookup_df`` was just grouped by the same keys, which adaptive query execution needs in order
    to split a skewed key across tasks. No join hint is applied: Spark broadcasts ``lookup_df`` only
    if its size is below the session's broadcast threshold.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    )
    return joined_df.drop(*key_aliases.values())


def join_on_row_no(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` (null-safe) and ``row_no``, co-locating adjacent rows in the shuffle.

    Adjacent sheet rows share most of their text, so partitioning by individual row degrades compression as the
    partition count grows. Rows are instead shuffled in blocks of ``ROWS_PER_SHUFFLE_BLOCK`` and matched within each.
    """
    key_aliases = {key: f"_other_{key}" for key in [*keys, "row_no"]}
    conditions = [
        *(f"`{key}` <=> `{key_aliases[key]}`" for key in keys),
        f"row_no div {ROWS_PER_SHUFFLE_BLOCK} = _other_row_no div {ROWS_PER_SHUFFLE_BLOCK}",
        # Use two inequalities because Spark would add an equality predicate to the shuffle key.
        "row_no >= _other_row_no AND row_no <= _other_row_no",
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*key_aliases.values())


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``, which must be unique within each key.

    Uses an aggregation instead of a window so that partial aggregation removes duplicates before the shuffle.
    """
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    return df.groupBy(*keys).agg(
        *(F.expr(f"min_by(`{name}`, {sort_key}) AS `{name}`") for name in value_cols)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given ``schema``."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
