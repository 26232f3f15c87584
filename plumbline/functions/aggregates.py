"""Aggregate expressions whose results do not depend on how rows are partitioned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_ordered_list(
    value: Column, order_by: Sequence[str], condition: Column | None = None
) -> Column:
    """Collect the group's values, including nulls, into an array sorted by the ``order_by`` columns."""
    entry = F.struct(*order_by, value.alias("_value"))
    return F.sort_array(
        F.collect_list(entry if condition is None else F.when(condition, entry))
    )["_value"]


def collect_lookup_map(key: Column, value: Column) -> Column:
    """Collect the group's rows into a map sorted by key, skipping null keys. Keys must be unique."""
    entries = F.collect_list(F.when(key.isNotNull(), F.struct(key, value)))
    return F.map_from_entries(F.sort_array(entries))


def counts(**conditions: str) -> list[Column]:
    """Return one ``count_if`` aggregate per SQL condition, aliased to its keyword name."""
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
