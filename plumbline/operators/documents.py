"""Nesting dashboard datasets into JSON documents that a web page can load."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.aggregates import collect_ordered_list
from plumbline.operators.ordering import (
    compute_block_offsets,
    assign_block_ordinals,
    with_rank_from_offsets,
)
from plumbline.operators.relational import lookup_join, union_by_name

ITEMS_PER_FRAGMENT = 2_000
# The columns that tell documents apart. They also open each document, as its first members.
DOCUMENT_KEY = ("scope", "project")


@dataclass(frozen=True)
class DocumentSection:
    """A dataset within the documents: its rows, and the columns that put a project's in order.

    Without ``order`` it has one row per project, and shows as an object instead of a list.
    """

    rows: DataFrame
    order: tuple[str, ...] = ()


def build_json_documents(
    scope: str,
    projects: DataFrame,
    sections: Mapping[str, DocumentSection],
    fragment_items: int = ITEMS_PER_FRAGMENT,
) -> DataFrame:
    """One JSON document for each of ``projects``, with a member for each of ``sections``.

    A document is its ``fragment`` texts joined in order of ``fragment_no``. It is the same at every size
    and nothing is cut off, yet no row and no task holds more than ``fragment_items`` of its rows.
    """
    ends = projects.select(
        "project", F.lit(len(sections)).alias("place"), F.lit("").alias("json")
    ).distinct()
    items = union_by_name(
        _serialize_section_items(*section, place)
        for place, section in enumerate(sections.items())
    )
    items = union_by_name(
        [lookup_join(items, ends.select("project"), ["project"], "left_semi"), ends]
    )
    order = [
        "place",
        *(f"{name}_order" for name, section in sections.items() if section.order),
    ]
    counted = assign_block_ordinals(items, ["project"], order)
    offsets = compute_block_offsets(counted, ["project"], section="place")
    numbered = with_rank_from_offsets(counted, offsets, ["project", "place"], "item_no")
    numbered = numbered.withColumn("scope", F.lit(scope))

    places = range(len(sections) + 1)
    joints = F.lit(
        [
            _build_section_separator(sections, before, place)
            for before in [-1, *places]
            for place in places
        ]
    )
    place_before = F.expr(
        "if(item_no = first_rank, coalesce(section_before, -1), place)"
    )
    joint = joints[(place_before + 1) * len(places) + F.col("place")]
    opening = F.when(
        F.col("item_no") == 1, F.rtrim(F.to_json(F.struct(*DOCUMENT_KEY)), F.lit("}"))
    )
    fragment_no = F.expr(f"(item_no - 1) div {fragment_items:d} + 1").alias(
        "fragment_no"
    )
    texts = collect_ordered_list(F.concat_ws("", opening, joint, "json"), ["item_no"])
    return numbered.groupBy(*DOCUMENT_KEY, fragment_no).agg(
        F.array_join(texts, "").alias("fragment")
    )


def _serialize_section_items(
    name: str, section: DocumentSection, place: int
) -> DataFrame:
    fields = [column for column in section.rows.columns if column != "project"]
    text = F.to_json(
        F.struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    order = [F.struct(*section.order).alias(f"{name}_order")] if section.order else []
    return section.rows.select(
        "project", F.lit(place).alias("place"), text.alias("json"), *order
    )


def _build_section_separator(
    sections: Mapping[str, DocumentSection], before: int, place: int
) -> str:
    """What stands between an item of section number ``before`` and the next, of section ``place``.

    The document's start counts as section -1, and its end as the section after the last.
    """
    if before >= place:
        return ","
    members = [
        (f",{json.dumps(name)}:", bool(section.order))
        for name, section in sections.items()
    ]
    closing = "]" if before >= 0 and members[before][1] else ""
    skipped = "".join(
        key + ("[]" if is_list else "null")
        for key, is_list in members[before + 1 : place]
    )
    key, is_list = members[place] if place < len(members) else ("}", False)
    return closing + skipped + key + ("[" if is_list else "")
