"""Detect benchmark items in documents, including copies with different numbers, names or units.

Items and documents are normalized to ``templates``, whose token windows are hash-joined. A sequence of matched
windows in item order is an *occurrence*. An occurrence is a match if it covers enough of the item and fills
the slots consistently: slots that share a value in the item must also share a value in the document.

Two optimizations keep the join size proportional to the inputs:

- Items with the same template and the same pattern of equal slots form a *family*, which is aligned once.
  Slot values are looked up only to identify the closest item in the family.
- Tokens are down-weighted by the number of families that share the surrounding text, and have zero weight in
  a slot-only window. A family's most frequent windows are excluded from candidate generation, as long as they
  could not reach the coverage threshold on their own. Boilerplate instructions and numeric tables therefore
  produce no candidate pairs.

Names are detected by capitalization only. If a family with names does not match, a fallback pass treats the
names in its items as plain words, which catches recased and lightly edited copies.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from plumbline.functions.aggregates import collect_ordered_list
from plumbline.llm.tasks import (
    BroadcastModel,
    document_key,
    rows_to_batches,
    matrix_to_lists,
    split_batches,
    sanitize_text,
)
from plumbline.llm.templates import FIRST_WORD_MASK, NAME, UNIT, WORD, Templates, Tokens
from plumbline.operators.relational import lookup_join
from plumbline.runtime import materialize

# Use integer weights so that results do not depend on summation order.
_FULL_WEIGHT = 1 << 30
_TOKENS_AT_A_TIME = 1 << 17
_FILTER_WORD_BITS = 20
_FILTER_BIT_SHIFTS = (20, 26, 32)
_PAIR = ["document", "family"]
# A slot's ``tie`` is the position of the first slot with the same value, or -1 if its value is unique.
_MEMBERS = """family binary, parent binary, reading int, windows array<bigint>, kinds array<int>,
    ties array<int>, values array<bigint>"""
_FAMILY_WINDOWS = """family binary, parent binary, reading int, item_tokens int, least_weight double,
    window bigint, item_position int, is_telling boolean,
    tokens array<struct<at: int, kind: int, tie: int, weight: bigint>>"""


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for matching a document to a benchmark item. They apply regardless of item length.

    A single occurrence must cover at least ``min_coverage`` of the item's total token weight, using windows of
    ``window`` tokens; a shorter item is a single window. Each name must be substituted consistently. Across all
    slots, only the fraction ``min_consistency`` must agree, since two numbers or units may be equal by chance.

    A template needs at least ``min_words`` non-slot words to avoid matching unrelated text. An item with
    fewer keeps its names as literal words and, if necessary, its numbers and units too.
    """

    window: int = 8
    min_words: int = 4
    min_coverage: float = 0.6
    min_consistency: float = 0.8


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    The output columns are ``document`` (id and text hash), ``item_id``, ``matched_tokens``, ``coverage``
    and ``changed_slots``, which is 0 for a verbatim copy. Documents and items are deduplicated, and null
    ids are treated like any other id. Texts with no tokens and empty inputs produce no matches.

    Documents are scanned once and not shuffled; large ones are processed in chunks without truncation. A
    fixed-size Bloom filter, which has no false negatives, prunes nearly all document windows before the join.
    """
    matches, members = _match_families(docs, benchmark, rules)
    return matches.join(members.select("family", "item_id", "values"), "family").select(
        "document",
        "item_id",
        "matched_tokens",
        "coverage",
        _count_changed_slots(F.col("values")),
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the match count ``n_items`` for each row of ``docs``.

    ``item_id``, ``coverage`` and ``changed_slots`` describe the item with the highest coverage. Within a family,
    the item whose slot values equal the document's is preferred, then the lowest id. For a clean document these
    columns are null, 0 and 0. See ``find_benchmark_matches`` for edge cases.
    """
    matches, members = _match_families(docs, benchmark, rules)
    min_item = F.min(F.struct("item_id", "values"))
    families = members.groupBy("family").agg(
        F.count("*").alias("n_items"), min_item.alias("first_item")
    )
    slot_values = F.filter("values", lambda _, i: F.col("kinds")[i] != WORD)
    slot_hash = F.xxhash64(slot_values).alias("filling")
    items_by_slot_hash = members.groupBy("family", slot_hash).agg(
        min_item.alias("same_item")
    )
    enriched = lookup_join(matches, families, ["family"]).withColumn(
        "filling", F.xxhash64("slots.filler")
    )
    enriched = lookup_join(enriched, items_by_slot_hash, ["family", "filling"], "left")

    closest = F.coalesce("same_item", "first_item")
    match_info = F.struct(
        closest["item_id"].alias("item_id"),
        "coverage",
        _count_changed_slots(closest["values"]),
    )
    best = F.min_by(match_info, F.struct(-F.col("coverage"), match_info)).alias("best")
    contaminated = materialize(
        enriched.groupBy("document").agg(F.sum("n_items").alias("n_items"), best)
    )
    report = docs.select(document_key(docs).alias("document")).join(
        contaminated, "document", "left"
    )
    report = report.select(
        "document.doc_id",
        F.isnotnull("best").alias("contaminated"),
        "n_items",
        "best.*",
    )
    return report.fillna(0, ["n_items", "coverage", "changed_slots"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, including duplicates and null texts."""
    contaminated = materialize(
        _match_families(docs, benchmark, rules)[0].select("document").distinct()
    )
    return docs.join(
        contaminated, document_key(docs) == contaminated["document"], "left_anti"
    )


def _match_families(
    docs: DataFrame, benchmark: DataFrame, rules: DecontaminationConfig
) -> tuple[DataFrame, ...]:
    """Return the best occurrence per ``document`` and ``family``, and the member items of each family."""
    members = materialize(_build_family_members(benchmark, rules))
    family_windows = materialize(_build_family_windows(members, rules))
    doc_windows = materialize(_build_document_windows(docs, family_windows))

    def align_candidates(candidates: DataFrame) -> DataFrame:
        candidate_windows = (
            candidates.select(*_PAIR).distinct().join(family_windows, "family")
        )
        hits = candidate_windows.join(doc_windows, ["document", "window"])
        return materialize(_select_best_occurrences(_occurrences(hits), rules))

    doc_hashes = doc_windows.select("document", "window").distinct()
    selective = family_windows.where("is_telling")
    primary = align_candidates(
        doc_hashes.join(selective.where("parent IS NULL"), "window")
    )
    parent_status = primary.selectExpr(
        "document", "family AS parent", "is_consistent AS was_consistent"
    )
    fallback_windows = selective.where("parent IS NOT NULL")
    fallback_candidates = lookup_join(
        doc_hashes, fallback_windows.select("window", "parent").distinct(), ["window"]
    )
    unmatched = fallback_candidates.join(
        parent_status.where("was_consistent"), ["document", "parent"], "left_anti"
    )
    fallback = align_candidates(
        unmatched.join(fallback_windows, ["window", "parent"])
    ).join(parent_status, ["document", "parent"], "left")
    # Tolerate inconsistent slots only if the text is otherwise a near-verbatim copy of the item.
    fallback = fallback.where(
        F.isnull("was_consistent") | (F.col("coverage") >= rules.min_consistency)
    )
    return (
        primary.union(fallback.select(primary.columns)).where("is_consistent"),
        members,
    )


def _occurrences(hits: DataFrame) -> DataFrame:
    """Group matched windows into occurrences, returning their ``tokens`` with each slot's ``filler``.

    Consecutive windows are merged into runs. Runs are sorted by document position, and those contained in
    another run are dropped. A run that does not advance through the item starts a new occurrence.
    """
    pair_window = Window.partitionBy(*_PAIR)
    offset = F.expr("position - item_position")
    run_id = F.col("item_position") - F.dense_rank().over(
        pair_window.orderBy(offset, "item_position")
    )
    filled_tokens = F.zip_with(
        "tokens", "values", lambda token, value: token.withField("filler", value)
    )
    group_cols = [*_PAIR, "parent", "item_tokens", "least_weight"]
    runs = (
        hits.withColumns({"offset": offset, "stretch": run_id})
        .groupBy(*group_cols, "offset", "stretch")
        .agg(
            F.min("item_position").alias("first"),
            F.max(F.col("item_position") + F.size("tokens")).alias("end"),
            _collect_distinct_elements(filled_tokens).alias("tokens"),
        )
    )

    run_end = F.expr("offset + end")
    doc_order = pair_window.orderBy(F.expr("offset + first"), run_end.desc(), "first")
    prev_max_end = F.max(run_end).over(
        doc_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    outer_runs = runs.withColumn(
        "is_inner", F.coalesce(run_end <= prev_max_end, F.lit(False))
    ).where("NOT is_inner")
    start_advances, end_advances = (
        F.col(bound) > F.lag(bound).over(doc_order) for bound in ("first", "end")
    )
    flagged = outer_runs.withColumn(
        "opens", F.when(start_advances & end_advances, 0).otherwise(1)
    )
    numbered = flagged.withColumn("occurrence", F.sum("opens").over(doc_order))
    return numbered.groupBy(*group_cols, "occurrence").agg(
        _collect_distinct_elements(F.col("tokens")).alias("tokens")
    )


def _select_best_occurrences(
    occurrences: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    """Select each pair's best occurrence with enough coverage, by ``is_consistent`` then ``matched_tokens``."""

    def count_conflicts(slots: Column) -> Column:
        """Count extra distinct fillers among tied slots. Names agree if their first or last words match."""

        def count_distinct_fillers(tie: Column, mask: int) -> Column:
            tied_slots = F.filter(slots, lambda slot: slot.tie == tie)
            return F.size(
                F.array_distinct(
                    F.transform(tied_slots, lambda slot: slot.filler.bitwiseAND(mask))
                )
            )

        def add_conflicts(acc: Column, tie: Column) -> Column:
            return (
                acc
                + F.least(
                    count_distinct_fillers(tie, FIRST_WORD_MASK),
                    count_distinct_fillers(tie, ~FIRST_WORD_MASK),
                )
                - 1
            )

        return F.aggregate(
            F.array_remove(F.array_distinct(slots["tie"]), -1), F.lit(0), add_conflicts
        )

    annotated = occurrences.withColumns(
        {
            "covered": F.array_distinct(
                F.transform("tokens", lambda token: token.dropFields("filler"))
            ),
            "slots": F.sort_array(F.filter("tokens", lambda token: token.kind != WORD)),
            "names": F.filter("tokens", lambda token: token.kind == NAME),
        }
    )
    slots = F.col("slots")
    weight = F.aggregate(
        "covered.weight", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    slots_agree = F.size(slots) - count_conflicts(
        slots
    ) >= rules.min_consistency * F.size(slots)
    is_consistent = (slots_agree & (count_conflicts(F.col("names")) == 0)).alias(
        "is_consistent"
    )
    best = F.max(
        F.struct(is_consistent, F.size("covered").alias("matched_tokens"), "slots")
    ).alias("best")
    return (
        annotated.where(weight >= F.col("least_weight"))
        .groupBy(*_PAIR, "parent", "item_tokens")
        .agg(best)
        .selectExpr(
            *_PAIR, "parent", "best.*", "best.matched_tokens / item_tokens AS coverage"
        )
    )


def _count_changed_slots(item_values: Column) -> Column:
    def is_changed(slot: Column) -> Column:
        diff_bits = slot.filler.bitwiseXOR(item_values[slot.at])
        return (diff_bits.bitwiseAND(FIRST_WORD_MASK) != 0) & (
            diff_bits.bitwiseAND(~FIRST_WORD_MASK) != 0
        )

    return F.size(F.array_distinct(F.filter("slots", is_changed)["at"])).alias(
        "changed_slots"
    )


def _collect_distinct_elements(lists: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(lists)))


def _build_family_members(
    benchmark: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    """Assign each distinct item to its family, and also to a fallback family if the first has name slots."""
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    schema = StructType([items.schema[0], *StructType.fromDDL(_MEMBERS)])
    arrow_schema = to_arrow_schema(schema)

    def generate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, "text"):
            tokens, item_ids = (
                Tokens.of(batch["text"].to_pylist()),
                batch["item_id"].to_pylist(),
            )
            variants = [Templates(tokens, reading) for reading in (NAME, UNIT, WORD)]
            for item_idx in np.unique(tokens.owners):
                yield from (
                    (item_ids[item_idx], *row)
                    for row in _generate_item_families(item_idx, variants, rules)
                )

    return items.mapInArrow(
        lambda batches: rows_to_batches(generate_rows(batches), arrow_schema), schema
    )


def _generate_item_families(
    item_idx: int, variants: list[Templates], rules: DecontaminationConfig
) -> Iterator[tuple]:
    parent = None
    for templates in variants:
        span = slice(
            templates.starts[item_idx],
            templates.starts[item_idx] + templates.lengths[item_idx],
        )
        reading = templates.reading
        kinds = templates.kinds[span]
        values = templates.values[span]
        has_slots = kinds.max() == NAME if reading == NAME else kinds.any()
        if reading != WORD and not (
            has_slots and np.count_nonzero(kinds == WORD) >= rules.min_words
        ):
            continue
        [(_, _, windows)] = templates.windows([min(rules.window, len(kinds))], span)
        slot_values = np.unique_all(values * (kinds != WORD))
        ties = np.where(slot_values.counts > 1, slot_values.indices, -1)[
            slot_values.inverse_indices
        ]
        family = xxh3_128_digest((parent or b"") + windows.tobytes() + ties.tobytes())
        yield family, parent, reading, windows, kinds.tolist(), ties.tolist(), values.view(
            np.int64
        )
        if reading != NAME:
            return
        parent = family


def _build_family_windows(
    members: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    """Return each family's windows with weighted ``tokens``; ``is_telling`` marks those that generate candidates."""
    families = members.drop("item_id", "values").distinct()
    windows = families.select("family", F.posexplode("windows").alias("at", "window"))
    family_counts = windows.groupBy("window").agg(
        F.count_distinct("family").alias("share")
    )
    with_counts = lookup_join(windows, family_counts, ["window"]).groupBy("family")
    with_counts = families.join(
        with_counts.agg(collect_ordered_list(F.col("share"), ["at"]).alias("shares")),
        "family",
    )
    schema = to_arrow_schema(StructType.fromDDL(_FAMILY_WINDOWS))

    def generate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, "windows"):
            for family in batch.to_pylist():
                prefix = (
                    family.pop("family"),
                    family.pop("parent"),
                    family.pop("reading"),
                    len(family["kinds"]),
                )
                yield from (
                    (*prefix, *row)
                    for row in _generate_weighted_windows(rules.min_coverage, **family)
                )

    return with_counts.mapInArrow(
        lambda batches: rows_to_batches(generate_rows(batches), schema), _FAMILY_WINDOWS
    )


def _generate_weighted_windows(
    min_coverage: float,
    windows: list[int],
    shares: list[int],
    kinds: list[int],
    ties: list[int],
) -> Iterator[tuple]:
    width = len(kinds) - len(windows) + 1
    is_slot_only = sliding_window_view(np.not_equal(kinds, WORD), width).all(axis=1)
    max_family_counts, in_slot_only_window = (
        sliding_window_view(np.pad(values, width - 1), width).max(axis=1)
        for values in (shares, is_slot_only)
    )
    weights = (~in_slot_only_window * (_FULL_WEIGHT // max_family_counts)).tolist()
    tokens = list(zip(range(len(kinds)), kinds, ties, weights))
    min_weight = min_coverage * sum(weights)

    starts_by_window = defaultdict(list)
    for pos in sorted(range(len(windows)), key=lambda pos: -shares[pos]):
        starts_by_window[windows[pos]].append(pos)
    pruned_positions, pruned_weight = set(), 0
    for window, starts in starts_by_window.items():
        new_positions = {
            start + offset for start in starts for offset in range(width)
        } - pruned_positions
        weight = pruned_weight + sum(weights[pos] for pos in new_positions)
        if not (is_selective := weight >= min_weight):
            pruned_positions |= new_positions
            pruned_weight = weight
        for start in starts:
            yield min_weight, window, start, is_selective, tokens[start : start + width]


def _build_document_windows(docs: DataFrame, family_windows: DataFrame) -> DataFrame:
    """Return the windows of each ``document`` that pass the Bloom filter, with ``position`` and ``values``."""
    widths = dict(
        family_windows.groupBy("reading").agg(F.collect_set(F.size("tokens"))).collect()
    )
    bloom = BroadcastModel(docs.sparkSession, _build_bloom_filter(family_windows))
    texts = docs.select(
        document_key(docs).alias("document"), sanitize_text("text").alias("text")
    )
    window_fields = StructType.fromDDL(
        "window bigint, position bigint, values array<bigint>"
    )
    schema = StructType([texts.schema[0], *window_fields])

    def filter_windows(
        documents: pa.Array, templates: Templates
    ) -> Iterator[pa.RecordBatch]:
        for chunk_start in range(0, len(templates.values), _TOKENS_AT_A_TIME):
            span = slice(
                chunk_start, min(chunk_start + _TOKENS_AT_A_TIME, len(templates.values))
            )
            for width, starts, hashes in templates.windows(
                widths[templates.reading], span
            ):
                if len(hit_indices := _probe_bloom_filter(bloom.get(), hashes)):
                    starts, doc_indices = (
                        starts[hit_indices],
                        templates.owners[starts[hit_indices]],
                    )
                    values = matrix_to_lists(
                        templates.values.view(np.int64)[
                            starts[:, None] + np.arange(width)
                        ]
                    )
                    doc_keys = documents.take(doc_indices)
                    positions = starts - templates.starts[doc_indices]
                    yield pa.record_batch(
                        [doc_keys, hashes[hit_indices], positions, values], schema.names
                    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            tokens = Tokens.of(batch["text"].to_pylist())
            for reading in widths:
                yield from filter_windows(batch["document"], Templates(tokens, reading))

    return texts.mapInArrow(process_partition, schema).distinct()


def _build_bloom_filter(family_windows: DataFrame) -> np.ndarray:
    """Build an 8 MiB blocked Bloom filter in which each window sets three bits of one 64-bit word."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
        for shift in _FILTER_BIT_SHIFTS
    )
    word_index = F.col("window").bitwiseAND((1 << _FILTER_WORD_BITS) - 1).alias("word")
    nonzero_words = (
        family_windows.groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << _FILTER_WORD_BITS, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes whose bits are all set in the filter."""
    words = bloom[hashes & (len(bloom) - 1)]
    indices = np.flatnonzero(words)
    for shift in _FILTER_BIT_SHIFTS:
        indices = indices[
            (words[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
        ]
    return indices
