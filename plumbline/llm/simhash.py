"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to generate candidates.

Each fingerprint is split into three segments. Segments within Hamming distance 2 share a Golay key.
If two fingerprints differ in at most 4 bits, the pigeonhole principle leaves two cases:

- one segment matches exactly, and one of the other two differs in at most 2 bits; or
- every segment differs, so none differs in more than 2 bits.

Fingerprints are therefore shuffled by each exact segment and by each pair of Golay keys of the first two
segments, giving about 31 shuffle keys (*routes*) per fingerprint. Within a route, they are joined on the
Golay keys of the remaining segments and their Hamming distance is verified. There are no false negatives,
and two unrelated fingerprints are compared with a probability of about one in three million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plumbline.llm.buckets import compare_in_tiles
from plumbline.llm.components import EDGE_SCHEMA, DisjointSets, connected_components
from plumbline.llm.golay import INDEX_BITS, NO_KEY, find_nearby_codewords
from plumbline.llm.tasks import document_key, map_texts, text_pieces
from plumbline.operators.relational import lookup_join
from plumbline.runtime import get_target_parallelism, materialize

SHINGLE_SEED = 42
GREATEST_DISTANCE = 4
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# A route's high bits store its kind: the index of its exact segment, or this value for a Golay key pair.
_FUZZY_PAIR = len(_SEGMENTS)
_KIND_SHIFT = 2 * INDEX_BITS
_SIZE_SAMPLES_PER_BLOCK = 256


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching settings. ``block_rows`` limits work per task without affecting results."""

    shingle_words: int = 4
    max_distance: int = 4
    block_rows: int = 65_536

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= GREATEST_DISTANCE:
            raise ValueError(
                f"shingles need a word, and distances go from 0 to {GREATEST_DISTANCE} bits"
            )

    def fingerprint(self, text: str) -> int:
        """Return the SimHash as a signed integer: the bitwise majority of the shingles' XXH64 hashes.

        Only A-Z are lowercased, and words are split on ASCII whitespace only. A text shorter than one
        shingle is treated as a single shingle, and a text with no words has fingerprint zero.
        """
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for shingles in self._shingles(text):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint32)
            )
            num_shingles += len(hashes)
        return int(np.packbits(bit_counts > num_shingles // 2).view(np.int64)[0])

    def _shingles(self, text: str) -> Iterator[Iterable[bytes]]:
        """Yield all shingles chunk by chunk, carrying trailing words over to the next chunk."""
        words, num_words = [], 0
        for chunk in text_pieces(text):
            new_words = chunk.encode().lower().split()
            words, num_words = words[
                max(len(words) + 1 - self.shingle_words, 0) :
            ] + new_words, num_words + len(new_words)
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(self.shingle_words))),
            )
        if 0 < num_words < self.shingle_words:
            yield [b" ".join(words)]


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component. Null and empty texts have fingerprint
    zero and are matched like any other text. Duplicate rows are preserved. Rows with a null id are matched
    too, but ``component_id`` is null if no member has an id. Very large texts are processed in chunks
    without truncation. Empty input produces empty output.
    """
    members = materialize(
        _assign_groups(docs, config).select("document.doc_id", "fingerprint", "group")
    )
    component_ids = materialize(
        members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the smallest id, nulls last.

    Ties between rows with the same id and text are broken deterministically by a hash of their other
    columns. The fingerprints alone determine which documents are dropped and which are kept but have
    multiple copies. Full rows are compared only for the latter.
    """
    sort_key = F.struct(F.isnull("document.doc_id"), "document")
    members = (
        _assign_groups(docs, config)
        .groupBy("group", "document")
        .agg(F.count("*").alias("copies"))
    )
    members = materialize(members)
    representatives = members.groupBy("group").agg(
        F.min_by("document", sort_key).alias("keeper"), F.sum("copies")
    )
    duplicates = lookup_join(
        members,
        representatives.toDF("group", "keeper", "rows").filter("rows > 1"),
        ["group"],
    )
    flagged = duplicates.selectExpr("document", "document = keeper AS stays", "copies")
    flagged = materialize(flagged.filter("copies > 1 OR NOT stays"))

    keyed_rows = docs.select(
        document_key(docs).alias("document"), F.struct("*").alias("row")
    )
    deduplicated = keyed_rows.join(flagged, "document", "left_anti")
    tied_keys = flagged.filter("stays")
    if not tied_keys.isEmpty():
        first_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            keyed_rows.join(tied_keys, "document", "left_semi")
            .groupBy("document")
            .agg(first_row)
        )
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``node``, ``parent``) connecting distinct ``fingerprint`` values within ``max_distance``.

    Each task runs union-find on its matching pairs and emits a spanning forest instead of every pair.
    Route sizes only affect how work is partitioned, so they are estimated from a sample of fingerprints.
    """
    schema = "route int, fingerprint bigint"
    sample_interval = max(1, config.block_rows // _SIZE_SAMPLES_PER_BLOCK)
    sampled = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), sample_interval) == 0
    ).mapInArrow(_route_fingerprints, schema)
    route_sizes = sampled.groupBy("route").agg(
        (F.count("*") * sample_interval).alias("size")
    )
    skewed_routes = materialize(route_sizes.filter(F.col("size") > config.block_rows))
    routed = fingerprints.mapInArrow(_route_fingerprints, schema).join(
        skewed_routes, "route", "left"
    )
    link_fn = partial(_link_close_fingerprints, config.max_distance)
    size = F.col("size")
    return compare_in_tiles(
        routed, ["route"], "fingerprint", size, config.block_rows, link_fn, EDGE_SCHEMA
    )


def _assign_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``group``, searching distinct fingerprints only."""

    def compute_fingerprints(texts: list[str]) -> list[list[int]]:
        return [[config.fingerprint(text) for text in texts]]

    key = document_key(docs).alias("document")
    fingerprints = materialize(
        map_texts(docs, compute_fingerprints, "fingerprint bigint", key)
    )
    # Each fingerprint fans out to many routes, so use more partitions than the input size suggests.
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(get_target_parallelism(docs.sparkSession))
    )
    roots = connected_components(link_fingerprints(distinct, config))
    with_roots = fingerprints.join(roots, F.col("fingerprint") == F.col("node"), "left")
    return with_roots.select(
        "document", "fingerprint", F.coalesce("root", "fingerprint").alias("group")
    )


def _extract_segment(fingerprints: np.ndarray, number: int) -> np.ndarray:
    offset, width = _SEGMENTS[number]
    return (fingerprints >> offset) & ((1 << width) - 1)


def _route_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(
        kind: int, values: np.ndarray, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        routes = (kind << _KIND_SHIFT | values).astype(np.int32)
        return pa.record_batch({"route": routes, "fingerprint": fingerprints})

    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for segment in range(len(_SEGMENTS)):
            yield build_batch(
                segment, _extract_segment(fingerprints, segment), fingerprints
            )
        first, second = (
            find_nearby_codewords(_extract_segment(fingerprints, segment))
            for segment in (0, 1)
        )
        rows, left, right = np.nonzero(
            (first != NO_KEY)[:, :, None] & (second != NO_KEY)[:, None, :]
        )
        yield build_batch(
            _FUZZY_PAIR,
            first[rows, left] << INDEX_BITS | second[rows, right],
            fingerprints[rows],
        )


def _link_close_fingerprints(
    max_distance: int, tiles: pa.RecordBatch, starts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Union the matching fingerprints under each key, skipping pairs that are already in the same set.

    A large near-duplicate cluster merges in a few steps, so its cost is roughly linear rather than quadratic.
    """
    keys, rows = _generate_candidate_keys(tiles, starts)
    fingerprints, members = np.unique(
        tiles["fingerprint"].to_numpy(), return_inverse=True
    )
    sets = DisjointSets(len(fingerprints))
    members = members[rows]
    while len(keys):
        order = np.lexsort([sets.roots(members), keys])
        keys, members = keys[order], members[order]
        is_pending = np.isin(
            keys,
            _scan_candidates(
                keys, members, fingerprints[members].view(np.uint64), sets, max_distance
            ),
        )
        keys = keys[is_pending]
        members = members[is_pending]
    yield sets.links(fingerprints)


def _scan_candidates(
    keys: np.ndarray,
    members: np.ndarray,
    fingerprints: np.ndarray,
    sets: DisjointSets,
    max_distance: int,
) -> np.ndarray:
    """Compare each row with same-key rows in later sets. Rows must be sorted by key and set.

    The scan stops early once most of the current pairs have already been merged into the same set.
    Return the unfinished keys so that the caller can sort them again and resume.
    """
    key_ends = _find_run_ends(keys)
    left = np.arange(len(keys))
    right = np.minimum(_find_run_ends(sets.roots(members)), key_ends)
    for step in count(1):
        is_active = right < key_ends[left]
        left, right = left[is_active], right[is_active]
        if not len(left):
            break
        if (
            step.bit_count() == 1
            and np.mean(sets.roots(members[left]) == sets.roots(members[right])) > 0.5
        ):
            break
        matches = np.flatnonzero(
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        sets.unite(members[left[matches]], members[right[matches]])
        right += 1
    return keys[left]


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal values."""
    ends = np.append(np.flatnonzero(np.diff(values)) + 1, len(values))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _generate_candidate_keys(
    tiles: pa.RecordBatch, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return join keys and their row indices, keyed by tile and each Golay key of the segments not in the route."""
    tile_sizes = np.diff(starts, append=len(tiles))
    tile_ids = np.repeat(np.arange(len(starts)), tile_sizes)
    fingerprints = tiles["fingerprint"].to_numpy()
    kinds = tiles["route"].to_numpy() >> _KIND_SHIFT
    keys, row_indices = [], []
    for segment in range(len(_SEGMENTS)):
        is_join_segment = np.where(
            kinds == _FUZZY_PAIR, segment == len(_SEGMENTS) - 1, kinds != segment
        )
        rows = np.flatnonzero(is_join_segment & (tile_sizes[tile_ids] > 1))
        codewords = find_nearby_codewords(_extract_segment(fingerprints[rows], segment))
        rows = np.repeat(rows, np.count_nonzero(codewords != NO_KEY, axis=1))
        keys.append(
            (tile_ids[rows] * len(_SEGMENTS) + segment) << INDEX_BITS
            | codewords[codewords != NO_KEY]
        )
        row_indices.append(rows)
    return np.concatenate(keys), np.concatenate(row_indices)
