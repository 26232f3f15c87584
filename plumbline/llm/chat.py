"""Encode conversations as token sequences with loss masks, and decode those sequences.

Each turn's text is encoded separately and the template's markers are inserted as reserved ids, so no token
spans a marker and no input text can inject one. Literal marker strings in the text are also escaped, which
keeps the decoded text of a sequence equally unambiguous.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import add, attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.llm.bpe import BytePairCodec
from plumbline.llm.tasks import (
    WORD_SLICE_BYTES,
    BroadcastModel,
    flatten_lists,
    rows_to_batches,
    split_batches,
    sanitize_text,
)
from plumbline.runtime import get_target_parallelism, materialize

# Opening and closing markers for each role's text.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_RANGE_PREFIX = 64
# Per-turn overhead added to the role and text size, so a conversation of many empty turns also counts as large.
_TURN_BYTES = 64
_SEQUENCE_SCHEMA = "part long, is_last boolean, text string, input_ids array<int>, loss_mask array<boolean>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that start a sequence and delimit each role's turns.

    For a role not in ``roles``, the role name goes between the first two ``other_role`` markers and the text
    goes before the third. The loss mask covers the text of ``learned_roles`` turns, and also their closing
    marker if ``learn_to_stop`` is set.
    """

    opening: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    learned_roles: frozenset[str] = frozenset({"assistant"})
    learn_to_stop: bool = False

    def markers(self) -> list[str]:
        """Return all distinct markers in reserved id order."""
        role_markers = (marker for pair in self.roles.values() for marker in pair)
        return list(dict.fromkeys([self.opening, *role_markers, *self.other_role]))


class Segment(NamedTuple):
    """A marker or escaped text, and whether it is included in the loss mask."""

    spelling: str
    is_marker: bool
    is_learned: bool = False


class _EncodedTurn(NamedTuple):
    """An encoded turn. ``start`` and ``is_last`` are precomputed for large conversations and None otherwise."""

    conv_id: object
    start: int | None
    is_last: bool | None
    text: str
    ids: np.ndarray
    mask: np.ndarray


class ChatFormatter:
    """Combines a chat template with a tokenizer. Reserved marker ids start after the tokenizer's vocabulary."""

    def __init__(self, codec: BytePairCodec, template: ChatTemplate = ChatTemplate()):
        markers = template.markers()
        openers = [
            template.other_role[0],
            *(opener for opener, _ in template.roles.values()),
        ]
        if len(set(openers)) < len(openers) or any(
            len(marker) < 2 or "\\" in marker for marker in markers
        ):
            raise ValueError(
                "markers need two characters and no backslash, and each role its own opener"
            )
        if any(
            template.opening in role_markers
            for role_markers in (template.other_role, *template.roles.values())
        ):
            raise ValueError("the marker that opens a sequence may not enclose a turn")
        self.codec, self.template = codec, template
        self.reserved_ids = {
            marker: len(codec.tokens) + i for i, marker in enumerate(markers)
        }
        self._spellings = [*codec.tokens, *map(str.encode, markers)]
        self._opened_roles = {
            self.reserved_ids[pair[0]]: role for role, pair in template.roles.items()
        }
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        )
        self._unsafe = re.compile("|".join([r"\\", *marker_patterns]))

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and after the first character of each marker."""
        return self._unsafe.sub(r"\g<0>\\", text)

    def segments(self, role: str, text: str) -> list[Segment]:
        """Build the marker and text segments for a turn."""
        if role in self.template.roles:
            opener, closer = self.template.roles[role]
            header = [Segment(opener, True)]
        else:
            opener, separator, closer = self.template.other_role
            header = [
                Segment(opener, True),
                Segment(self.escape(role), False),
                Segment(separator, True),
            ]
        in_loss = role in self.template.learned_roles
        footer = Segment(closer, True, in_loss and self.template.learn_to_stop)
        return [*header, Segment(self.escape(text), False, in_loss), footer]

    def splice(
        self, turns: Sequence[Sequence[Segment]]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids and loss mask of ``turns``, and the token count of each turn.

        Prefix sums of the segment lengths locate the markers and loss spans. The mask is the prefix sum
        of a difference array with +1 at each span's start and -1 at its end.
        """
        segments = [segment for turn in turns for segment in turn]
        texts = ["" if segment.is_marker else segment.spelling for segment in segments]
        ids, lengths = flatten_lists(self.codec.encode_all(texts))
        is_marker = np.array([segment.is_marker for segment in segments])
        marker_ids = [
            self.reserved_ids[segment.spelling]
            for segment in segments
            if segment.is_marker
        ]
        ids = np.insert(ids, np.cumsum(lengths)[is_marker], marker_ids)

        offsets = np.concatenate([[0], np.cumsum(lengths + is_marker)])
        loss_indices = np.flatnonzero([segment.is_learned for segment in segments])
        deltas = np.zeros(len(ids) + 1, np.int64)
        np.add.at(deltas, offsets[loss_indices], 1)
        np.add.at(deltas, offsets[loss_indices + 1], -1)
        return (
            ids,
            np.cumsum(deltas[:-1]) > 0,
            np.diff(offsets[np.cumsum([0, *map(len, turns)])]),
        )

    def spell(self, ids: np.ndarray) -> str:
        """Decode token ids, including reserved marker ids, into text."""
        return b"".join(map(self._spellings.__getitem__, ids.tolist())).decode()

    def unescaped(self, ids: np.ndarray) -> str:
        """Decode and unescape content token ids to recover the original text."""
        return _ESCAPE_PATTERN.sub(r"\1", self.spell(ids))

    def turns(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in a sequence or one of its parts."""
        is_marker = (ids >= len(self.codec.tokens)) & (
            ids != self.reserved_ids[self.template.opening]
        )
        marker_positions = iter(np.flatnonzero(is_marker))
        for opener_pos in marker_positions:
            role = self._opened_roles.get(int(ids[opener_pos]))
            if role is None:
                separator_pos = next(marker_positions)
                role = self.unescaped(ids[opener_pos + 1 : separator_pos])
                opener_pos = separator_pos
            yield role, self.unescaped(ids[opener_pos + 1 : next(marker_positions)])


def format_conversations(
    turns_df: DataFrame,
    formatter: ChatFormatter,
    part_tokens: int = 32_768,
    task_bytes: int = 1 << 23,
) -> DataFrame:
    """Format turns as sequences (``conv_id``, ``part``, ``is_last``, ``text``, ``input_ids``, ``loss_mask``).

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn`` (nulls last),
    then role, then text, and duplicate rows are kept as separate turns. A null role or text is treated as
    empty, and rows with a null ``conv_id`` form one conversation. Empty input yields empty output.

    A conversation of any size is one logical sequence: its parts concatenated in order, with the opening
    marker only in part 0. Parts exist only to limit row size. Part n holds the complete turns that start in
    the n-th window of ``part_tokens`` tokens, so a turn is never split and most conversations have only part 0.

    Turns are shuffled once, as text, and then encoded. For a conversation larger than ``task_bytes``, token
    offsets are computed first so its parts can go to different tasks. This threshold does not affect the output.
    """
    spark = turns_df.sparkSession
    clean_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    size_bytes = F.sum(
        F.octet_length("text").cast("long") + F.octet_length("role") + _TURN_BYTES
    )
    sizes_df = clean_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        size_bytes.alias("size")
    )
    large_convs_df = materialize(sizes_df.where(F.col("size") > task_bytes))
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))

    broadcast_formatter = BroadcastModel(spark, formatter)
    offsets_df = clean_df.selectExpr(
        "*", "bigint(NULL) AS start", "boolean(NULL) AS is_last"
    )
    if not large_convs_df.isEmpty():
        large_offsets_df = _add_token_offsets(
            clean_df.join(large_convs_df, join_condition, "left_semi"),
            broadcast_formatter,
        )
        offsets_df = offsets_df.join(
            large_convs_df, join_condition, "left_anti"
        ).unionByName(large_offsets_df)
    partitioned_df = offsets_df.repartition(
        get_target_parallelism(spark), "conv_id", F.expr(f"start div {part_tokens:d}")
    )
    schema = StructType(
        [offsets_df.schema["conv_id"], *StructType.fromDDL(_SEQUENCE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            _encode_turns(batches, broadcast_formatter.get()), attrgetter("conv_id")
        )
        parts = (
            part
            for _, turns in conversations
            for part in _parts(turns, broadcast_formatter.get(), part_tokens)
        )
        return rows_to_batches(parts, arrow_schema)

    return partitioned_df.sortWithinPartitions(
        "conv_id", "start", *_turn_sort_keys()
    ).mapInArrow(build_sequences, schema)


def compute_conversation_digests(
    sequences_df: DataFrame, formatter: ChatFormatter
) -> DataFrame:
    """Decode the ids and masks from ``format_conversations`` into one audit row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` describe the unescaped text under the loss mask. All parts are decoded before the shuffle,
    and single-part conversations are also hashed there. SHA-256 is sequential, so the texts of a multi-part
    conversation stream in order through one task, which only hashes them and holds at most one batch in memory.
    """
    parts_df = sequences_df.select(
        "conv_id", "part", "is_last", "input_ids", "loss_mask"
    )
    schema = StructType(
        [parts_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    # Until a row is hashed, its digest columns hold the raw text.
    decoded_schema = StructType(
        [
            schema[0],
            *StructType.fromDDL(f"is_digested boolean, part long, {_DIGEST_SCHEMA}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    decoded_arrow_schema = to_arrow_schema(decoded_schema)
    broadcast_formatter = BroadcastModel(sequences_df.sparkSession, formatter)

    def decode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, part, is_last, ids, mask in _rows(
            split_batches(batches, "input_ids")
        ):
            decoded_part = _decode_part(ids, mask, broadcast_formatter.get())
            is_single_part = part == 0 and is_last
            yield conv_id, is_single_part, part, *(
                _digest_parts([decoded_part]) if is_single_part else decoded_part
            )

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, is_digested), rows in groupby(
            _rows(split_batches(batches, "turns_sha256")), itemgetter(0, 1)
        ):
            decoded_parts = (row[3:] for row in rows)
            yield conv_id, *(
                next(decoded_parts) if is_digested else _digest_parts(decoded_parts)
            )

    decoded_df = parts_df.mapInArrow(
        lambda batches: rows_to_batches(decode_parts(batches), decoded_arrow_schema),
        decoded_schema,
    )
    sorted_df = decoded_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(
        lambda batches: rows_to_batches(finalize_digests(batches), arrow_schema), schema
    )


def _turn_sort_keys(text_col: Column | str = "text") -> list[Column | str]:
    return [F.col("turn").asc_nulls_last(), "role", text_col]


def _add_token_offsets(
    turns_df: DataFrame, broadcast_formatter: BroadcastModel[ChatFormatter]
) -> DataFrame:
    """Add each turn's ``start`` token offset within its conversation, and an ``is_last`` flag.

    Uses a two-level prefix sum of token counts: within each range partition, then over the partition totals.
    """
    # Partition boundaries need only a prefix of the text; the sort within each partition uses the full text.
    range_keys = _turn_sort_keys(F.left("text", F.lit(_RANGE_PREFIX)))
    partitioned_df = turns_df.repartitionByRange(
        get_target_parallelism(turns_df.sparkSession), "conv_id", *range_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions("conv_id", *_turn_sort_keys())
    blocks_df = sorted_df.withColumn("block", F.spark_partition_id())
    schema = StructType(
        [*blocks_df.schema, *StructType.fromDDL("start long, size long")]
    )

    def compute_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = {}
        for batch in split_batches(batches, "text", WORD_SLICE_BYTES):
            starts = []
            sizes = broadcast_formatter.get().splice(
                _build_segments(batch, broadcast_formatter.get())
            )[2]
            for conv_id, size in zip(batch["conv_id"].to_pylist(), sizes.tolist()):
                starts.append(running_total.get(conv_id, 0))
                running_total = {conv_id: starts[-1] + size}
            yield pa.record_batch([*batch.columns, starts, sizes], schema.names)

    join_key = F.struct("conv_id", "block").alias("place")
    local_offsets_df = materialize(blocks_df.mapInArrow(compute_local_offsets, schema))
    totals_df = local_offsets_df.groupBy("conv_id", "block").agg(
        F.sum("size").alias("size")
    )
    conv_window = Window.partitionBy("conv_id")
    block_offset = (
        F.sum("size").over(conv_window.orderBy("block")) - F.col("size")
    ).alias("carry")
    block_offsets_df = materialize(
        totals_df.select(
            join_key, block_offset, F.sum("size").over(conv_window).alias("total")
        )
    )
    return (
        local_offsets_df.select("*", join_key)
        .join(block_offsets_df, "place")
        .selectExpr(
            *turns_df.columns,
            "carry + start AS start",
            "carry + start + size = total AS is_last",
        )
    )


def _build_segments(
    batch: pa.RecordBatch, formatter: ChatFormatter
) -> list[list[Segment]]:
    return list(
        map(formatter.segments, batch["role"].to_pylist(), batch["text"].to_pylist())
    )


def _encode_turns(
    batches: Iterator[pa.RecordBatch], formatter: ChatFormatter
) -> Iterator[_EncodedTurn]:
    for batch in split_batches(batches, "text", WORD_SLICE_BYTES):
        turns = _build_segments(batch, formatter)
        ids, mask, sizes = formatter.splice(turns)
        texts = ("".join(segment.spelling for segment in turn) for turn in turns)
        metadata = (batch[name].to_pylist() for name in ("conv_id", "start", "is_last"))
        split_points = np.cumsum(sizes)[:-1]
        yield from map(
            _EncodedTurn,
            *metadata,
            texts,
            np.split(ids, split_points),
            np.split(mask, split_points),
        )


def _parts(
    turns: Iterable[_EncodedTurn], formatter: ChatFormatter, part_tokens: int
) -> Iterator[tuple]:
    """Yield one row per part, given the turns of a whole conversation or of a subset of its parts."""
    marker = formatter.template.opening
    opening_turn = _EncodedTurn(
        None,
        0,
        False,
        marker,
        np.array([formatter.reserved_ids[marker]]),
        np.array([False]),
    )

    def build_row(is_last: bool) -> tuple:
        *_, texts, ids, masks = zip(*(buffer if part else [opening_turn, *buffer]))
        concatenated = (
            "".join(texts),
            np.concatenate(ids, dtype=np.int32),
            np.concatenate(masks),
        )
        return buffer[0].conv_id, part, is_last, *concatenated

    buffer, part, start = [], 0, 0
    for turn in turns:
        start = start if turn.start is None else turn.start
        if buffer and start // part_tokens != part:
            yield build_row(is_last=False)
            buffer = []
        buffer.append(turn)
        part, start = start // part_tokens, start + len(turn.ids)
    yield build_row(is_last=buffer[-1].is_last is not False)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Iterate over rows as tuples of Python values, with list columns as NumPy arrays."""

    def to_values(column: pa.Array) -> list:
        if not pa.types.is_list(column.type):
            return column.to_pylist()
        elements, lengths = flatten_lists(column)
        return np.split(elements, np.cumsum(lengths)[:-1])

    return (row for batch in batches for row in zip(*map(to_values, batch.columns)))


def _decode_part(ids: np.ndarray, mask: np.ndarray, formatter: ChatFormatter) -> tuple:
    """Return the digest column values for one part, with raw text in place of the hashes."""
    turn_texts = [f"{role}\n{text}\n" for role, text in formatter.turns(ids)]
    loss_text = formatter.unescaped(ids[mask])
    return (
        len(turn_texts),
        "".join(turn_texts),
        len(loss_text),
        loss_text,
        len(formatter.spell(ids)),
    )


def _digest_parts(decoded_parts: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = (0, 0, 0)
    for n_turns, turns_text, loss_chars, loss_text, formatted_chars in decoded_parts:
        turns_hash.update(turns_text.encode())
        loss_hash.update(loss_text.encode())
        totals = tuple(map(add, totals, (n_turns, loss_chars, formatted_chars)))
    n_turns, loss_chars, formatted_chars = totals
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
