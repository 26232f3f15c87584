"""Pack documents into training sequences with best-fit decreasing, splitting only oversized documents.

``chunk_documents`` splits documents into pieces, ``pack_pieces`` assigns each piece a sequence and an offset,
and ``assemble_sequences`` concatenates their token ids. Packing is global rather than per partition, but only
a histogram of piece lengths is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.functions.aggregates import collect_ordered_list
from plumbline.llm.best_fit import best_fit_decreasing
from plumbline.llm.tasks import (
    WORD_SLICE_BYTES,
    BroadcastModel,
    enumerate_groups,
    split_batches,
    sanitize_text,
)
from plumbline.llm.wordwise import PACKED_ID, WordLevelCachingTokenizer
from plumbline.operators.ordering import with_rank
from plumbline.runtime import materialize

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """The maximum sequence length in tokens, and the EOS token id appended to every document."""

    capacity: int = 1_024
    closing_id: int = 2

    def __post_init__(self) -> None:
        if self.capacity < 1:
            raise ValueError("a sequence must hold at least one token")


def chunk_documents(
    docs: DataFrame,
    tokenizer: WordLevelCachingTokenizer,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and split documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by the EOS id, stored as little-endian uint32. Only
    documents longer than a sequence are split; the first piece may be shorter and the rest are full length.
    Null or empty text yields just the EOS id. Null ids and duplicate rows get no special handling. Empty
    input returns no rows. No shuffle is needed.
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    schema = StructType([texts.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    broadcast_tokenizer = BroadcastModel(docs.sparkSession, tokenizer)
    capacity = config.capacity
    eos_bytes = np.array(config.closing_id, PACKED_ID).tobytes()

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", WORD_SLICE_BYTES):
            encoded = broadcast_tokenizer.get().encode_all(batch["text"].to_pylist())
            token_counts = (
                np.fromiter(map(len, encoded), np.int64) // PACKED_ID.itemsize + 1
            )
            split_counts = (token_counts - 1) // capacity
            doc_indices, piece_indices = enumerate_groups(split_counts + 1)
            ends = (
                token_counts[doc_indices]
                - (split_counts[doc_indices] - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            offsets = np.concatenate([[0], np.cumsum(lengths)]) * PACKED_ID.itemsize
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(eos_bytes.join([*encoded, b""])),
            ]
            ids = pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers)
            yield pa.record_batch(
                [
                    batch[0].take(doc_indices),
                    piece_indices,
                    ends - lengths,
                    lengths,
                    ids,
                ],
                arrow_schema,
            )

    return texts.mapInArrow(chunk_partition, schema)


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each row of ``pieces`` a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Only ``length`` is required, and it must be between 1 and the capacity. Existing ``sequence_id`` and
    ``offset`` columns are replaced. Sequences have no gaps. Pieces of equal length are ordered by row hash,
    which mixes sources and makes the result independent of partitioning. Duplicate rows are packed separately.
    Ranks are computed in blocks, so the many full-length pieces do not skew a single task.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length").cast("bigint")
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed_df = materialize(pieces.select(F.struct("*").alias("row"), length, row_id))
    valid_length = F.when(length.between(1, config.capacity), length)
    length_counts = dict(indexed_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have from 1 to {config.capacity} tokens"
        )
    broadcast_plan = BroadcastModel(
        pieces.sparkSession, best_fit_decreasing(length_counts, config.capacity)
    )

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence_ids, offsets = broadcast_plan.get().places(
                batch["length"].to_numpy(), batch["rank"].to_numpy() - 1
            )
            yield pa.record_batch(
                {
                    "serial": batch["serial"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    hashed_df = indexed_df.select("length", F.xxhash64("row").alias("draw"), "serial")
    ranked_df = with_rank(hashed_df, ["length"], ["draw", "serial"], "rank").drop(
        "draw"
    )
    positions_df = ranked_df.mapInArrow(
        assign_positions, "serial bigint, sequence_id bigint, offset bigint"
    )
    # Use a sort-merge join: both sides have one row per piece, so neither is small enough to broadcast.
    return indexed_df.join(positions_df.hint("merge"), "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``n_tokens`` and concatenated, unpadded ``ids``.

    ``pieces`` lists each piece's source and position in order, as needed for cross-document attention masking.
    """
    piece = F.struct("doc_id", "piece", "offset", "length", "ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        collect_ordered_list(piece, ["offset"]).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
