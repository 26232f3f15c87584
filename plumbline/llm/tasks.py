"""Utilities for running vectorized code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.runtime import materialize

# Vectorized code is fastest on slices that fit in CPU cache; work on distinct words benefits from larger ones.
SLICE_BYTES = 1 << 18
WORD_SLICE_BYTES = 1 << 21
MAX_SHIPPED_BYTES = 1 << 29
# Fixed overhead added to each value's length, so that slices of empty values are also bounded.
_VALUE_BYTES = 64
# Matches where ASCII whitespace follows a word, which is a safe split point for every operator.
WORD_END = re.compile(r"(?<=\S)(?=[\t-\r ])")


class BroadcastModel[T]:
    """A model that is size-checked, broadcast to executors and deserialized once per Python worker."""

    def __init__(self, spark: SparkSession, model: T):
        serialized = cloudpickle.dumps(model)
        if len(serialized) > MAX_SHIPPED_BYTES:
            raise ValueError(
                f"a model of {len(serialized)} bytes is too large to send to every executor"
            )
        self._broadcast = spark.sparkContext.broadcast({"packed": serialized})

    def get(self) -> T:
        """Return the worker-local model, including any state cached by earlier tasks."""
        cache = self._broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache.pop("packed"))
        return cache["model"]


class BoundedCache[K: (str, bytes, tuple), T](dict[K, T]):
    """Memoize a function for keys of length up to ``longest_key``. The cache is cleared when full."""

    def __init__(
        self, compute: Callable[[K], T], entries: int = 500_000, longest_key: int = 64
    ):
        self._compute = compute
        self._entries = entries
        self.longest_key = longest_key

    def __missing__(self, key: K) -> T:
        value = self._compute(key)
        if len(key) <= self.longest_key:
            if len(self) >= self._entries:
                self.clear()
            self[key] = value
        return value


def collect_model_parts(parts: DataFrame) -> pa.Table:
    """Collect model data to the driver after checking in Spark that it fits in a ``BroadcastModel``."""
    materialized = materialize(parts)
    size = (
        materialized.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0]
        or 0
    )
    if size > MAX_SHIPPED_BYTES:
        raise ValueError(
            f"a model of {size} bytes is too large to send to every executor"
        )
    return materialized.toArrow()


def sanitize_text(column: str | Column) -> Column:
    """Normalize text for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def document_key(docs: DataFrame) -> Column:
    """Return a composite key of id and text hash, which identifies documents with null or duplicate ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(sanitize_text(docs["text"])).alias("text_hash"),
    )


def slice_by_size(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into slices of about ``size`` bytes or elements, keeping values whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return slice_by_weight(
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _VALUE_BYTES, size
    )


def slice_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose ``weights`` sum to about ``size``."""
    starts = np.flatnonzero(np.diff((np.cumsum(weights) - weights) // size, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def text_pieces(
    text: str, size: int = SLICE_BYTES, boundary: re.Pattern = WORD_END
) -> Iterator[str]:
    """Split a text into chunks, each ending at the first ``boundary`` after ``size`` characters."""
    start = 0
    while len(text) - start > size and (match := boundary.search(text, start + size)):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def iter_text_chunks(
    texts: Sequence[str], size: int = SLICE_BYTES, boundary: re.Pattern = WORD_END
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield the ``text_pieces`` of ``texts`` in order, as batches of (source text indices, chunks).

    Vectorized code uses many bytes per character, so very large texts are processed in chunks. A batch
    never contains two chunks of the same text. If no text needs splitting, the input forms a single batch.
    """
    start_idx, buffer = 0, []
    for text_idx, text in enumerate(texts):
        for chunk_idx, chunk in enumerate(text_pieces(text, size, boundary)):
            if chunk_idx:
                yield start_idx + np.arange(len(buffer)), buffer
                start_idx, buffer = text_idx, []
            buffer.append(chunk)
    yield start_idx + np.arange(len(buffer)), buffer


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones by applying ``slice_by_size`` to ``column``."""
    return (
        batch[rows] for batch in batches for rows in slice_by_size(batch[column], size)
    )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of about ``SLICE_BYTES`` string characters and list elements."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += _VALUE_BYTES + sum(
            len(value) for value in row if isinstance(value, Sized)
        )
        if buffer_size >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def map_rows(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    columns: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each batch, returning the first input column and the new ``columns`` (a DDL string).

    Batches are split by the size of the second input column.
    """
    result_schema = StructType.fromDDL(columns)
    payload_col = df.columns[1]
    arrow_types = to_arrow_schema(result_schema).types
    schema = StructType([df.schema[0], *result_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, payload_col, size):
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(compute(batch), arrow_types, strict=True)
            ]
            yield pa.record_batch([batch.column(0), *results], names=schema.names)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    docs: DataFrame,
    compute: Callable[[list[str]], Sequence],
    columns: str,
    key: str | Column = "doc_id",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to lists of texts, returning ``key`` and the new ``columns`` (a DDL string) per row."""
    texts = docs.select(key, sanitize_text("text").alias("text"))
    return map_rows(
        texts, lambda batch: compute(batch["text"].to_pylist()), columns, size
    )


def apply_text_scorer(
    score: Callable[[list[str]], np.ndarray], text: str | Column
) -> Column:
    """Apply a scoring function as an Arrow UDF, so that filtering on the score needs no join or shuffle."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        slice_scores = [score(texts[rows].to_pylist()) for rows in slice_by_size(texts)]
        return pa.array(np.concatenate([np.empty(0), *slice_scores]))

    return scores(sanitize_text(text))


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the length of each list. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive group sizes, return each element's group index and zero-based position in its group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - (np.cumsum(sizes) - sizes)[groups]
