"""Write large numbers of named files directly from Spark executors.

Spark's built-in writer creates a directory per name, which the driver then commits sequentially. Here each task
renames its own files to their final paths, so the driver's work does not grow with the file count.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from plumbline.sources.folders import Folder

log = logging.getLogger(__name__)

# Writes one file's record batches, which have the given schema, to an open output stream.
Encoder = Callable[[pa.NativeFile, pa.Schema, Iterator[pa.RecordBatch]], None]
_IN_PROGRESS_DIR = "_unfinished"
_PROBE_FILE = "probe"


def text_encoder(line_sep: str, header: str | None = None) -> Encoder:
    """Return a UTF-8 encoder for an optional ``header`` and the ``line`` column. Nulls become empty lines."""
    separator = line_sep.encode()

    def encode(
        stream: pa.NativeFile, _: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> None:
        if header is not None:
            stream.write(header.encode() + separator)
        for batch in batches:
            lines = batch["line"].cast(pa.large_binary()).fill_null(b"")
            stream.write(separator.join([*lines.to_numpy(zero_copy_only=False), b""]))

    return encode


def parquet_encoder() -> Encoder:
    """Return an encoder that writes all columns as Parquet, with one row group per batch."""

    def encode(
        stream: pa.NativeFile, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> None:
        with pq.ParquetWriter(
            stream, schema, store_schema=False, write_page_checksum=True
        ) as writer:
            for batch in batches:
                writer.write_batch(batch)

    return encode


def write_from_executors(df: DataFrame, staging_path: str, encoder: Encoder) -> bool:
    """Write each row to the path in its ``file`` column, relative to the new directory ``staging_path``.

    The ``file`` column itself is not written. A file's rows must be contiguous within one partition. They are
    streamed to a temporary file that is renamed once complete, so task retries are safe. Returns False and leaves
    ``staging_path`` empty if Spark can access the storage but PyArrow cannot.
    """
    spark = df.sparkSession
    uri = Folder(spark, staging_path).uri().replace("s3a://", "s3://", 1)

    # Nested functions are serialized with the tasks, so executors do not need the package installed.
    def split_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Schema, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["file"])
            data = batch.drop_columns("file")
            run_ends = runs.run_ends.to_pylist()
            for name, start, end in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield name, data.schema, data.slice(start, end - start)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        temp_path = f"{base_path}/{_IN_PROGRESS_DIR}/{uuid.uuid4().hex}"
        for (name, schema), file_slices in groupby(
            split_by_file(batches), itemgetter(0, 1)
        ):
            with fs.open_output_stream(temp_path, compression=None) as stream:
                encoder(stream, schema, map(itemgetter(2), file_slices))
            if parent_dir := name.rpartition("/")[0]:
                fs.create_dir(f"{base_path}/{parent_dir}")
            fs.move(temp_path, f"{base_path}/{name}")
        yield from ()

    temp_dir = Folder(spark, f"{staging_path}/{_IN_PROGRESS_DIR}")
    temp_dir.write_text(_PROBE_FILE, "")
    if is_accessible := _probe_file_exists(uri):
        df.mapInArrow(write_partition, "file string").collect()
    else:
        log.warning(
            "PyArrow cannot reach %s, so Spark's slower writer makes its files",
            staging_path,
        )
    temp_dir.remove()
    return is_accessible


def _probe_file_exists(uri: str) -> bool:
    try:
        fs, base_path = FileSystem.from_uri(uri)
        return fs.get_file_info(f"{base_path}/{_IN_PROGRESS_DIR}/{_PROBE_FILE}").is_file
    except (pa.ArrowException, OSError):
        return False
