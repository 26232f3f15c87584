"""List files on the planning share and parse selected workbooks into a table of cells.

A share is either a directory tree or a Parquet table of its files (a packed share). Both load as a DataFrame
with ``file_path`` and ``modified_at``, so jobs can filter by name before opening any files.
Directories are listed on the executors because Spark's file source skips empty files, and an empty
latest report must be detected rather than ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import batched
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plumbline.functions.paths import extract_project
from plumbline.runtime import get_target_parallelism, materialize
from plumbline.sources import xlsx
from plumbline.sources.folders import Folder
from plumbline.sources.inputs import INPUT_SCHEMAS, build_file_stream_reader

# Pickle the xlsx module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_file": pa.bool_(),
    }
)
_CELL_COLUMNS = {
    "sheet_no": pa.int32(),
    "sheet": pa.string(),
    "row_no": pa.int64(),
    "col_no": pa.int32(),
    "cell_type": pa.string(),
    "cell_value": pa.string(),
}
_CELLS_PER_BATCH = 50_000


def open_share(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root``, or read it as a packed share if it ends in ``.parquet``."""
    if str(root).rstrip("/").endswith(".parquet"):
        return spark.read.schema(INPUT_SCHEMAS["workbook_files"]).parquet(str(root))
    return _list_folder(spark, root)


def stream_share(
    spark: SparkSession, root: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the files that land under ``root``, using the schema of a packed share.

    Spark's file source reads each path once and skips empty files, so move files in only when fully written.
    """
    prefix = unquote(urlsplit(Folder(spark, root).uri()).path).rstrip("/")
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = build_file_stream_reader(spark, schema, files_per_batch).option(
        "recursiveFileLookup", True
    )
    absolute_path = F.regexp_replace("path", "^[^/]*:(//[^/]*)?", "")
    return reader.load(str(root), "binaryFile").select(
        F.substr(absolute_path, F.lit(len(prefix) + 2)).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").alias("file_bytes"),
    )


def read_workbooks(
    share_df: DataFrame, selected_df: DataFrame | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty cell of the files in ``share_df``, limited to ``selected_df`` if given.

    Each row includes its file's ``project`` and ``file_path``, plus the passthrough string columns in ``carry``.
    A file that cannot be parsed as a workbook yields a single row with ``problem`` set and null cell columns.
    Storage errors fail the task so that Spark retries it.
    """
    spark = share_df.sparkSession
    metadata_cols = ["project", "file_path", *carry]
    schema = pa.schema(
        {**dict.fromkeys([*metadata_cols, "problem"], pa.string()), **_CELL_COLUMNS}
    )
    is_packed = "file_bytes" in share_df.columns

    def extract_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(FileSystem.from_uri)

        def read_bytes(file: dict) -> bytes:
            if is_packed:
                return file["file_bytes"] or b""
            fs, base_path = get_filesystem(file["share_uri"])
            with fs.open_input_file(f"{base_path}/{file['file_path']}") as stream:
                return stream.read()

        def to_record_batches(cells: Iterable[tuple]) -> list[pa.RecordBatch]:
            chunks = batched(cells, _CELLS_PER_BATCH)
            return [
                pa.record_batch(list(zip(*chunk)), schema=pa.schema(_CELL_COLUMNS))
                for chunk in chunks
            ]

        for file in (file for batch in batches for file in batch.to_pylist()):
            cell_batches, error = xlsx.read_cells(read_bytes(file), to_record_batches)
            metadata_values = [
                pa.scalar(value, pa.string())
                for value in (*map(file.get, metadata_cols), error)
            ]
            for cell_batch in (
                to_record_batches([(None,) * len(_CELL_COLUMNS)])
                if error
                else cell_batches
            ):
                metadata_arrays = (
                    pa.repeat(value, len(cell_batch)) for value in metadata_values
                )
                yield pa.record_batch(
                    [*metadata_arrays, *cell_batch.columns], schema=schema
                )

    files_df = share_df.withColumn("project", extract_project("file_path"))
    files_df = files_df.select(
        *metadata_cols, "file_bytes" if is_packed else "share_uri"
    )
    if selected_df is not None:
        files_df = files_df.join(
            selected_df.select("file_path"), "file_path", "left_semi"
        )
    # Parsing costs far more than the input size suggests, so repartition across all cores. Skip this
    # when a packed table already has enough part files, to avoid shuffling the workbook bytes.
    if (
        not is_packed
        or len(share_df.inputFiles()) < spark.sparkContext.defaultParallelism
    ):
        files_df = files_df.repartition(get_target_parallelism(spark), "file_path")
    return files_df.mapInArrow(extract_cells, from_arrow_schema(schema))


def _list_folder(spark: SparkSession, root: str) -> DataFrame:
    folder = Folder(spark, root)
    if not folder.has():
        raise FileNotFoundError(f"there is no share at {root}")
    uri = folder.uri().replace("s3a://", "s3://", 1)

    def expand_directories(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base_path = FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(batch["is_file"]).cast(_LISTING_SCHEMA)
                for entry in batch.to_pylist():
                    if entry["is_file"]:
                        continue
                    selector = FileSelector(
                        f"{base_path}/{entry['file_path']}", recursive=recursive
                    )
                    file_infos = fs.get_file_info(selector)
                    columns = [
                        [
                            info.path.removeprefix(base_path).lstrip("/")
                            for info in file_infos
                        ],
                        [info.mtime for info in file_infos],
                        [info.is_file for info in file_infos],
                    ]
                    yield pa.record_batch(columns, schema=_LISTING_SCHEMA)

        partitioned_df = entries_df.repartition(
            get_target_parallelism(spark), "file_path"
        )
        return partitioned_df.mapInArrow(
            list_entries, from_arrow_schema(_LISTING_SCHEMA)
        )

    root_df = spark.sql(
        "SELECT '' AS file_path, timestamp(NULL) AS modified_at, false AS is_file"
    )
    project_dirs_df = expand_directories(
        expand_directories(root_df, recursive=False), recursive=False
    )
    files_df = (
        expand_directories(project_dirs_df, recursive=True)
        .where("is_file")
        .drop("is_file")
    )
    # The share keeps changing, so materialize the listing to give every step of a job the same snapshot.
    return materialize(files_df).withColumn("share_uri", F.lit(uri))
