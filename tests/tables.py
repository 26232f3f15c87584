"""Helpers for building input tables from inline test rows. Omitted columns default to null."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.sources.inputs import INPUT_SCHEMAS


def to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Convert ``rows`` to an Arrow table using the input schema for ``table_name``."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def to_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Convert ``rows`` to a DataFrame using the input schema for ``table_name``."""
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def lines(
    columns: str, *rows: tuple, project: str = "P", **defaults: object
) -> list[dict]:
    """Build row dicts for a project, keyed by the space-separated ``columns``, with ``row_no`` starting at 1."""
    return [
        {
            "project": project,
            "row_no": row_no,
            **defaults,
            **dict(zip(columns.split(), row)),
        }
        for row_no, row in enumerate(rows, start=1)
    ]


def append_input_file(folder: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append ``rows`` to the input table ``table_name`` as a new Parquet file."""
    table_path = Path(folder) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows), table_path / f"{uuid.uuid4().hex}.parquet"
    )


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write each input table as two files and return the folder path. Tables not in ``tables`` are empty."""
    for table_name in INPUT_SCHEMAS:
        rows = tables.get(table_name, [])
        append_input_file(folder, table_name, rows[1::2])
        append_input_file(folder, table_name, rows[::2][::-1])
    return str(folder)
