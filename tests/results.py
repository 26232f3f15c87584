"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.sources.inputs import INPUT_SCHEMAS


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables present in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples of Python values, with timestamps in UTC and maps as dicts."""
    return list(
        zip(
            *(
                column.to_pylist(maps_as_pydicts="strict")
                for column in _to_arrow(result).columns
            )
        )
    )


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(actual), expected)
    )
    if len(actual_rows) == len(expected_rows) and all(
        map(_is_close, actual_rows, expected_rows)
    ):
        return
    actual_keys, expected_keys = (
        {_sort_key(row) for row in rows} for rows in (actual_rows, expected_rows)
    )
    unexpected = [row for row in actual_rows if _sort_key(row) not in expected_keys]
    missing = [row for row in expected_rows if _sort_key(row) not in actual_keys]
    raise AssertionError(
        f"{len(actual_rows)} rows for {len(expected_rows)} expected\n"
        f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
    )


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, folder: str | Path
) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the result of ``sql``."""
    actual_table = _to_arrow(actual)
    expected_table = run_sql(sql, folder)
    assert _normalize_fields(actual_table.schema) == _normalize_fields(
        expected_table.schema
    )
    assert_rows_equal(actual_table, collect_rows(expected_table))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_fields(fields: Iterable[pa.Field]) -> list[tuple]:
    return [(field.name, _normalize_type(field.type)) for field in fields]


def _normalize_type(data_type: pa.DataType) -> object:
    if pa.types.is_map(data_type):
        return (
            "map",
            _normalize_type(data_type.key_type),
            _normalize_type(data_type.item_type),
        )
    if pa.types.is_list(data_type):
        return "array", _normalize_type(data_type.value_type)
    if pa.types.is_struct(data_type):
        return _normalize_fields(data_type)
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(value: object) -> str:
    if isinstance(value, float):
        return f"{round(value, 9) + 0.0:.6g}"
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    if isinstance(value, dict):
        return _sort_key(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return f"[{','.join(map(_sort_key, value))}]"
    return repr(value)


def _is_close(found: object, wanted: object) -> bool:
    if found == wanted:
        return True
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _is_close(sorted(found.items()), sorted(wanted.items()))
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return False
