"""Helpers for running DuckDB SQL on a data directory and comparing results, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pytest import approx

from feedgauge.sources.schemas import SCHEMAS
from feedgauge.timeline import as_utc
from tests.logs import arrow_schema


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` through Arrow, which avoids starting Python workers."""
    pa_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table)


def list_parquet_files(directory: str) -> set[Path]:
    """List the Parquet files under a directory. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return pa.table(connection.sql(statement))


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries in a deterministic order, with all timestamps in UTC."""
    rows = [
        {
            name: as_utc(cell) if isinstance(cell, datetime) else cell
            for name, cell in row.items()
        }
        for row in _to_arrow(result).to_pylist()
    ]
    return sorted(rows, key=_row_sort_key)


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in records(result)]


def assert_rows(actual: DataFrame, expected: dict[tuple, tuple]) -> None:
    """Assert that there is exactly one row per key, made up of the key followed by its values."""
    rows = to_tuples(actual)
    key_length = len(next(iter(expected)))
    expected_approx = {
        key: approx(values, abs=1e-9) for key, values in expected.items()
    }
    assert {row[:key_length]: row[key_length:] for row in rows} == expected_approx
    assert len(rows) == len(expected)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same schema and rows, within floating-point tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = records(actual)
    expected_rows = records(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _cells_match(name, row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _row_sort_key(row: dict) -> list:
    cells = sorted(row.values(), key=lambda cell: isinstance(cell, float))
    return [
        (type(cell).__name__, repr(cell) if cell is None else cell) for cell in cells
    ]


def _cells_match(column: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        # P-values can be arbitrarily small, so compare them with relative tolerance only.
        return math.isclose(
            actual, expected, rel_tol=1e-8, abs_tol=0 if column == "p_value" else 1e-9
        )
    return actual == expected
