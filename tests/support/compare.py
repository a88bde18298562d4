"""Helpers for comparing query results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cohortflow.catalog import Query, get_equivalent_sql, prepend_shared_ctes
from cohortflow.sources.schemas import SCHEMAS


class DuckDBTables:
    """DuckDB views over the Parquet tables in a data directory."""

    def __init__(self, data_dir: str) -> None:
        self.connection = duckdb.connect(config={"threads": 2})
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
            )

    def arrow(self, statement: str) -> pa.Table:
        return self.connection.sql(statement).to_arrow_table()

    def rows(self, statement: str) -> list[tuple]:
        """Run a SQL statement, which may reference the shared CTEs, and return its rows."""
        return collect_rows(self.arrow(prepend_shared_ctes(statement)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def assert_matches_sql(
    result: DataFrame | pa.Table, query: Query, data_dir: str
) -> None:
    """Assert that the result's column names, types and rows match the query's equivalent SQL on ``data_dir``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = DuckDBTables(data_dir).arrow(get_equivalent_sql(query))
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def count_all_parquet_rows(output_dir: str | Path) -> int:
    """Count the rows in all Parquet files under a directory, including files outside the current table version."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(output_dir).rglob("part-*.parquet")
    )
