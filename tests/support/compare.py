"""Compare Spark results with expected rows, ignoring row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wakeline.queries.sql import build_statement
from wakeline.schemas import INPUT_TABLES


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_nulls_first_key)


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def get_file_mtimes(directory: Path, pattern: str = "**/*") -> set[tuple[Path, int]]:
    """Return the path and modification time of each matching file."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in directory.glob(pattern)
        if path.is_file()
    }


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, build_statement(name))


def _exact_match_key(row: dict) -> str:
    values = (value for _, value in sorted(row.items()) if not isinstance(value, float))
    return repr([v.astimezone(UTC) if isinstance(v, datetime) else v for v in values])


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match: floats to nine significant digits, all other values exactly."""
    actual, expected = (
        sorted(
            collect_dicts(rows) if isinstance(rows, DataFrame) else rows,
            key=_exact_match_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        within_tolerance = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if isinstance(value, float)
            and isinstance(expected_row.get(name), float)
            and math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12)
        }
        assert actual_row | within_tolerance == expected_row
    assert len(actual) == len(expected)
