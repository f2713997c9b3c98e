"""Helpers for comparing query results as multisets of rows, ignoring order."""

from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from docketry.cross_checks import build_statement
from docketry.sources.landing import SCHEMAS


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_cell, row)) for row in rows)


def _normalize_cell(cell: object) -> object:
    if isinstance(cell, list):
        return tuple(cell)
    return float(f"{cell:.10g}") if isinstance(cell, float) else cell


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both sides contain the same rows, including duplicates, and show sample mismatches on failure."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected, missing = (
        sorted(diff, key=repr)[:3]
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not (
        unexpected or missing
    ), f"\nunexpected: {unexpected}\nmissing:    {missing}"


def run_reference_query(
    data_dir: str, query_name: str
) -> tuple[list[str], list[tuple]]:
    """Run the named DuckDB reference query and return its columns and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(build_statement(query_name))
        return list(result.columns), result.fetchall()
