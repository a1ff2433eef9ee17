"""Helpers for comparing query results with reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from chartcue.sources.schemas import SOURCE_SCHEMAS
from chartcue.specs import load_sql_spec


def run_sql(source_dir, query):
    """Run a DuckDB query on the Parquet tables in `source_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in SOURCE_SCHEMAS:
            path = Path(source_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(table_name)
        return conn.sql(query).to_arrow_table()


def sql_rows(source_dir, query):
    """Run a DuckDB query and return its rows as a list of tuples."""
    return _to_tuples(run_sql(source_dir, query))


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def assert_same_rows(actual, expected):
    """Assert rows match in any order, counting duplicates, with 1e-9 relative float tolerance."""
    actual = sorted(map(tuple, actual), key=_non_float_sort_key)
    expected = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in sorted(expected, key=_non_float_sort_key)
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row == expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_spec(df, source_dir, spec_name):
    """Assert a DataFrame's schema and rows match the named SQL spec. Return the row count."""
    return assert_table_matches_spec(df.toArrow(), source_dir, spec_name)


def assert_table_matches_spec(actual, source_dir, spec_name):
    """Assert an Arrow table's schema and rows match the named SQL spec. Return the row count."""
    expected = run_sql(source_dir, load_sql_spec(spec_name))
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def final_plan(df):
    """Return a DataFrame's physical plan as executed, or as planned if it has not run yet."""
    return df._jdf.queryExecution().executedPlan().toString()
