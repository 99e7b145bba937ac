"""Compare Spark's results with DuckDB's."""

from pathlib import Path

import duckdb
import pytest


def run_sql(data_dir, query):
    """Query the tables in ``data_dir`` with DuckDB and return column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return _columns_and_sorted_rows(connection.sql(query).to_arrow_table())


def sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def read_centres(data_dir, set_name):
    centroid_rows = sql_rows(data_dir, f"FROM centroids WHERE set_name = '{set_name}'")
    return {cluster_id: (cx, cy) for _, cluster_id, cx, cy in centroid_rows}


def rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return _columns_and_sorted_rows(df.toArrow())[1]


def _columns_and_sorted_rows(table):
    def row_sort_key(row):
        return [(value is None, _sort_key(value)) for value in row]

    columns = (column.to_pylist() for column in table.columns)
    return table.column_names, sorted(zip(*columns), key=row_sort_key)


def _sort_key(value):
    return repr(value) if value is None or isinstance(value, list) else value


def assert_close(actual, expected):
    """Assert that rows match in order, allowing a small tolerance for floating-point values."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def assert_matches_sql(df, data_dir, query):
    expected_columns, expected_rows = run_sql(data_dir, query)
    assert df.columns == expected_columns
    assert_close(rows(df), expected_rows)


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
