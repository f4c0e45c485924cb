"""Helpers for building small tables and for comparing results with DuckDB."""

import math
import shutil
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gridlift.portable_sql import portable_sql
from gridlift.sources.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with each table registered as a view."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_portable_sql(data_dir, query_name):
    """Run a portable SQL query in DuckDB and return the result as a pandas DataFrame."""
    return connect_duckdb(data_dir).sql(portable_sql(query_name)).df()


def to_pandas(df, *order):
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(order), ignore_index=True) if order else pdf


def collect_sorted_rows(df):
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def _row_sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8)
    return a == b and type(a) is type(b)


def assert_same_rows(actual, expected):
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, query_name):
    expected = connect_duckdb(data_dir).sql(portable_sql(query_name))
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def assert_binomial_count(count, num_trials, probability):
    """Assert that a binomial count is within five standard deviations, plus two, of its expected value."""
    assert (
        abs(count - num_trials * probability)
        <= 5 * math.sqrt(num_trials * probability * (1 - probability)) + 2
    )


def copy_tables(source_dir, target_dir, **transforms):
    """Copy a directory of tables. Each keyword maps a table name to a function that transforms its list of rows."""
    Path(target_dir).mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        source_path = f"{source_dir}/{table}.parquet"
        target_path = f"{target_dir}/{table}.parquet"
        if table in transforms:
            source_table = pq.read_table(source_path)
            pq.write_table(
                pa.Table.from_pylist(
                    transforms[table](source_table.to_pylist()), source_table.schema
                ),
                target_path,
            )
        else:
            shutil.copyfile(source_path, target_path)
    return str(target_dir)


def get_physical_plan(df, capsys):
    """Return the DataFrame's physical plan as a string."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
