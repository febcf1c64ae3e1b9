"""Test helpers for comparing results and reading tables without Spark."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against a warehouse directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def index_by_key(df, num_key_cols=1):
    """Map each row's leading key columns to its remaining values, asserting keys are unique."""
    rows = df.collect()
    index = {
        row[:num_key_cols] if num_key_cols > 1 else row[0]: row[num_key_cols:]
        for row in rows
    }
    assert len(index) == len(rows)
    return index


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order may differ.
    """
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), name
    for name in float_cols:
        assert actual[name].null_count == expected[name].null_count, name
        np.testing.assert_allclose(actual[name], expected[name], rtol=1e-9, atol=1e-12)


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(path)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
