"""Helpers for comparing Spark results with DuckDB queries over the same files and inspecting query plans."""

import io
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from clickrefine.statements import load_sql

_TABLES = (
    "raw_events",
    "csv_lines",
    "hwm_store",
    "session_labels",
    "documents",
    "labels",
    "embeddings",
)
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in _TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows, including duplicates, match the DuckDB result.

    Floats are compared with a tolerance to allow for differences in summation order.
    """
    relation = connect(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    columns = list(zip(relation.columns, types))
    assert result_df.dtypes == columns, (result_df.dtypes, columns)

    sort_keys = [
        (name, "ascending")
        for name, dtype in sorted(columns, key=lambda column: column[1] == "double")
    ]
    actual = result_df.toArrow().sort_by(sort_keys)
    expected = relation.to_arrow_table().sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name, dtype in columns:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if dtype == "double":
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
            actual_col, expected_col = actual_col.is_null(), expected_col.is_null()
        if not actual_col.equals(expected_col):
            row_index = next(
                index
                for index in range(len(actual_col))
                if actual_col[index] != expected_col[index]
            )
            raise AssertionError(
                (
                    actual.slice(row_index, 1).to_pylist(),
                    expected.slice(row_index, 1).to_pylist(),
                )
            )


def assert_rows(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match `expected`, including duplicates, in any order."""
    assert Counter(map(tuple, result_df.collect())) == Counter(map(tuple, expected))


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(
    column: str, plans: Iterable[str], node_type: str = "Exchange"
) -> int:
    """Count the `node_type` nodes (shuffles by default) in `plans` whose input includes `column`."""
    return len(re.findall(rf"\) {node_type}\nInput .*\b{column}#", "".join(plans)))


def count_scans(path: str, plans: Iterable[str]) -> int:
    """Count the scans in `plans` that read files at or under `path`."""
    return len(re.findall(rf"Location: .*{re.escape(path)}\b", "".join(plans)))


def assert_scalable_plan(
    result_df: DataFrame, upstream_plans: Iterable[str] = ()
) -> None:
    """Assert that the plans contain no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plans = "".join([explain_plan(result_df), *upstream_plans])
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plans
    ]


def query_duckdb(data_dir: str, sql: str, **frames: pd.DataFrame) -> pd.DataFrame:
    """Run `sql` in DuckDB with the `valid` and `refined` views available and `frames` registered by name."""
    connection = connect(data_dir)
    for name, pdf in frames.items():
        connection.register(name, pdf)
    return connection.sql(f"WITH {load_sql('event_views')} FROM ({sql})").df()
