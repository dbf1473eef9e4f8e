"""Test helpers for reading and comparing results, inspecting query plans and running reference SQL in DuckDB."""

import csv
import math
import os
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return conn


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and float rounding error."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, *, may_be_empty: bool = False
) -> None:
    """Assert that a job's result has the same schema and rows as its reference query.

    The query must return at least one row unless ``may_be_empty`` is set.
    """
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        assert [(name, _SQL_TYPES[dtype]) for name, dtype in result.dtypes] == list(
            zip(expected.columns, map(str, expected.types))
        )
        rows = expected.fetchall()
        assert (
            rows or may_be_empty
        ), "the statement gives no rows, so the comparison shows nothing"
        assert_rows_equal(result, rows)


def read_csv_files(directory: Path | str) -> tuple[list[str], list[list[str]]]:
    """Read a CSV output directory without Spark and return its header and records. All headers must match."""
    headers, records = [], []
    for path in sorted(Path(directory).rglob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.append(header)
        records += rows
    assert headers and all(header == headers[0] for header in headers)
    return headers[0], records


def read_rejects(output_dir: str, name: str, *columns: str) -> list[tuple]:
    """Return the given columns of a job's rejected rows as sorted tuples."""
    return sorted(
        tuple(row[column] for column in columns)
        for row in read_parquet_rows(f"{output_dir}/rejected/{name}")
    )


def read_parquet_rows(path: Path | str) -> list[dict]:
    """Read a Parquet table as a list of dicts without Spark."""
    return pq.read_table(path).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` via the JVM, since capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_plan_scalable(plan: str) -> None:
    """Assert that the plan has no Cartesian or nested loop joins, unpartitioned windows or row-at-a-time Python UDFs."""
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    )


def get_shuffle_keys(plan: str) -> list[tuple[str, ...]]:
    """Return the key columns of each hash-partitioned shuffle in the plan."""
    return [
        tuple(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        [value is None for value in row],
        non_floats,
        [float(f"{value:.9g}") for value in row if isinstance(value, float)],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
