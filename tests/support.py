"""Helpers for writing test data, reading it without Spark, and comparing results."""

import math
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from insightmill.sources import text


def write_files(output_dir, files):
    """Write files from a mapping of relative paths to text or bytes, and return the directory path."""
    for name, content in files.items():
        path = Path(output_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(output_dir)


def collect_tuples(table):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_input_rows(data_dir, table_name):
    """Read an input Parquet table as a list of tuples."""
    return collect_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def read_output_lines(output_dir):
    """Read the lines of all Spark part files in a directory, in filename order."""
    parts = sorted(Path(output_dir.removeprefix("file:")).glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def query(data_dir, sql):
    """Run a SQL query in DuckDB with the directory's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float | list)]


def _values_match(left, right, tolerance):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match, ignoring order. Rows must be distinguishable by their non-float, non-list columns."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names and rows."""
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def detect_shuffled_scans(df):
    """Map each scan type (``plain`` or ``bucketed``) to whether any such scan is shuffled before its join."""
    plan_lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffled = {}
    for i, scan in enumerate(plan_lines):
        if "FileScan" in scan:
            ancestors = []
            depth = len(scan) - len(scan.lstrip(" :+-"))
            for line in reversed(plan_lines[:i]):
                if len(line) - len(operator := line.lstrip(" :+-")) < depth:
                    ancestors = [*ancestors, operator.split()[0]]
                    depth = len(line) - len(operator)
            pre_join_operators = takewhile(
                lambda name: "Join" not in name and "CoGroup" not in name, ancestors
            )
            scan_type = "bucketed" if "Bucketed: true" in scan else "plain"
            shuffled[scan_type] = (
                shuffled.get(scan_type, False) or "Exchange" in pre_join_operators
            )
    return shuffled


def get_shuffle_row_counts(df):
    """Execute a query and return the number of rows written by each shuffle."""

    def collect_row_counts(node):
        name = node.nodeName()
        if name.endswith("QueryStage"):
            return collect_row_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if name == "Exchange"
            else []
        )
        return node_counts + [
            count
            for i in range(node.children().size())
            for count in collect_row_counts(node.children().apply(i))
        ]

    df.collect()
    return collect_row_counts(df._jdf.queryExecution().executedPlan().executedPlan())
