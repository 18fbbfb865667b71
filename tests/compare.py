"""Helpers for comparing results with their reference SQL or each other, ignoring row order."""

import io
import math
from collections.abc import Callable
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartflow.statements import build_statement
from tests.shop import TABLE_SCHEMAS

Result = DataFrame | pa.Table


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the recorded tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def run_statement(data_dir: str, name: str) -> pa.Table:
    """Run a named SQL statement and return its result."""
    return run_sql(data_dir, build_statement(name))


def _to_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_pylist(column: pa.ChunkedArray) -> list:
    is_timestamp = pa.types.is_timestamp(column.type)
    return (column.cast(pa.timestamp("us")) if is_timestamp else column).to_pylist()


def to_sorted_rows(result: Result) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps as naive UTC datetimes."""
    return sorted(zip(*map(_to_pylist, _to_arrow(result).columns)), key=_sort_key)


def to_records(result: Result) -> list[dict]:
    """Return the rows as dictionaries."""
    names = result.schema.names
    return [dict(zip(names, row)) for row in to_sorted_rows(result)]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return (
        non_floats,
        [math.inf if math.isnan(value) else value for value in floats],
        _null_mask(row),
    )


def _null_mask(row: tuple) -> list[bool]:
    return [value is None for value in row]


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows(actual: Result, expected: list[tuple], tolerance: float = 1e-9) -> None:
    """Assert that a result has exactly the expected rows, in any order."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(*pair, tolerance) for pair in pairs
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return the name and type of each column, ignoring timestamp units and time zones."""
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_results_equal(actual: Result, expected: Result) -> None:
    """Assert that two results have the same column names, types and rows."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert column_types(actual_table) == column_types(expected_table), (
        actual_table.schema,
        expected_table.schema,
    )
    assert_rows(actual_table, to_sorted_rows(expected_table))


def get_stage_task_counts(spark: SparkSession, job: Callable[[], object]) -> list[int]:
    """Run ``job`` and return the completed task count of each stage it submits from any thread."""
    context = spark.sparkContext
    tracker = context.statusTracker()

    def run_marker_stage() -> int:
        spark.range(1, numPartitions=1).collect()
        context._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)

    start_marker_id = run_marker_stage()
    job()
    stages = map(tracker.getStageInfo, range(start_marker_id + 1, run_marker_stage()))
    return [stage.numCompletedTasks for stage in stages if stage]


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
