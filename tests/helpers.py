"""Helpers for building test inputs and asserting on results."""

import io
import json
import math
import zipfile
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluice.schemas import INPUT_TABLE_SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def business_days(start_date: str, count: int) -> list[date]:
    """Return the first ``count`` weekdays on or after ``start_date``."""
    days = (
        date.fromisoformat(start_date) + timedelta(days=n) for n in range(2 * count + 2)
    )
    return [day for day in days if day.weekday() < 5][:count]


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from a mapping of file names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from row tuples and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(
    folder: Path, base: str | None = None, **tables: Iterable[tuple]
) -> str:
    """Write all input tables as Parquet, appending the given rows to those in ``base``, if set."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        if base:
            base_table = pq.read_table(f"{base}/{name}.parquet").cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple], rel: float = 1e-9
):
    """Assert that rows match in any order, comparing floats with relative tolerance ``rel``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(*pair, rel) for pair in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    unmatched_rows = actual[len(expected) :] + expected[len(actual) :]
    assert (
        not unmatched_rows
    ), f"{len(actual)} rows, expected {len(expected)}: {unmatched_rows[0]!r:.600}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str):
    """Assert that columns and rows match a DuckDB query, which must return at least one row."""
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert result.schema.names == expected.schema.names
    assert_rows(collect_rows(result), collect_rows(expected))


def read_report(folder: Path, step: str) -> dict:
    """Load a step's JSON metrics report, searching the job's output folder recursively."""
    (path,) = Path(folder).rglob(f"*__{step}_report.json")
    return json.loads(path.read_text())


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable_plan(df: DataFrame):
    """Assert that the plan has no cross join, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        None if isinstance(value, float) else _normalize_value(value) for value in row
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _normalize_value(value):
    return value.timestamp() if isinstance(value, datetime) else value


def _values_match(actual, expected, rel: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=1e-12)
    return actual == expected
