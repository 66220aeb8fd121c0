"""Test helpers for building small input tables and comparing results."""

import csv
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from offerlens.sources.tables import SCHEMAS, table_path

US = "Our company"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number: int) -> date:
    """Return the given day of January 2026. Values outside 1-31 roll over into earlier or later months."""
    return date(2025, 12, 31) + timedelta(days=number)


def at(number: int, hour: int = 0, minute: int = 0, second: float = 0) -> datetime:
    """Return a UTC timestamp on ``day(number)``."""
    return datetime(2025, 12, 31, tzinfo=UTC) + timedelta(
        days=number, hours=hour, minutes=minute, seconds=second
    )


def history(offers) -> list[tuple]:
    """Build ``offer_history`` rows from (product, day number, seller, price) tuples."""
    return [
        (
            offer_id,
            "catalog" if seller == US else "amazon",
            product,
            day(number),
            seller,
            float(price),
            at(number, 6),
        )
        for offer_id, (product, number, seller, price) in enumerate(offers, 1)
    ]


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples using the named table's schema."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def create_dataframe(spark, name: str, rows):
    """Create a DataFrame from tuples using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def create_read_counting_dataframe(spark, rows, schema: str):
    """Return a DataFrame of ``rows`` and an accumulator that is incremented each time a row is read."""
    rows_read = spark.sparkContext.accumulator(0)
    counting_rdd = spark.sparkContext.parallelize(rows, 2).map(
        lambda row: rows_read.add(1) or row
    )
    return spark.createDataFrame(counting_rdd, schema), rows_read


def read_csv(directory: Path) -> tuple[set[tuple], list[tuple]]:
    """Read the headers and rows of a directory's CSV files as an external consumer would."""
    headers, rows = set(), []
    for path in sorted(directory.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = map(tuple, csv.reader(file))
        headers.add(header)
        rows += records
    return headers, rows


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``directory``, for detecting rewrites."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def load(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB over the input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df) -> str:
    """Return a DataFrame's physical plan. If it has been collected, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame, Arrow table or sequence of rows into a deterministically sorted list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_row_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates. Floats use a relative tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ], actual.schema
    assert_same_rows(actual, expected)
    return actual.num_rows


def _row_sort_key(row: tuple) -> list:
    """Build a sort key that compares non-float values first, so rounding differences do not reorder rows."""
    exact_key = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_key = [
        float(f"{value:.9g}") if isinstance(value, float) else -math.inf
        for value in row
    ]
    return [exact_key, float_key]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected
