"""Helpers for comparing DataFrames with expected rows and with the results of the library's SQL statements."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schema import EVENT_FIELDS
from tillhouse.session import BROADCAST_BYTES, SLICE_ROWS, create_local_df
from tillhouse.statements import load_statement

# Force small inputs through the large-data code paths: disable broadcasts and split hot keys.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: -1,
    SLICE_ROWS: 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


class Outage(Exception):
    """A simulated failure injected by a test."""


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    return create_local_df(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def make_event(event_id: str | None, **fields: object) -> tuple:
    """Build a raw event row that defaults to a page view on 2024-03-01, with `fields` as overrides."""
    defaults = dict(
        zip(EVENT_FIELDS, (event_id, 1, 1, "page_view", 0, 0.0, 1_709_251_200_000))
    )
    return tuple((defaults | fields).values())


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamp columns to UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_dicts(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row)) for row in collect_tuples(df)]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(collect_tuples(df), columns=df.columns)


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else str(value) + type(value).__name__
        for value in row
    )
    floats = (value for value in row if isinstance(value, float))
    return non_float_key, tuple(
        (True, 0.0) if math.isnan(value) else (False, value) for value in floats
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(
        collect_tuples(expected) if isinstance(expected, DataFrame) else expected,
        key=_sort_key,
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def read_valid_events(data_dir: str, *required_columns: str) -> pd.DataFrame:
    """Read raw events with a non-null ID, timestamp and `required_columns`, adding their date, week and category."""
    predicate = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    return run_duckdb_sql(
        f"SELECT * EXCLUDE (moment) FROM ({load_statement('shop_events')}) WHERE {predicate}",
        data_dir,
    ).to_pandas()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual_df` has the same column names, types and rows as the SQL result."""
    actual = actual_df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"found {get_dtypes(actual)}, expected {get_dtypes(expected)}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def assert_matches_named_sql(
    actual_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    assert_matches_sql(actual_df, load_statement(statement_name), data_dir)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing(target: object, method: str, after: bool = False) -> Iterator[None]:
    """Patch a method to raise `Outage` inside a ``with`` block. If `after` is true, call the original method first."""
    original = getattr(target, method)

    def raise_outage(*args: object, **kwargs: object) -> None:
        if after:
            original(*args, **kwargs)
        raise Outage(method)

    with mock.patch.object(target, method, raise_outage):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
