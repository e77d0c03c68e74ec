"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerlift.schemas import RIDES, ROSTER

# Disable automatic broadcast joins so small test tables use the same join strategy as large ones.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def at(timestamp: str | None) -> datetime | None:
    return timestamp and datetime.fromisoformat(timestamp)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_ride(
    customer_id: int | None,
    created_at: str | None,
    status: str | None = "DELIVERED",
    **overrides: object,
) -> tuple:
    """Build a ride log row. Unless overridden, it counts as one ride if delivered and is loaded at creation time."""
    defaults = {
        "order_id": 1,
        "customer_request_id": customer_id,
        "created_date": at(created_at),
        "status": status,
        "ride": int(status == "DELIVERED"),
        "loaded_at": at(created_at or "2024-01-01"),
        "note": None,
    }
    return tuple({**defaults, **overrides}.values())


def make_rides_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, RIDES)


def make_roster_df(
    spark: SparkSession, *enrollments: tuple[int | None, str | None]
) -> DataFrame:
    return make_df(
        spark,
        [(customer_id, at(joined_at)) for customer_id, joined_at in enrollments],
        ROSTER,
    )


class SimulatedFailure(Exception):
    """Raised to simulate an unexpected job failure."""


@contextmanager
def stopping(
    owner: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a method to raise if `when` is true for its arguments, and assert that the block fails with that error."""
    original = getattr(owner, method)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise SimulatedFailure("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def list_parquet_files(directory: Path | str) -> set[Path]:
    """Return all Parquet files under `directory`. File names are unique to each write."""
    return set(Path(directory).rglob("*.parquet"))


def run_sql(query: str, data_dir: str) -> list[tuple]:
    """Run `query` in DuckDB against the Parquet tables in `data_dir` and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.execute(query).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats to nine significant digits."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `result_df` has the same schema and rows as the DuckDB result of `query`."""
    actual_schema = [(name, SQL_TYPES[dtype]) for name, dtype in result_df.dtypes]
    expected_schema = [row[:2] for row in run_sql(f"DESCRIBE {query}", data_dir)]
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_same_rows(result_df, run_sql(query, data_dir))


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
