"""Utilities for validating, reshaping and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, date_add, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerlift.config import MAX_SEGMENTS, DateRange
from peerlift.functions.dates import within
from peerlift.schemas import (
    FEATURE_COLUMNS,
    MONTH_COL,
    REQUIRED_RIDE_COLUMNS,
    RIDES,
    RIDES_BY_MONTH,
)


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"Missing from {table_name}: {', '.join(missing)}")


def require_non_empty(df: DataFrame, table_name: str) -> None:
    if df.isEmpty():
        raise ValueError(f"There are no rows in {table_name}")


def normalize_columns(
    df: DataFrame, renames: Mapping[str, str] | None = None, drops: Sequence[str] = ()
) -> DataFrame:
    """Strip whitespace from the column names, then drop and rename columns."""
    trimmed_df = df.toDF(*[name.strip() for name in df.columns])
    return trimmed_df.drop(*drops).withColumnsRenamed(dict(renames or {}))


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    table_name: str,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`, ignoring whitespace around column names.

    All columns must be present unless `required` lists a subset; missing optional columns are filled with nulls.
    """
    df = normalize_columns(df)
    existing_cols = set(df.columns)
    require_columns(
        existing_cols, schema.names if required is None else required, table_name
    )
    columns = [
        col(name) if name in existing_cols else lit(None) for name in schema.names
    ]
    return df.select(
        [
            column.cast(field.dataType).alias(field.name)
            for column, field in zip(columns, schema)
        ]
    )


def get_ride_schema(columns: Iterable[str]) -> StructType:
    """Return the ride log schema for `columns`, keeping the month column, if present, for partition pruning."""
    return RIDES_BY_MONTH if MONTH_COL in columns else RIDES


def conform_rides(rides: DataFrame) -> DataFrame:
    return conform_to_schema(
        rides, get_ride_schema(rides.columns), "the ride log", REQUIRED_RIDE_COLUMNS
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it can be eliminated."""
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_by_period(rides: DataFrame, period: DateRange) -> DataFrame:
    """Return the rides created within `period`, excluding those with a null date.

    If the ride log is partitioned by month, partitions outside the period are pruned.
    """
    if MONTH_COL in rides.columns:
        rides = rides.where(
            col(MONTH_COL).between(period.first.replace(day=1), period.last)
        )
    return rides.where(within("created_date", period))


def build_calendar(spark: SparkSession, period: DateRange, date_col: str) -> DataFrame:
    """Build a date spine with one row for each day of `period`."""
    offsets = spark.range(len(period.days()), numPartitions=1)
    return offsets.select(
        date_add(lit(period.first), col("id").cast("int")).alias(date_col)
    )


def unpivot_features(features: DataFrame, *keys: str) -> DataFrame:
    """Unpivot to long format, with one (`feature`, `value`) row per input row and feature."""
    return features.unpivot(list(keys), list(FEATURE_COLUMNS), "feature", "value")


def collect_segments(segment_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per segment, raising `ValueError` if it exceeds `MAX_SEGMENTS` rows."""
    rows = segment_df.take(MAX_SEGMENTS + 1)
    if len(rows) > MAX_SEGMENTS:
        raise ValueError(f"A segment model may have at most {MAX_SEGMENTS} segments")
    return rows
