"""Parquet readers for the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from peerlift.config import DateRange
from peerlift.operators.frames import (
    conform_to_schema,
    filter_by_period,
    require_columns,
    get_ride_schema,
)
from peerlift.schemas import MONTH_COL, REQUIRED_RIDE_COLUMNS, RIDES_BY_MONTH
from peerlift.sources.updates import RewritableTable


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read the columns of `schema` with their declared types, ignoring whitespace around source column names.

    Spark silently fills a misspelled column with nulls, so the source column names are validated first.
    All columns must be present unless `required` specifies a subset.
    """
    return _read_columns(
        spark, path, spark.read.parquet(path).columns, schema, required
    )


def read_rides(
    spark: SparkSession,
    path: str,
    period: DateRange | None = None,
    required: Iterable[str] = REQUIRED_RIDE_COLUMNS,
) -> DataFrame:
    """Read the ride log from plain Parquet or a corrected `RewritableTable`, optionally filtered to `period`.

    A log partitioned by month retains its partition column so later `filter_by_period` calls can prune partitions.
    """
    corrected_table = RewritableTable(spark, path, RIDES_BY_MONTH, MONTH_COL)
    if corrected_table.exists():
        rides_df = corrected_table.read()
    else:
        columns = spark.read.parquet(path).columns
        rides_df = _read_columns(
            spark, path, columns, get_ride_schema(columns), required
        )
    return rides_df if period is None else filter_by_period(rides_df, period)


def _read_columns(
    spark: SparkSession,
    path: str,
    columns: Iterable[str],
    schema: StructType,
    required: Iterable[str] | None,
) -> DataFrame:
    source_names = {name.strip(): name for name in columns}
    require_columns(source_names, schema.names if required is None else required, path)
    read_schema = StructType(
        [
            StructField(source_names[field.name], field.dataType)
            for field in schema
            if field.name in source_names
        ]
    )
    df = spark.read.schema(read_schema).parquet(path)
    return (
        df
        if df.columns == schema.names
        else conform_to_schema(df, schema, path, required=())
    )
