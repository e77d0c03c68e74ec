"""Lossless CSV reading and writing, with columns resolved by header name."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from peerlift.config import BATCH_ROWS
from peerlift.operators.frames import conform_to_schema, create_empty_df, union_by_name
from peerlift.schemas import STRING

# RFC 4180 quoting, no trimming, and microsecond timestamps. An unquoted empty field is null, and a
# quoted one is an empty string. The line separator is set explicitly to preserve embedded line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory. Rows per file are capped because multiline CSV files are not splittable."""
    df.write.options(
        **CSV_OPTIONS, timestampNTZFormat=TIMESTAMP_FORMAT, maxRecordsPerFile=BATCH_ROWS
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files that share a header, regardless of column order or whitespace around column names.

    Missing `schema` columns are filled with nulls. A malformed value or mismatched header fails the job.
    The line ending is detected from the header, and line breaks in quoted values are preserved.
    """
    first_line = spark.read.text(path, lineSep="\n").first()
    if first_line is None:
        return create_empty_df(spark, schema)
    line_ending = "\r\n" if first_line["value"].endswith("\r") else "\n"
    # Spark parses `nullValue` as null even when quoted, so use a sentinel that never occurs in the data.
    options = {
        **CSV_OPTIONS,
        "lineSep": line_ending,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
    }
    header = spark.read.options(**options).csv(path).columns
    column_types = {field.name: field.dataType for field in schema}
    read_schema = StructType(
        [StructField(name, column_types.get(name.strip(), STRING)) for name in header]
    )
    df = spark.read.options(**options, mode="FAILFAST", enforceSchema=False).csv(
        path, read_schema
    )
    return conform_to_schema(df, schema, path, required=())


def union_csv(
    spark: SparkSession, paths: Iterable[str], schema: StructType
) -> DataFrame:
    """Union CSV datasets by column name, such as monthly exports with schema drift."""
    return union_by_name(
        [
            create_empty_df(spark, schema),
            *[read_csv(spark, path, schema) for path in paths],
        ]
    )
