"""Individual read, cleanup and write steps, exposed as queries for validating a new data source."""

from pyspark.sql import DataFrame, SparkSession

from peerlift.config import BATCH_ROWS, RunConfig
from peerlift.functions import dates, parsing
from peerlift.operators import frames
from peerlift.plans.month_extract import month_slice_bounds
from peerlift.queries import sql
from peerlift.queries.dataset import DEFAULT_CONFIG, Dataset
from peerlift.queries.extracts import INGEST_RIDE_EXTRACT_SQL, ORDER_COLUMNS
from peerlift.schemas import (
    CUSTOMER_COL,
    ORDERS,
    REQUIRED_RIDE_COLUMNS,
    RIDES,
    ROSTER_CUSTOMER_COL,
)
from peerlift.sources.tables import ParquetTable


def scan_table(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Read the full ride log with its declared schema."""
    return Dataset(spark, folder, config).rides.select(RIDES.names)


SCAN_TABLE_SQL = "SELECT * FROM rides"


def scan_columns(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Read the customer ID and cluster label from the stored segments, pruning all other columns."""
    return Dataset(spark, folder, config).segments


SCAN_COLUMNS_SQL = f"SELECT {CUSTOMER_COL}, cluster FROM stored_segments"


def scan_date_range(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Read rides from the history start date through the run date."""
    return Dataset(spark, folder, config).history.select(RIDES.names)


SCAN_DATE_RANGE_SQL = sql.HISTORY_RIDES


def scan_trailing_window(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Read rides in the lookback window, including the run date."""
    return Dataset(spark, folder, config).population.select(RIDES.names)


SCAN_TRAILING_WINDOW_SQL = sql.WINDOW_RIDES


def scan_month_slices(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Read rides in the lookback window and add the bounds of each ride's calendar-month slice."""
    return Dataset(spark, folder, config).population.select(
        *month_slice_bounds("created_date", config.window), *ORDERS.names
    )


SCAN_MONTH_SLICES_SQL = f"""
SELECT greatest(date_trunc('month', created_date)::DATE, DATE '2024-12-11') AS slice_start,
       least(last_day(created_date), DATE '2025-02-05') AS slice_finish, {ORDER_COLUMNS}
FROM ({sql.WINDOW_RIDES})"""


def union_slices(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Read the lookback window one calendar month at a time and union the results by column name."""
    monthly_dfs = map(Dataset(spark, folder, config).rides_in, config.window.months())
    return frames.union_by_name(monthly_dfs).select(RIDES.names)


UNION_SLICES_SQL = sql.WINDOW_RIDES


def validate_table(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select the required ride columns for the lookback window. Raise if any is missing or the window is empty."""
    population_df = Dataset(spark, folder, config).population
    frames.require_non_empty(population_df, "the population")
    return population_df.select(*REQUIRED_RIDE_COLUMNS)


VALIDATE_TABLE_SQL = (
    f"SELECT {', '.join(REQUIRED_RIDE_COLUMNS)} FROM ({sql.WINDOW_RIDES})"
)


def tidy_columns(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Drop the ride log's metadata columns and rename its customer column to match the roster."""
    rides_df = Dataset(spark, folder, config).rides.select(RIDES.names)
    return frames.normalize_columns(
        rides_df,
        renames={CUSTOMER_COL: ROSTER_CUSTOMER_COL},
        drops=["loaded_at", "note"],
    )


TIDY_COLUMNS_SQL = f"SELECT order_id, {CUSTOMER_COL} AS customer_id, created_date, status, ride FROM rides"


def parse_timestamp(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse the creation timestamp of each extract row, returning null for invalid values."""
    extract_df = Dataset(spark, folder, config).extract
    return extract_df.select(
        "line_id", parsing.parse_timestamp("created_date").alias("created_date")
    )


PARSE_TIMESTAMP_SQL = f"SELECT line_id, created_date FROM ({INGEST_RIDE_EXTRACT_SQL})"


def cast_integer(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cast the customer ID of each extract row to an integer, returning null for invalid values."""
    return Dataset(spark, folder, config).extract.select(
        "line_id", parsing.parse_integer(CUSTOMER_COL).alias(CUSTOMER_COL)
    )


CAST_INTEGER_SQL = f"SELECT line_id, {CUSTOMER_COL} FROM ({INGEST_RIDE_EXTRACT_SQL})"


def to_day(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Convert each ride's creation timestamp to a calendar date."""
    return Dataset(spark, folder, config).rides.select(
        "order_id", dates.to_day("created_date").alias("day")
    )


TO_DAY_SQL = "SELECT order_id, created_date::DATE AS day FROM rides"


def format_day(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Format each ride's creation date as a yyyy-MM-dd string."""
    return Dataset(spark, folder, config).rides.select(
        "order_id", dates.format_day("created_date").alias("day")
    )


FORMAT_DAY_SQL = "SELECT order_id, strftime(created_date, '%Y-%m-%d') AS day FROM rides"


def sink_overwrite(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the previous window to the population table, overwrite it with the current one, and read it back."""
    dataset = Dataset(spark, folder, config)
    dataset.stages.population.replace(dataset.rides_in(config.earlier_window))
    return dataset.stages.population.replace(dataset.population)


SINK_OVERWRITE_SQL = sql.WINDOW_RIDES


def sink_batched(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the ride history in files of at most 100,000 rows and read it back. Skip the write if it is empty."""
    dataset = Dataset(spark, folder, config)
    table = ParquetTable(
        spark, dataset.output, "history_rides", RIDES, rows_per_file=BATCH_ROWS
    )
    return table.replace(dataset.history, skip_empty=True)


SINK_BATCHED_SQL = sql.HISTORY_RIDES
