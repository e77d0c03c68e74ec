"""Queries that read, copy and correct the ride log and the roster."""

from pyspark.sql import DataFrame, SparkSession

from peerlift.config import DateRange, RunConfig
from peerlift.operators import enrollment
from peerlift.operators.ordering import preview
from peerlift.plans.corrections import RideLog
from peerlift.plans.month_extract import extract_months
from peerlift.plans.rolling_population import RollingPopulation
from peerlift.queries import sql
from peerlift.queries.dataset import DEFAULT_CONFIG, Dataset
from peerlift.schemas import ORDERS
from peerlift.sources.extract import ingest_extract

ORDER_COLUMNS = ", ".join(ORDERS.names)


def snapshot_population(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 1: snapshot the lookback window of the ride log to the population table and return the stored rows."""
    data = Dataset(spark, folder, config)
    return data.stages.store_population(data.population)


SNAPSHOT_POPULATION_SQL = sql.WINDOW_RIDES


def roll_population_snapshot(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Snapshot the population as of three days before the run date, then apply daily incremental updates."""
    data = Dataset(spark, folder, config)
    population = RollingPopulation(spark, data.output, config.lookback_days)
    for run_date in DateRange.trailing(config.run_date, 3).days():
        population.advance(data.rides, run_date)
    return population.read().select(*ORDERS.names, "added_on")


ROLL_POPULATION_SNAPSHOT_SQL = f"""
SELECT {ORDER_COLUMNS}, greatest(created_date::DATE, loaded_at::DATE, DATE '2025-02-02') AS added_on
FROM ({sql.WINDOW_RIDES}) WHERE loaded_at < TIMESTAMP '2025-02-06'"""


def month_slice_extract(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Copy the ride history into one partition per calendar month and return a manifest of the stored months."""
    data = Dataset(spark, folder, config)
    return extract_months(data.history, config.history, data.output)


MONTH_SLICE_EXTRACT_SQL = f"""
SELECT min(day) AS slice_start, max(day) AS slice_finish, count(created_date) AS row_count,
       count(DISTINCT customer_request_id) AS customers, {sql.total("ride")} AS total_rides,
       min(created_date) AS first_created, max(created_date) AS last_created
FROM ({sql.date_series("2024-03-01", "2025-02-05", "day")}) LEFT JOIN rides ON created_date::DATE = day
GROUP BY date_trunc('month', day)"""


def ingest_ride_extract(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse the text extract into typed rows and quarantine invalid ones (those with a non-null `problem`)."""
    data = Dataset(spark, folder, config)
    return ingest_extract(data.extract, data.output)


INGEST_RIDE_EXTRACT_SQL = r"""
SELECT *, CASE WHEN order_id IS NULL THEN 'order_id'
               WHEN customer_request_id IS NULL THEN 'customer_request_id'
               WHEN created_date IS NULL THEN 'created_date'
               WHEN ride IS NULL THEN 'ride' END AS problem
FROM (
    SELECT line_id, order_id,
           CASE WHEN regexp_full_match(customer, '[+-]?\d+') THEN try_cast(customer AS BIGINT) END
               AS customer_request_id,
           CASE WHEN regexp_full_match(created, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?')
                 AND created[1:4] > '0000' AND created[12:13] < '24' AND created[18:19] < '60'
                THEN try_cast(created AS TIMESTAMP) END AS created_date,
           status,
           CASE WHEN regexp_full_match(credited, '[+-]?\d+') THEN try_cast(credited AS BIGINT) END AS ride
    FROM (
        SELECT line_id, order_id, status, trim(customer_request_id, ' ') AS customer,
               trim(created_date, ' ') AS created, trim(ride, ' ') AS credited
        FROM ride_extract
    )
)"""


def merge_ride_corrections(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Store the ride log, upsert the extract's valid lines into it, and return the merged log."""
    data = Dataset(spark, folder, config)
    ride_log = RideLog(spark, data.output)
    ride_log.load(data.rides)
    ride_log.apply(data.extract, loaded_at=config.run_date)
    return ride_log.read().select(*ORDERS.names, "line_id")


MERGE_RIDE_CORRECTIONS_SQL = f"""
WITH winners AS (
    SELECT {ORDER_COLUMNS}, line_id FROM ({INGEST_RIDE_EXTRACT_SQL}) WHERE problem IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)
)
SELECT * FROM winners
UNION ALL SELECT {ORDER_COLUMNS}, NULL FROM rides WHERE order_id NOT IN (SELECT order_id FROM winners)"""


def cohort_rides(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the ride history of every customer on the roster."""
    data = Dataset(spark, folder, config)
    return enrollment.cohort_rides(data.history, data.roster, config.history).select(
        ORDERS.names
    )


COHORT_RIDES_SQL = (
    f"SELECT {ORDER_COLUMNS} FROM ({sql.HISTORY_RIDES}) WHERE {sql.ON_ROSTER}"
)


def ordered_roster(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the deduplicated roster ranked by enrollment date, most recent first."""
    return enrollment.ordered_roster(Dataset(spark, folder, config).roster)


ORDERED_ROSTER_SQL = """
SELECT row_number() OVER (ORDER BY joining_date DESC NULLS LAST, customer_id NULLS LAST) AS list_position, *
FROM (SELECT DISTINCT customer_id, joining_date FROM roster)"""


def preview_rows(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the first five rows of the lookback window in a deterministic order."""
    orders = Dataset(spark, folder, config).population.select(ORDERS.names)
    return preview(
        orders, ["created_date", "order_id", "customer_request_id", "status", "ride"]
    )


PREVIEW_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY created_date, order_id, customer_request_id, status, ride))::INTEGER
           AS row_position, {ORDER_COLUMNS}
FROM ({sql.WINDOW_RIDES}) QUALIFY row_position <= 5"""
