"""Point-in-time filtering of rides and change detection between published attribution runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, isnull, struct, when

from peerlift.config import ONE_DAY
from peerlift.functions.dates import timestamp_ntz_literal
from peerlift.schemas import ATTRIBUTION, CUSTOMER_COL
from peerlift.session import materialize
from peerlift.sources.tables import ParquetTable

ATTRIBUTION_KEY = ["created_date", CUSTOMER_COL]
REPORTED_METRICS = ("rides", "incremental_rides", "incremental_requests")


def filter_loaded_as_of(rides: DataFrame, run_date: date) -> DataFrame:
    """Return the rows loaded by the end of `run_date`. A null `loaded_at` falls back to `created_date`."""
    return rides.filter(
        coalesce("loaded_at", "created_date")
        < timestamp_ntz_literal(run_date + ONE_DAY)
    )


def diff_attribution(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customer-days that were 'added', 'removed' or 'changed' in any column, with old and new metrics."""
    value_struct = struct(
        *[name for name in ATTRIBUTION.names if name not in ATTRIBUTION_KEY]
    )
    joined = old.select(*ATTRIBUTION_KEY, value_struct.alias("old")).join(
        new.select(*ATTRIBUTION_KEY, value_struct.alias("new")), ATTRIBUTION_KEY, "full"
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    metric_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for name in REPORTED_METRICS
        for side in ("old", "new")
    ]
    return joined.filter(~equal_null("old", "new")).select(
        *ATTRIBUTION_KEY, change_type.alias("change_type"), *metric_cols
    )


def republish(table: ParquetTable, attribution: DataFrame) -> DataFrame:
    """Overwrite the published attribution `table` and return the diff against its previous contents."""
    previous = materialize(table.read())
    return diff_attribution(previous, table.replace(attribution))
