"""Behavioral features computed incrementally from the ride stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlift.config import DateRange
from peerlift.operators.activity import customer_days
from peerlift.operators.features import build_features_from_daily_totals
from peerlift.operators.frames import filter_by_period
from peerlift.schemas import (
    CUSTOMER_COL,
    DAY_TOTALS,
    LONG,
    REQUIRED_RIDE_COLUMNS,
    build_schema,
)
from peerlift.sources.updates import ChangeLog
from peerlift.streaming.jobs import StreamJob

CUSTOMER_STATE = build_schema(DAY_TOTALS, customer_request_id=LONG)
STATE_AGGREGATIONS = {
    "first_order_date": F.min,
    "last_order_date": F.max,
    "delivered_orders": F.sum,
    "total_requests": F.sum,
}


class FeatureStream(StreamJob):
    """Maintains daily totals per customer in `customer_state` and derives features from them.

    Each batch appends its totals without reading existing ones. A day that spans several batches is counted once.
    """

    name = "customer_state"

    def __init__(self, rides: DataFrame, output: str, window: DateRange) -> None:
        super().__init__(
            filter_by_period(rides, window).select(*REQUIRED_RIDE_COLUMNS),
            output,
            window,
        )
        self.table = ChangeLog(
            self.spark,
            self.path,
            CUSTOMER_STATE,
            [CUSTOMER_COL, "day"],
            STATE_AGGREGATIONS,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(customer_days(batch_df), batch_id)

    def result(self) -> DataFrame:
        return build_features_from_daily_totals(self.table.read())
