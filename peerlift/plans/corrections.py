"""Upsert an extract of corrected and missing orders into the stored ride log."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, max_by, struct

from peerlift.functions.dates import month_start, timestamp_ntz_literal
from peerlift.operators.frames import conform_to_schema
from peerlift.operators.joins import lookup_join
from peerlift.schemas import LONG, MONTH_COL, ORDERS, RIDES_BY_MONTH, build_schema
from peerlift.session import materialize
from peerlift.sources.extract import parse_extract
from peerlift.sources.updates import RewritableTable

CORRECTED_RIDES = build_schema(RIDES_BY_MONTH, line_id=LONG)


class RideLog:
    """A ride log partitioned by month, whose path can be used as input to the daily run.

    Each corrected row stores its source `line_id`, so an older line never overwrites a newer one.
    Extracts can therefore be applied repeatedly, in batches, or out of order.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.table = RewritableTable(
            spark, f"{output.rstrip('/')}/ride_log", CORRECTED_RIDES, MONTH_COL
        )

    def load(self, rides: DataFrame) -> None:
        """Overwrite the entire log with `rides`."""
        self.table.rewrite(_to_storage_schema(rides))

    def read(self) -> DataFrame:
        return self.table.read().drop(MONTH_COL)

    def apply(self, extract: DataFrame, loaded_at: date | datetime) -> None:
        """Upsert the latest valid line for each order, replacing all stored rows for that order.

        Only affected month partitions are rewritten, once each. An interrupted call is safe to retry.
        """
        valid_lines = (
            parse_extract(extract)
            .filter(isnull("problem"))
            .withColumn("loaded_at", timestamp_ntz_literal(loaded_at))
        )
        updates = materialize(_get_latest_per_order(_to_storage_schema(valid_lines)))
        counts_by_month = dict(updates.groupBy(MONTH_COL).count().collect())
        order_ids = updates.select("order_id")
        order_count = sum(counts_by_month.values())

        # Partitions receiving updates are rewritten anyway, so scan only the others for superseded rows.
        other_month_orders = self.table.read_except(counts_by_month).select(
            "order_id", MONTH_COL
        )
        superseded = lookup_join(
            other_month_orders, order_ids, ["order_id"], "left_semi", order_count
        )
        affected_months = [
            *counts_by_month,
            *(month for (month,) in superseded.select(MONTH_COL).distinct().collect()),
        ]

        existing = self.table.read(affected_months)
        unchanged = lookup_join(
            existing.filter(isnull("line_id")),
            order_ids,
            ["order_id"],
            "left_anti",
            order_count,
        )
        corrected = _get_latest_per_order(
            existing.filter(isnotnull("line_id")).unionByName(updates)
        )
        # Rebalance the two sets into separate files so `line_id` filters can skip files using Parquet null counts.
        self.table.rewrite(
            unchanged.hint("rebalance", MONTH_COL).unionByName(
                corrected.hint("rebalance", MONTH_COL)
            ),
            affected_months,
        )


def _to_storage_schema(df: DataFrame) -> DataFrame:
    return conform_to_schema(
        df.withColumn(MONTH_COL, month_start("created_date")),
        CORRECTED_RIDES,
        "the rides",
        ORDERS.names,
    )


def _get_latest_per_order(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("order_id")
        .agg(max_by(struct(*lines.columns), "line_id").alias("line"))
        .select("line.*")
    )
