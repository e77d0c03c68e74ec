"""Data quality checks for rows the pipeline would drop, ignore or double-count, and target coverage by stage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from peerlift.functions.columns import total
from peerlift.functions.dates import to_day
from peerlift.functions.orders import is_request, request_count
from peerlift.operators.attribution import Campaign, attribute_lift
from peerlift.operators.frames import (
    filter_by_period,
    require_columns,
    require_non_empty,
)
from peerlift.operators.joins import lookup_join
from peerlift.schemas import CUSTOMER_COL, ORDERS, ROSTER, ROSTER_CUSTOMER_COL
from peerlift.session import materialize


def validate_inputs(rides: DataFrame, roster: DataFrame) -> DataFrame:
    """Validate the ride log and roster, returning one row per check with `failed_rows` and the table's `total_rows`.

    Raises only for a missing column or an empty ride log; the caller decides how to handle failed checks.
    """
    require_columns(rides.columns, ORDERS.names, "the ride log")
    require_columns(roster.columns, ROSTER.names, "the roster")
    require_non_empty(rides, "the ride log")
    return _validate_rides(rides).union(_validate_roster(roster, rides))


def _validate_rides(rides: DataFrame) -> DataFrame:
    checks = {
        "null_customer": count_if(isnull(CUSTOMER_COL)),
        "null_date": count_if(isnull("created_date")),
        "null_ride": count_if(isnull("ride")),
        "uncounted_status": count_if(is_request() == 0),
    }
    # Aggregate separately so that the distinct count shuffles only the order ids.
    duplicate_checks = {"repeated_order": count("*") - count_distinct("order_id")}
    return _summarize_checks(rides, "rides", checks, count("*")).union(
        _summarize_checks(rides, "rides", duplicate_checks, count("*"))
    )


def _validate_roster(roster: DataFrame, rides: DataFrame) -> DataFrame:
    pair_counts = roster.groupBy(*ROSTER.names).count()
    customers = pair_counts.groupBy(ROSTER_CUSTOMER_COL).agg(
        F.sum("count").alias("listings"),
        total(when(isnull("joining_date"), col("count"))).alias("undated"),
        count("*").alias("pairs"),
        count("joining_date").alias("enrollments"),
    )

    def count_roster_rows(condition: Column) -> Column:
        return total(when(condition, col("listings")))

    has_customer_id = isnotnull(ROSTER_CUSTOMER_COL)
    checks = {
        "null_customer": count_roster_rows(~has_customer_id),
        "null_date": total("undated"),
        "repeated_row": total(col("listings") - col("pairs")),
        "several_enrollments": count_roster_rows(
            has_customer_id & (col("enrollments") > 1)
        ),
        "no_rides": count_roster_rows(has_customer_id & isnull("has_rides")),
    }
    return _summarize_checks(
        customers.join(_get_customers_with_rides(rides), ROSTER_CUSTOMER_COL, "left"),
        "roster",
        checks,
        total("listings"),
    )


def _get_customers_with_rides(rides: DataFrame) -> DataFrame:
    return (
        rides.select(col(CUSTOMER_COL).alias(ROSTER_CUSTOMER_COL))
        .distinct()
        .withColumn("has_rides", lit(True))
    )


def _summarize_checks(
    df: DataFrame, table_name: str, checks: Mapping[str, Column], total_rows: Column
) -> DataFrame:
    counts = df.agg(
        total_rows.alias("total_rows"),
        *[check.alias(name) for name, check in checks.items()]
    )
    unpivoted = counts.unpivot("total_rows", list(checks), "check_name", "failed_rows")
    return unpivoted.select(
        lit(table_name).alias("table_name"), "check_name", "failed_rows", "total_rows"
    )


def audit_request_definitions(rides: DataFrame) -> DataFrame:
    """Compare feature and attribution request counts per raw `status`, and count the rows where they disagree.

    Statuses are not normalized, so each spelling variant gets its own row.
    """
    return rides.groupBy("status").agg(
        count("*").alias("row_count"),
        count_if(isnull("ride")).alias("null_rides"),
        F.sum(is_request()).alias("feature_requests"),
        F.sum(request_count()).alias("attribution_requests"),
        count_if(is_request() != request_count()).alias("disagreeing_rows"),
    )


def late_arrival_profile(rides: DataFrame) -> DataFrame:
    """Count rows by creation date and ingestion lag (`lag_days`), with the cumulative share of that date's rows."""
    day = to_day("created_date")
    lag_days = greatest(datediff(to_day("loaded_at"), day), lit(0))
    counts = rides.groupBy(day.alias("created_date"), lag_days.alias("lag_days")).agg(
        count("*").alias("row_count"), total("ride").alias("total_rides")
    )
    day_window = Window.partitionBy("created_date")
    cumulative_rows = F.sum("row_count").over(day_window.orderBy("lag_days"))
    return counts.withColumn(
        "share_arrived", cumulative_rows / F.sum("row_count").over(day_window)
    )


def heavy_customers(labelled_days: DataFrame, min_percent: float = 5) -> DataFrame:
    """Find customers with at least `min_percent` of their segment's rows on a day, as they skew its baseline."""
    renamed = labelled_days.withColumnsRenamed(
        {"day": "created_date", "row_count": "customer_rows"}
    )
    group_keys = ["created_date", "cluster"]
    daily_counts = materialize(
        renamed.select(*group_keys, CUSTOMER_COL, "customer_rows").dropna(
            subset=CUSTOMER_COL
        )
    )
    group_sizes = materialize(
        daily_counts.groupBy(group_keys).agg(F.sum("customer_rows").alias("group_rows"))
    )
    heavy_hitters = lookup_join(daily_counts, group_sizes, group_keys).filter(
        col("customer_rows") * 100 >= col("group_rows") * min_percent
    )
    return heavy_hitters.select(
        *group_keys, CUSTOMER_COL, "group_rows", "customer_rows"
    )


def attribution_coverage(campaign: Campaign) -> DataFrame:
    """Count each roster customer's days that reach each attribution stage, and assign an `outcome` label."""
    config = campaign.config
    roster_by_customer = campaign.roster.dropna(subset=ROSTER_CUSTOMER_COL).groupBy(
        ROSTER_CUSTOMER_COL
    )
    labels = campaign.target_segments.select(
        col(CUSTOMER_COL).alias(ROSTER_CUSTOMER_COL), "assigned_cluster"
    )
    all_days = attribute_lift(
        campaign.target_daily(config.history), campaign.baseline(), keep_all_days=True
    )
    # Targets are part of the population, so each of their days in the window has a baseline for some segment.
    day_counts = all_days.groupBy(col(CUSTOMER_COL).alias(ROSTER_CUSTOMER_COL)).agg(
        count("*").alias("active_days"),
        count_if(col("created_date") >= config.window.first).alias("window_days"),
        count("incremental_rides").alias("attributed_days"),
    )
    count_cols = ["active_days", "window_days", "attributed_days"]
    customers = (
        roster_by_customer.agg(count_distinct("joining_date").alias("enrollments"))
        .join(labels, ROSTER_CUSTOMER_COL, "left")
        .join(
            _get_customers_with_rides(filter_by_period(campaign.rides, config.history)),
            ROSTER_CUSTOMER_COL,
            "left",
        )
        .join(day_counts, ROSTER_CUSTOMER_COL, "left")
        .fillna(0, count_cols)
    )
    outcome = (
        when(col("enrollments") == 0, "no_joining_date")
        .when(isnull("has_rides"), "no_rides")
        .when(col("active_days") == 0, "no_rides_after")
        .when(col("window_days") == 0, "outside_window")
        .when(col("attributed_days") == 0, "no_baseline")
        .otherwise("attributed")
    )
    is_unlabelled = isnull("assigned_cluster").alias("default_segment")
    return customers.select(
        ROSTER_CUSTOMER_COL,
        "enrollments",
        is_unlabelled,
        *count_cols,
        outcome.alias("outcome")
    )
