"""Customer behavior features: order recency, active period, volume and regularity."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    when,
)

from peerlift.config import DateRange
from peerlift.functions.behavior import (
    active_period,
    average_delivery_gap,
    count_variance,
    daily_rate,
)
from peerlift.functions.columns import ColumnOrName
from peerlift.functions.dates import timestamp_ntz_literal, whole_days_between
from peerlift.operators.activity import customer_days
from peerlift.operators.cohort import Cohort
from peerlift.schemas import (
    CUSTOMER_COL,
    CUSTOMER_FEATURES,
    FEATURE_COLUMNS,
    TARGET_FEATURES,
)
from peerlift.session import materialize

# Bounds on rows per task in `build_features_by_run_date`, counted after daily totals fan out to run dates.
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 2_000_000


def order_agg_exprs(window_spec: WindowSpec | None = None) -> list[Column]:
    """Return expressions that roll up the `customer_days` feature totals over a group or a window."""
    agg_exprs = {
        "first_order_date": F.min("first_order_date"),
        "last_order_date": F.max("last_order_date"),
        "delivered_orders": F.sum("delivered_orders"),
        "total_requests": F.sum("total_requests"),
    }
    return [
        (expr if window_spec is None else expr.over(window_spec)).alias(name)
        for name, expr in agg_exprs.items()
    ]


def aggregate_daily_totals(
    totals: DataFrame,
    keys: Sequence[str] = (CUSTOMER_COL,),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate daily totals to one row per `keys`.

    The variance covers active days only; inactive days are not treated as zeros. Orders with a null date
    count toward the totals, but not toward the day count or the variance.
    """
    daily_deliveries = when(isnotnull("day"), col("delivered_orders"))
    return totals.groupBy(*keys).agg(
        *order_agg_exprs(),
        count("day").alias("request_days"),
        count_variance(daily_deliveries).alias("variance_delivered_daily"),
        *extra_aggs,
    )


def derive_features(summary: DataFrame, now: ColumnOrName) -> DataFrame:
    """Add derived features to the output of `aggregate_daily_totals`, measuring recency as of `now`."""
    durations = {
        "recency": whole_days_between("last_order_date", now),
        "period_days": active_period("first_order_date", "last_order_date"),
    }
    rates = {
        "period_weeks": col("period_days") / 7,
        "avg_delivered_daily": daily_rate("delivered_orders"),
        "avg_requests_daily": daily_rate("total_requests"),
        "request_freq_daily": daily_rate("request_days"),
        "delivered_freq_daily": daily_rate("delivered_orders"),
        "avg_time_between_delivered": average_delivery_gap(
            "period_days", "delivered_orders"
        ),
    }
    return summary.withColumns(durations).withColumns(rates)


def get_latest_order_time(totals: DataFrame, *keys: str) -> DataFrame:
    """Return the reference time for recency: the latest order across all customers, including null IDs."""
    return totals.groupBy(*keys).agg(F.max("last_order_date").alias("latest_order"))


def build_features_from_daily_totals(daily_totals: DataFrame) -> DataFrame:
    """Build one row of features per non-null customer ID from daily totals.

    The input is scanned once. The result is a projection of materialized per-customer aggregates, so the
    repeated passes made by scaling and clustering do not rescan the ride log.
    """
    summary = materialize(aggregate_daily_totals(daily_totals))
    as_of = timestamp_ntz_literal(
        get_latest_order_time(summary).first()["latest_order"]
    )
    return derive_features(summary.dropna(subset=CUSTOMER_COL), as_of).select(
        CUSTOMER_FEATURES.names
    )


def build_customer_features(rides: DataFrame) -> DataFrame:
    """Build one row of features per non-null customer ID in `rides`."""
    return build_features_from_daily_totals(customer_days(rides))


def build_cohort_features(cohort: Cohort) -> DataFrame:
    """Build pre-enrollment features for a cohort. See `target_features`."""
    return build_features_from_daily_totals(cohort.days_before()).select(
        TARGET_FEATURES.names
    )


def target_features(
    rides: DataFrame, roster: DataFrame, history: DateRange
) -> DataFrame:
    """Build enrolled customers' features from their pre-enrollment rides in `history`.

    Recency is relative to the latest such ride across all customers, so early enrollees look inactive, and
    totals cover more days than the population's do. `lookbacks.aligned_target_features` has neither bias.
    """
    return build_cohort_features(Cohort(rides, roster, history))


def build_features_by_run_date(
    totals: DataFrame,
    run_dates: Sequence[date],
    lookback_days: int,
    known_on: str = "day",
) -> DataFrame:
    """Build point-in-time features for each of `run_dates` from materialized daily totals.

    All runs share one shuffle, performed before each day fans out to the runs whose lookback window
    covers it. Adding rows or run dates increases the number of tasks rather than their size.

    Args:
        totals: Output of `customer_days`, possibly with several rows per customer and day. Scanned three times.
        known_on: The column of `totals` holding the first run date on which the row is available.
    """
    runs = totals.sparkSession.range(1).select(
        explode(lit(sorted(set(run_dates)))).alias("run_date")
    )
    run_offsets = runs.withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
    window_days = run_offsets.select(
        "run_date", date_sub("run_date", "age").alias("day")
    )

    def join_run_dates(df: DataFrame) -> DataFrame:
        return df.join(broadcast(window_days), "day").filter(
            col(known_on) <= col("run_date")
        )

    keys = ("run_date", CUSTOMER_COL)
    valid_df = totals.dropna(subset=[CUSTOMER_COL, known_on])
    partitioned_df = valid_df.repartition(
        _estimate_num_partitions(join_run_dates(valid_df)), CUSTOMER_COL
    )
    is_current = isnull("replaced_on") | (col("run_date") < col("replaced_on"))
    summary = aggregate_daily_totals(
        join_run_dates(_build_daily_total_versions(partitioned_df, known_on)).filter(
            is_current
        ),
        keys,
    )
    # Safe to broadcast: like window_days, its size depends only on the list of run dates.
    latest_orders = broadcast(get_latest_order_time(join_run_dates(totals), "run_date"))
    return derive_features(
        summary.join(latest_orders, "run_date"), now="latest_order"
    ).select(*keys, *FEATURE_COLUMNS)


def _build_daily_total_versions(totals: DataFrame, known_on: str) -> DataFrame:
    """Version each customer-day's totals, valid from `known_on` until late data supersedes them on `replaced_on`.

    At most one version is valid on any date, so a day's rows need not be re-aggregated for each run.
    """
    arrival_window = Window.partitionBy(CUSTOMER_COL, "day").orderBy(known_on)
    replaced_on = lead(known_on).over(arrival_window).alias("replaced_on")
    return totals.select(
        *dict.fromkeys([CUSTOMER_COL, "day", known_on]),
        *order_agg_exprs(arrival_window),
        replaced_on,
    )


def _estimate_num_partitions(totals_by_run: DataFrame) -> int:
    """Estimate the partition count from the rows after fan-out. Spark would use the shuffle size before fan-out."""
    row_count = totals_by_run.count()
    parallelism = min(
        totals_by_run.sparkSession.sparkContext.defaultParallelism,
        row_count // MIN_ROWS_PER_TASK,
    )
    return max(1, parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))


def select_model_inputs(features: DataFrame, *keys: str) -> DataFrame:
    """Select `keys` and the seven feature columns cast to double, filling missing features with 0."""
    return features.select(
        *keys, *[col(name).cast("double") for name in FEATURE_COLUMNS]
    ).fillna(0.0, list(FEATURE_COLUMNS))
