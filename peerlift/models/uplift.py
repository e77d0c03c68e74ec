"""Uplift model that uses past enrollments to predict which customers would respond most to enrollment.

Each enrolled customer is one training example, with features from before their first enrollment and
their rides in the following weeks as the outcome. Each non-roster customer is a control example, with a
pseudo index date sampled from the actual enrollment dates so that both groups share the same seasonality.
An outcome model, fitted on the controls, predicts rides without enrollment. An uplift model is then
fitted on the enrolled customers' residuals. This is the treated half of the X-learner of Kuenzel et al.
(2019), and it assumes unconfoundedness: selection for enrollment depended only on past behavior.
"""

from bisect import bisect
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    datediff,
    desc,
    exp,
    get,
    greatest,
    isnull,
    lit,
    log1p,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from peerlift.config import RunConfig
from peerlift.functions.columns import nested_literal
from peerlift.models.training import fit_linear, is_held_out
from peerlift.operators.activity import customer_days
from peerlift.operators.enrollment import (
    get_first_enrollment_dates,
    exclude_roster_customers,
)
from peerlift.operators.features import derive_features, aggregate_daily_totals
from peerlift.operators.frames import filter_by_period
from peerlift.operators.ordering import with_row_number
from peerlift.schemas import CUSTOMER_COL, DAY_TOTALS
from peerlift.session import materialize

OUTCOME_DAYS = 28
PSEUDO_INDEX_QUANTILES = 1_000

# The uplift model has fewer and noisier examples than the outcome model, so it needs stronger regularization.
OUTCOME_PENALTY = 0.01
UPLIFT_PENALTY = 0.3

# Outcome noise is roughly proportional to the customer's delivery count plus this offset.
NOISE_FLOOR = 5


@dataclass(frozen=True, eq=False)
class UpliftModel:
    """Prediction expressions over customer features: expected rides without enrollment, and the uplift from it."""

    expected_rides: Column
    uplift: Column


def rank_enrollment_candidates(
    rides: DataFrame, roster: DataFrame, config: RunConfig
) -> DataFrame:
    """Rank all non-roster customers in the history period by predicted uplift.

    `expected_rides` covers the four weeks after the run date without enrollment, and `uplift` is the
    additional rides if enrolled. `place` is the rank, starting at 1 for the best candidate.
    """
    daily_totals = _materialize_history_days(rides, config)
    model = fit_uplift(build_training_examples(daily_totals, roster, config))
    candidate_days = exclude_roster_customers(daily_totals, roster).withColumn(
        "index_day", lit(config.history.end)
    )
    scored_df = _compute_lookback_features(candidate_days, config.lookback_days).select(
        CUSTOMER_COL,
        model.expected_rides.alias("expected_rides"),
        model.uplift.alias("uplift"),
    )
    return with_row_number(
        materialize(scored_df), [desc("uplift"), CUSTOMER_COL], "place"
    )


def validate_uplift(
    rides: DataFrame, roster: DataFrame, config: RunConfig, bands: int = 3
) -> DataFrame:
    """Compare predicted and observed uplift on a holdout set of customers.

    Customers are bucketed into equal-sized bands, with the highest predictions in `band` 1. `observed_uplift`
    is the difference in mean residual (actual minus expected rides) between a band's enrolled and control customers.
    """
    examples = build_training_examples(
        _materialize_history_days(rides, config), roster, config
    )
    model = fit_uplift(examples.filter(~is_held_out(config.seed)))
    residual = col("outcome") - model.expected_rides
    scored_df = examples.filter(is_held_out(config.seed)).select(
        CUSTOMER_COL, "enrolled", model.uplift.alias("uplift"), residual.alias("excess")
    )
    ranked_df = with_row_number(scored_df, [desc("uplift"), CUSTOMER_COL], "place")
    band = ceil(col("place") * bands / max(scored_df.count(), 1)).cast("int")
    is_enrolled = col("enrolled")
    residual = col("excess")
    return ranked_df.groupBy(band.alias("band")).agg(
        count_if(is_enrolled).alias("targets"),
        count_if(~is_enrolled).alias("controls"),
        avg(when(is_enrolled, col("uplift"))).alias("predicted_uplift"),
        (avg(when(is_enrolled, residual)) - avg(when(~is_enrolled, residual))).alias(
            "observed_uplift"
        ),
    )


def build_training_examples(
    daily_totals: DataFrame, roster: DataFrame, config: RunConfig
) -> DataFrame:
    """Build one row of features, `enrolled` and `outcome` per customer with any order before their index date.

    Customers who first ordered later are excluded, since such controls are observed only through their outcome.
    """
    min_index_day = config.history_start + timedelta(days=config.lookback_days)
    max_index_day = config.run_date - timedelta(days=OUTCOME_DAYS)
    targets = get_first_enrollment_dates(roster, "index_day").filter(
        col("index_day").between(min_index_day, max_index_day)
    )
    control_cols = {
        "index_day": _sample_pseudo_index_day(targets, config.seed),
        "enrolled": lit(False),
    }
    target_days = daily_totals.join(targets, CUSTOMER_COL).withColumn(
        "enrolled", lit(True)
    )
    combined_days = target_days.unionByName(
        exclude_roster_customers(daily_totals, roster).withColumns(control_cols)
    )

    post_index_days = combined_days.filter(
        datediff("day", "index_day").between(1, OUTCOME_DAYS)
    )
    outcomes = post_index_days.groupBy(CUSTOMER_COL).agg(
        F.sum("rides").alias("outcome")
    )
    features = _compute_lookback_features(
        combined_days, config.lookback_days, "enrolled"
    )
    return materialize(
        features.join(outcomes, CUSTOMER_COL, "left").fillna(0, "outcome")
    )


def fit_uplift(examples: DataFrame) -> UpliftModel:
    """Fit the outcome and uplift models with inverse-variance weights, so high-volume accounts do not dominate."""
    deliveries = col("delivered_orders")
    is_idle = col("is_idle").cast("int")
    recency_decay = (1 - is_idle) * exp(-col("recency") / 14)
    input_cols = [
        deliveries,
        sqrt(deliveries),
        deliveries * recency_decay,
        recency_decay,
        "request_days",
        "period_days",
    ]
    input_cols += [is_idle, is_idle * log1p("lifetime_deliveries")]
    weight = F.pow(deliveries + NOISE_FLOOR, -2)

    is_enrolled = col("enrolled")
    predicted_outcome = fit_linear(
        examples.filter(~is_enrolled), input_cols, "outcome", OUTCOME_PENALTY, weight
    )
    expected_rides = greatest(predicted_outcome, lit(0.0))
    uplift = fit_linear(
        examples.filter(is_enrolled),
        input_cols,
        col("outcome") - expected_rides,
        UPLIFT_PENALTY,
        weight,
    )
    return UpliftModel(expected_rides, uplift)


def _materialize_history_days(rides: DataFrame, config: RunConfig) -> DataFrame:
    daily_totals = customer_days(
        filter_by_period(rides, config.history).dropna(subset=CUSTOMER_COL)
    )
    return materialize(daily_totals.select(CUSTOMER_COL, "rides", *DAY_TOTALS.names))


def _compute_lookback_features(
    daily_totals: DataFrame, lookback_days: int, *extra_keys: str
) -> DataFrame:
    """Compute each existing customer's features over the `lookback_days` days before their `index_day`.

    Customers whose orders all precede that window are flagged `is_idle`, and their window features are 0.
    """
    group_keys = [CUSTOMER_COL, "index_day", *extra_keys]
    pre_index_days = daily_totals.filter(col("day") < col("index_day"))
    lifetime_totals = pre_index_days.groupBy(group_keys).agg(
        F.sum("delivered_orders").alias("lifetime_deliveries")
    )
    summary = aggregate_daily_totals(
        pre_index_days.filter(datediff("index_day", "day") <= lookback_days), group_keys
    )
    features = derive_features(summary, now=col("index_day").cast("timestamp_ntz"))
    return (
        lifetime_totals.join(features, group_keys, "left")
        .withColumn("is_idle", isnull("recency"))
        .fillna(0)
    )


def _sample_pseudo_index_day(targets: DataFrame, seed: int) -> Column:
    """Sample a date from the quantiles of the targets' index dates by customer ID hash; null if `targets` is empty."""
    day_counts = sorted(targets.groupBy("index_day").count().collect())
    cum_counts = list(accumulate(count for _, count in day_counts))
    ranks = (
        [
            (i + 0.5) / PSEUDO_INDEX_QUANTILES * cum_counts[-1]
            for i in range(PSEUDO_INDEX_QUANTILES)
        ]
        if day_counts
        else []
    )
    quantiles = nested_literal(
        [
            day_counts[bisect(cum_counts, rank)]["index_day"].isoformat()
            for rank in ranks
        ],
        "array<date>",
    )
    return get(
        quantiles,
        pmod(xxhash64(lit(seed), CUSTOMER_COL), lit(PSEUDO_INDEX_QUANTILES)).cast(
            "int"
        ),
    )
