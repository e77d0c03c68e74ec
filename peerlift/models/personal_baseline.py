"""Per-customer baseline model, trained on customers who were never enrolled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide

from peerlift.models.training import fit_linear
from peerlift.operators.activity import customer_days
from peerlift.operators.enrollment import get_roster_customers
from peerlift.operators.features import select_model_inputs
from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS
from peerlift.session import materialize

# Minimal regularization to keep the fit well defined with collinear inputs, such as the weekday indicators.
PENALTY = 1e-4


def personal_baseline_lift(
    rides: DataFrame, prior_features: DataFrame, roster: DataFrame
) -> DataFrame:
    """Compute `expected_rides` and signed `excess_rides` for each active customer-day in `rides`.

    Expected rides come from a regression on the weekday and the customer's prior features, fitted on
    non-roster customers. Their excess averages 0, so the mean excess of target customers is the lift.
    """
    prior_inputs = select_model_inputs(prior_features, CUSTOMER_COL)
    roster_customers = get_roster_customers(roster).withColumn("on_roster", lit(True))
    daily_df = materialize(
        customer_days(rides.dropna(subset=CUSTOMER_COL))
        .select(col("day").alias("created_date"), CUSTOMER_COL, "rides")
        .join(prior_inputs.withColumn("is_new", lit(False)), CUSTOMER_COL, "left")
        .join(roster_customers, CUSTOMER_COL, "left")
        .fillna(
            {"on_roster": False, "is_new": True, **dict.fromkeys(FEATURE_COLUMNS, 0.0)}
        )
    )
    input_cols = [
        *FEATURE_COLUMNS,
        "is_new",
        *[F.weekday("created_date") == weekday for weekday in range(7)],
    ]
    train_df = daily_df.filter(~col("on_roster"))
    clipped_prediction = greatest(
        fit_linear(train_df, input_cols, "rides", PENALTY), lit(0.0)
    )
    # Clipping at 0 can only increase predictions, so rescale them to match the observed mean.
    [scale_factor] = train_df.agg(
        greatest(try_divide(F.sum("rides"), F.sum(clipped_prediction)), lit(0.0))
    ).first()
    expected_rides = clipped_prediction * scale_factor
    scored_df = daily_df.select(
        "created_date",
        CUSTOMER_COL,
        "on_roster",
        "rides",
        expected_rides.alias("expected_rides"),
    )
    return scored_df.withColumn("excess_rides", col("rides") - col("expected_rides"))
