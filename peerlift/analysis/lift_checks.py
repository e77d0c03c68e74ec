"""Robustness checks for attributed lift: alternative baselines and rules, a placebo test and pre/post analyses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnull,
    lit,
    sequence,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from peerlift.config import DateRange
from peerlift.functions.columns import total
from peerlift.functions.lift import (
    incremental,
    per_customer,
    round_baseline,
    segment_or_default,
)
from peerlift.functions.orders import ride_count
from peerlift.operators.activity import customer_days, with_segment
from peerlift.operators.attribution import (
    Campaign,
    attribute_lift,
    join_baseline,
    label_target_days,
    split_incremental_and_organic,
)
from peerlift.operators.baseline import (
    build_baseline_from_daily_totals,
    aggregate_segment_daily_totals,
)
from peerlift.operators.enrollment import (
    get_first_enrollment_dates,
    exclude_roster_customers,
    rides_after_enrollment,
)
from peerlift.operators.frames import filter_by_period, union_by_name
from peerlift.schemas import ATTRIBUTION, CUSTOMER_COL, SEGMENT_LABELS
from peerlift.session import materialize

RULE_VARIANTS = [
    "standard",
    "unrounded",
    "no_floor",
    "first_enrollment",
    "separate_default",
]
SEPARATE_SEGMENT = -1


def attribute_all_days(campaign: Campaign) -> DataFrame:
    """Attribute lift for all of enrolled customers' active days in the window, counting each ride once.

    Days before the first enrollment date are fully organic.
    """
    enrolled_days = customer_days(campaign.population()).join(
        get_first_enrollment_dates(campaign.roster, "joining_date"), CUSTOMER_COL
    )
    target_days = label_target_days(
        enrolled_days, campaign.target_segments, campaign.config.default_segment
    )
    return attribute_lift(target_days, campaign.baseline())


def lift_against_unenrolled(campaign: Campaign) -> DataFrame:
    """Attribute lift against a baseline of labelled customers not on the roster, counted in `active_controls`.

    The standard baseline includes the targets themselves and the outliers, both of which inflate it.
    """
    baseline = build_baseline_from_daily_totals(
        customer_days(campaign.population()).join(_get_controls(campaign), CUSTOMER_COL)
    )
    attributed = split_incremental_and_organic(
        join_baseline(campaign.target_daily(), baseline, keep_all_days=True)
    )
    return attributed.select(
        *ATTRIBUTION.names, zeroifnull("unique_customers").alias("active_controls")
    )


def placebo_lift(campaign: Campaign) -> DataFrame:
    """Compare the lift attributed to targets with that of never-enrolled (placebo) customers, per segment.

    `net_lift_per_day` is the targets' lift per active day minus the placebo group's.
    """
    labelled_days = materialize(
        campaign.labelled_days().select(
            CUSTOMER_COL, "day", "cluster", "rides", "requests"
        )
    )
    never_enrolled = exclude_roster_customers(
        labelled_days, campaign.roster
    ).withColumnsRenamed({"day": "created_date", "cluster": "assigned_cluster"})
    attributed = attribute_lift(
        union_by_name([campaign.target_daily(), never_enrolled]),
        build_baseline_from_daily_totals(labelled_days),
    )

    is_placebo = isnull("joining_date")
    lift = col("incremental_rides")
    totals = (
        attributed.dropna(subset="incremental_rides")
        .groupBy(col("assigned_cluster").alias("cluster"))
        .agg(
            count_if(is_placebo).alias("placebo_days"),
            total(when(is_placebo, lift)).alias("placebo_incremental"),
            count_if(~is_placebo).alias("target_days"),
            total(when(~is_placebo, lift)).alias("target_incremental"),
        )
    )
    net_lift = try_divide("target_incremental", "target_days") - try_divide(
        "placebo_incremental", "placebo_days"
    )
    return totals.withColumn("net_lift_per_day", net_lift)


def lift_rule_sensitivity(campaign: Campaign) -> DataFrame:
    """Compute each segment's lift under the standard rule and four variants that each change one assumption.

    'unrounded' skips baseline rounding, 'no_floor' allows negative lift,
    'first_enrollment' counts each ride once, and 'separate_default' assigns unlabelled customers to their
    own segment. Both sides of the join are pre-aggregated before being exploded by variant.
    """
    config = campaign.config
    variant = col("rule_variant")

    def explode_variants(df: DataFrame, label_col: str) -> DataFrame:
        default_segment = when(
            variant == "separate_default", SEPARATE_SEGMENT
        ).otherwise(config.default_segment)
        exploded = df.withColumn("rule_variant", explode(lit(RULE_VARIANTS)))
        return exploded.withColumn(
            "assigned_cluster", segment_or_default(label_col, default_segment)
        )

    join_keys = ["rule_variant", "assigned_cluster", "created_date"]
    population = with_segment(
        customer_days(campaign.population()), campaign.segments, "cluster", default=None
    )
    avg_rides = per_customer(F.sum("total_rides"), F.sum("unique_customers"))
    baselines = (
        explode_variants(aggregate_segment_daily_totals(population), "cluster")
        .groupBy(join_keys)
        .agg(avg_rides.alias("average"))
    )

    post_enrollment_rides = rides_after_enrollment(
        campaign.rides, campaign.roster, config.attributed_days
    )
    target_days = customer_days(
        post_enrollment_rides,
        weight="enrollments",
        also=[F.sum(ride_count()).alias("rides_once")],
    )
    labelled_days = with_segment(
        target_days, campaign.target_segments, "assigned_cluster", default=None
    )
    day_counts = labelled_days.groupBy(
        col("day").alias("created_date"), "assigned_cluster", "rides", "rides_once"
    ).count()

    rides = when(variant == "first_enrollment", col("rides_once")).otherwise(
        col("rides")
    )
    expected_rides = when(variant == "unrounded", col("average")).otherwise(
        round_baseline("average")
    )
    lift = when(variant == "no_floor", rides - expected_rides).otherwise(
        incremental(rides, expected_rides)
    )
    return (
        explode_variants(day_counts, "assigned_cluster")
        .join(baselines, join_keys, "left")
        .groupBy("rule_variant", "assigned_cluster")
        .agg(
            F.sum("count").alias("customer_days"),
            total(when(isnull("average"), col("count"))).alias("days_without_baseline"),
            F.sum(rides * col("count")).alias("rides"),
            total(lift * col("count")).alias("incremental_rides"),
        )
    )


def difference_in_differences(campaign: Campaign, period_days: int = 28) -> DataFrame:
    """Compute the targets' change in rides minus the controls', per first enrollment date and segment.

    The change compares rides per customer, including inactive customers, over the `period_days` before and
    after that date. Only dates for which both periods fall within the history are reported.
    """
    is_before = col("offset") < 0
    is_after = col("offset") > 0
    totals = (
        rides_around_enrollment(campaign, period_days)
        .groupBy("joining_day", "cluster", "targets", "controls")
        .agg(
            total(when(is_before, col("target_rides"))).alias("target_before"),
            total(when(is_after, col("target_rides"))).alias("target_after"),
            total(when(is_before, col("control_rides"))).alias("control_before"),
            total(when(is_after, col("control_rides"))).alias("control_after"),
        )
    )

    def compute_mean_change(group: str) -> Column:
        return try_divide(col(f"{group}_after") - col(f"{group}_before"), f"{group}s")

    return totals.withColumn(
        "effect", compute_mean_change("target") - compute_mean_change("control")
    )


def event_study(campaign: Campaign, weeks: int = 4) -> DataFrame:
    """Compute rides per target and per control, by segment and `week` relative to first enrollment (negative before).

    Controls are weighted to match the targets' enrollment dates. `effect` is the `gap` between the two groups
    minus its pre-enrollment mean. Difference-in-differences assumes it is near 0 before enrollment (parallel
    trends); a rising pre-trend means targets were selected while their activity was already increasing.
    """
    week = (signum("offset") * ceil(F.abs("offset") / 7)).cast("int")
    comparable_days = rides_around_enrollment(campaign, 7 * weeks).filter(
        (col("controls") > 0) & (col("offset") != 0)
    )
    target_count = F.sum("targets") / 7
    weekly_means = comparable_days.groupBy("cluster", week.alias("week")).agg(
        target_count.cast("long").alias("targets"),
        (F.sum("target_rides") / target_count).alias("rides_per_target"),
        (
            F.sum(col("control_rides") / col("controls") * col("targets"))
            / target_count
        ).alias("rides_per_control"),
    )
    gap = col("rides_per_target") - col("rides_per_control")
    pre_enrollment_gap = avg(when(col("week") < 0, gap)).over(
        Window.partitionBy("cluster")
    )
    return weekly_means.withColumns({"gap": gap, "effect": gap - pre_enrollment_gap})


def rides_around_enrollment(campaign: Campaign, period_days: int) -> DataFrame:
    """Return target and control ride totals per cohort (`joining_day`, `cluster`) and `offset` in days.

    Control rides are aggregated once per segment and day, then joined to the cohorts. This avoids
    joining individual control customers to each cohort.
    """
    history = campaign.config.history
    period_length = timedelta(days=period_days)
    first_enrollments = get_first_enrollment_dates(campaign.roster, "joining_day")
    eligible_enrollments = first_enrollments.filter(
        col("joining_day").between(
            history.first + period_length, history.last - period_length
        )
    )
    targets = with_segment(
        eligible_enrollments,
        campaign.target_segments,
        "assigned_cluster",
        campaign.config.default_segment,
    )
    members = union_by_name(
        [
            targets.withColumnRenamed("assigned_cluster", "cluster"),
            _get_controls(campaign),
        ]
    )

    cohort_keys = ["joining_day", "cluster"]
    is_control = isnull("joining_day")
    member_days = customer_days(filter_by_period(campaign.rides, history)).join(
        members, CUSTOMER_COL
    )
    daily_rides = materialize(
        member_days.groupBy(*cohort_keys, "day").agg(F.sum("rides").alias("rides"))
    )
    cohort_sizes = members.groupBy(cohort_keys).count()
    control_sizes = cohort_sizes.filter(is_control).select(
        "cluster", col("count").alias("controls")
    )
    control_rides = daily_rides.filter(is_control).select(
        "cluster", "day", col("rides").alias("control_rides")
    )
    return (
        cohort_sizes.filter(~is_control)
        .withColumnRenamed("count", "targets")
        .join(control_sizes, "cluster", "left")
        .withColumn("offset", explode(sequence(lit(-period_days), lit(period_days))))
        .withColumn("day", date_add("joining_day", "offset"))
        .join(
            daily_rides.withColumnRenamed("rides", "target_rides"),
            [*cohort_keys, "day"],
            "left",
        )
        .join(control_rides, ["cluster", "day"], "left")
        .fillna(0, ["controls", "target_rides", "control_rides"])
    )


def member_baseline(
    rides: DataFrame, segments: DataFrame, period: DateRange
) -> DataFrame:
    """Compute rides per member and its 7-day rolling mean for every segment and day in `period`.

    Inactive members are included. The standard baseline averages only over each day's active customers,
    so it barely drops when fewer customers order.
    """
    extended_period = DateRange(period.first - timedelta(days=6), period.last)
    labels = segments.select(SEGMENT_LABELS.names)
    totals = aggregate_segment_daily_totals(
        customer_days(filter_by_period(rides, extended_period)).join(
            labels, CUSTOMER_COL
        )
    )
    calendar_date = explode(
        sequence(lit(extended_period.first), lit(extended_period.last))
    )
    date_spine = (
        labels.groupBy("cluster")
        .agg(count("*").alias("members"))
        .withColumn("created_date", calendar_date)
    )

    rolling_window = (
        Window.partitionBy("cluster").orderBy("created_date").rowsBetween(-6, 0)
    )
    rides_per_member = zeroifnull("total_rides") / col("members")
    baseline = date_spine.join(totals, ["created_date", "cluster"], "left").select(
        "created_date",
        "cluster",
        "members",
        zeroifnull("unique_customers").alias("active_members"),
        zeroifnull("total_rides").alias("total_rides"),
        rides_per_member.alias("rides_per_member"),
        avg(rides_per_member).over(rolling_window).alias("rides_per_member_7_days"),
    )
    return baseline.filter(col("created_date") >= period.first)


def _get_controls(campaign: Campaign) -> DataFrame:
    return exclude_roster_customers(
        campaign.segments.select(SEGMENT_LABELS.names), campaign.roster
    )
