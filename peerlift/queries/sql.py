"""Building blocks for the DuckDB statements that stand beside the queries.

Each statement says in the plainest way what its query returns under the default settings, with no regard
for scale, and the tests compare the two.
"""

from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS

FEATURE_LIST = ", ".join(FEATURE_COLUMNS)
IS_DELIVERED = "CASE WHEN status = 'DELIVERED' THEN 1 ELSE 0 END"
IS_REQUEST = "CASE WHEN status IN ('DELIVERED', 'CANCELLED') THEN 1 ELSE 0 END"
REQUEST_COUNT = "ride + CASE WHEN status = 'CANCELLED' THEN 1 ELSE 0 END"
ON_ROSTER = (
    f"{CUSTOMER_COL} IN (SELECT customer_id FROM roster WHERE customer_id IS NOT NULL)"
)


def format_per_feature(template: str, separator: str = ", ") -> str:
    """`template` repeated with each feature's name in place of `{0}`."""
    return separator.join(template.format(name) for name in FEATURE_COLUMNS)


def total(expression: str) -> str:
    return f"coalesce(sum({expression}), 0)::BIGINT"


def whole_days_between(earlier: str, later: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) // 86400000000)"


def rides_between(first: str, last: str) -> str:
    return f"SELECT * FROM rides WHERE created_date::DATE BETWEEN DATE '{first}' AND DATE '{last}'"


def date_series(first: str, last: str, name: str, step: int = 1) -> str:
    series = f"generate_series(DATE '{first}', DATE '{last}', INTERVAL {step} DAY)"
    return f"SELECT moment::DATE AS {name} FROM {series} AS series(moment)"


WINDOW_RIDES = rides_between("2024-12-11", "2025-02-05")
PREVIOUS_WINDOW_RIDES = rides_between("2024-10-15", "2024-12-10")
HISTORY_RIDES = rides_between("2024-03-01", "2025-02-05")

ENROLLMENTS = "SELECT DISTINCT * FROM roster WHERE customer_id IS NOT NULL AND joining_date IS NOT NULL"
FIRST_ENROLLMENTS = f"SELECT customer_id, min(joining_date) AS joining_date FROM ({ENROLLMENTS}) GROUP BY 1"
CONTROLS = f"SELECT * FROM stored_segments WHERE NOT {ON_ROSTER}"


def enrolled_rides(
    comparison: str, rides: str = HISTORY_RIDES, enrollments: str = ENROLLMENTS
) -> str:
    """Each ride paired with every enrollment of its customer that it lies before ('<') or after ('>')."""
    return f"""
    SELECT * FROM ({rides}) JOIN ({enrollments})
    ON {CUSTOMER_COL} = customer_id AND created_date {comparison} joining_date"""


def features_query(
    rides: str, keys: str = CUSTOMER_COL, now: str = "max(created_date) OVER ()"
) -> str:
    return f"""
    SELECT {keys}, first_order_date, last_order_date, delivered_orders, total_requests, request_days,
           recency, period_days,
           period_days / 7 AS period_weeks,
           delivered_orders / period_days AS avg_delivered_daily,
           total_requests / period_days AS avg_requests_daily,
           request_days / period_days AS request_freq_daily,
           delivered_orders / period_days AS delivered_freq_daily,
           variance_delivered_daily,
           CASE WHEN delivered_orders > 1 THEN period_days / (delivered_orders - 1) ELSE period_days END
               AS avg_time_between_delivered
    FROM (
        SELECT {keys}, min(earliest) AS first_order_date, max(latest) AS last_order_date,
               {total("delivered")} AS delivered_orders, {total("requested")} AS total_requests,
               count(*) AS request_days,
               {whole_days_between("max(latest)", "max(moment)")} AS recency,
               {whole_days_between("min(earliest)", "max(latest)")} + 1 AS period_days,
               coalesce(var_samp(delivered), 0) AS variance_delivered_daily
        FROM (
            SELECT {keys}, min(created_date) AS earliest, max(created_date) AS latest, max(moment) AS moment,
                   sum({IS_DELIVERED}) AS delivered, sum({IS_REQUEST}) AS requested
            FROM (SELECT *, {now} AS moment FROM ({rides}))
            WHERE {CUSTOMER_COL} IS NOT NULL
            GROUP BY {keys}, created_date::DATE
        )
        GROUP BY {keys}
    )"""


def unpivot_features(features: str) -> str:
    """The rows of `features`, each repeated with the name of every `feature` and its `amount`."""
    names = format_per_feature("'{0}'")
    amounts = format_per_feature("{0}::DOUBLE")
    return f"SELECT *, unnest([{names}]) AS feature, unnest([{amounts}]) AS amount FROM ({features})"


PROFILE_RANGES = f"SELECT {format_per_feature('coalesce(nullif(max({0}) - min({0}), 0), 1) AS {0}')} FROM stored_profiles"


def profile_distances(features: str, keys: str = CUSTOMER_COL) -> str:
    """The rows of `features`, each with every stored `profile`, the `distance` to it and its `nearness`."""
    distance = f"sqrt({format_per_feature('pow((f.{0} - p.{0}) / r.{0}, 2)', ' + ')})"
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY {keys} ORDER BY distance, profile))::INTEGER AS nearness
    FROM (
        SELECT f.*, p.cluster AS profile, {distance} AS distance
        FROM ({features}) f, stored_profiles p, ({PROFILE_RANGES}) r
    )"""


def labelled_rides(rides: str = WINDOW_RIDES, default: int = 0) -> str:
    return f"""
    SELECT r.*, coalesce(cluster, {default}) AS cluster FROM ({rides}) r LEFT JOIN stored_segments USING ({CUSTOMER_COL})"""


def baseline_query(labelled: str) -> str:
    return f"""
    SELECT *, coalesce(total_rides / nullif(unique_customers, 0), 0) AS avg_rides_per_customer,
              coalesce(total_requests / nullif(unique_customers, 0), 0) AS avg_requests_per_customer
    FROM (
        SELECT created_date::DATE AS created_date, cluster, {total("ride")} AS total_rides,
               {total(REQUEST_COUNT)} AS total_requests, count(DISTINCT {CUSTOMER_COL}) AS unique_customers
        FROM ({labelled}) GROUP BY 1, 2
    )"""


def target_daily_query(
    pairs: str, labels: str = "SELECT * FROM stored_target_segments", default: int = 0
) -> str:
    return f"""
    SELECT created_date::DATE AS created_date, {CUSTOMER_COL}, coalesce(assigned_cluster, {default}) AS assigned_cluster,
           {total("ride")} AS rides, {total(REQUEST_COUNT)} AS requests, max(joining_date)::DATE AS joining_date
    FROM ({pairs}) LEFT JOIN ({labels}) USING ({CUSTOMER_COL})
    GROUP BY 1, 2, 3"""


def attribution_query(
    target_days: str, baseline: str, only_baseline_days: bool = True
) -> str:
    def split(measure: str) -> str:
        average = f"avg_{measure}_per_customer"
        excess = f"CASE WHEN created_date < joining_date OR {measure} < {average} THEN 0 ELSE {measure} - {average} END"
        return f"{excess} AS incremental_{measure}, {measure} - {excess} AS organic_{measure}"

    return f"""
    WITH baseline AS ({baseline})
    SELECT *, {split("rides")}, {split("requests")}
    FROM (
        SELECT t.*, round_even(avg_rides_per_customer, 0)::BIGINT AS avg_rides_per_customer,
                    round_even(avg_requests_per_customer, 0)::BIGINT AS avg_requests_per_customer
        FROM ({target_days}) t LEFT JOIN baseline b ON t.created_date = b.created_date AND assigned_cluster = cluster
        {"WHERE t.created_date IN (SELECT created_date FROM baseline)" if only_baseline_days else ""}
    )"""
