"""Column names and schemas for all input and output tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Despite its name, this ride log column is the customer ID. It joins to ROSTER_CUSTOMER_COL.
CUSTOMER_COL = "customer_request_id"
ROSTER_CUSTOMER_COL = "customer_id"

# Behavioral features used to cluster and match customers.
FEATURE_COLUMNS = (
    "recency",
    "period_days",
    "delivered_orders",
    "avg_delivered_daily",
    "variance_delivered_daily",
    "avg_time_between_delivered",
    "avg_requests_daily",
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Inputs

ORDERS = build_schema(
    order_id=LONG,
    customer_request_id=LONG,
    created_date=TIMESTAMP,
    status=STRING,
    ride=LONG,
)
RIDES = build_schema(ORDERS, loaded_at=TIMESTAMP, note=STRING)
REQUIRED_RIDE_COLUMNS = (CUSTOMER_COL, "created_date", "status", "ride")

# Partition column for ride logs partitioned by month.
MONTH_COL = "created_month"
RIDES_BY_MONTH = build_schema(RIDES, created_month=DATE)

ROSTER = build_schema(customer_id=LONG, joining_date=TIMESTAMP)

RIDE_EXTRACT = build_schema(
    line_id=LONG,
    order_id=LONG,
    customer_request_id=STRING,
    created_date=STRING,
    status=STRING,
    ride=STRING,
)

# Model artifacts used by downstream stages

SEGMENT_LABELS = build_schema(customer_request_id=LONG, cluster=LONG)
TARGET_LABELS = build_schema(customer_request_id=LONG, assigned_cluster=LONG)
FEATURE_PROFILES = build_schema(cluster=LONG, **dict.fromkeys(FEATURE_COLUMNS, DOUBLE))

# Intermediate aggregates for feature computation

ORDER_TOTALS = build_schema(
    first_order_date=TIMESTAMP,
    last_order_date=TIMESTAMP,
    delivered_orders=LONG,
    total_requests=LONG,
)
DAY_TOTALS = build_schema(ORDER_TOTALS, day=DATE)

# Daily run outputs

CUSTOMER_FEATURES = build_schema(
    customer_request_id=LONG,
    first_order_date=TIMESTAMP,
    last_order_date=TIMESTAMP,
    delivered_orders=LONG,
    total_requests=LONG,
    request_days=LONG,
    recency=LONG,
    period_days=LONG,
    period_weeks=DOUBLE,
    avg_delivered_daily=DOUBLE,
    avg_requests_daily=DOUBLE,
    request_freq_daily=DOUBLE,
    delivered_freq_daily=DOUBLE,
    variance_delivered_daily=DOUBLE,
    avg_time_between_delivered=DOUBLE,
)
NUMERIC_FEATURE_COLUMNS = tuple(
    field.name
    for field in CUSTOMER_FEATURES
    if field.name != CUSTOMER_COL and field.dataType != TIMESTAMP
)

TARGET_FEATURES = StructType(
    [
        field
        for field in CUSTOMER_FEATURES
        if field.name not in ("request_freq_daily", "delivered_freq_daily")
    ]
)

CUSTOMER_SEGMENTS = build_schema(CUSTOMER_FEATURES, cluster=LONG)
SEGMENT_PROFILES = build_schema(
    cluster=LONG, customers=LONG, **dict.fromkeys(NUMERIC_FEATURE_COLUMNS, DOUBLE)
)
TARGET_SEGMENTS = build_schema(TARGET_FEATURES, assigned_cluster=LONG)

TARGET_DAILY = build_schema(
    created_date=DATE,
    customer_request_id=LONG,
    assigned_cluster=LONG,
    rides=LONG,
    requests=LONG,
    joining_date=DATE,
)

SEGMENT_BASELINE = build_schema(
    created_date=DATE,
    cluster=LONG,
    total_rides=LONG,
    total_requests=LONG,
    unique_customers=LONG,
    avg_rides_per_customer=DOUBLE,
    avg_requests_per_customer=DOUBLE,
)

ATTRIBUTION = build_schema(
    TARGET_DAILY,
    avg_rides_per_customer=LONG,
    avg_requests_per_customer=LONG,
    incremental_rides=LONG,
    organic_rides=LONG,
    incremental_requests=LONG,
    organic_requests=LONG,
)
