"""Column expressions for customer behavior features."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, when

from peerlift.functions.columns import ColumnOrName, as_column
from peerlift.functions.dates import whole_days_between


def active_period(
    first_order_time: ColumnOrName, last_order_time: ColumnOrName
) -> Column:
    """Return the number of whole days between the first and last order, plus 1."""
    return whole_days_between(first_order_time, last_order_time) + 1


def daily_rate(
    count: ColumnOrName, period_days: ColumnOrName = "period_days"
) -> Column:
    return as_column(count) / as_column(period_days)


def average_delivery_gap(period_days: ColumnOrName, deliveries: ColumnOrName) -> Column:
    """Divide the active period by the number of gaps between deliveries; return the full period if there are none."""
    return as_column(period_days) / greatest(as_column(deliveries) - 1, lit(1))


def count_variance(count: Column) -> Column:
    """Aggregate integer counts into their sample variance: 0 for one value and null for none.

    Integer sums are exact, so unlike `var_samp` the result does not depend on row order. Customers with
    identical behavior get bit-identical features, which tie-breaking and reproducibility rely on.
    """
    value = count.cast("double")
    n = F.count(value)
    numerator = n * F.sum(value * value) - F.sum(value) * F.sum(value)
    return when(n > 1, greatest(numerator, lit(0.0)) / (n * (n - 1))).when(n == 1, 0.0)
