"""Column expressions that split a customer's activity into incremental and organic."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when, zeroifnull

from peerlift.functions.columns import ColumnOrName, as_column


def segment_or_default(label: ColumnOrName, default: int | Column | None = 0) -> Column:
    return coalesce(label, lit(default)).cast("long")


def per_customer(amount: ColumnOrName, customer_count: ColumnOrName) -> Column:
    """Divide `amount` by `customer_count`, returning 0 if there are no customers."""
    return zeroifnull(try_divide(amount, customer_count))


def round_baseline(average: ColumnOrName) -> Column:
    """Round to the nearest integer using half-even rounding: 0.5 gives 0; 1.5 and 2.5 give 2."""
    return rint(average).cast("long")


def incremental(
    actual: ColumnOrName,
    baseline: ColumnOrName,
    before_enrollment: Column | bool = False,
) -> Column:
    """Return the activity above the baseline, floored at 0.

    The result is 0 before enrollment. Otherwise a missing baseline gives null, since 0 would imply that all
    of the activity was organic.
    """
    actual = as_column(actual)
    baseline = as_column(baseline)
    return when(lit(before_enrollment) | (actual < baseline), 0).otherwise(
        actual - baseline
    )


def organic(actual: ColumnOrName, incremental_activity: ColumnOrName) -> Column:
    """Return the activity not attributed to the campaign."""
    return as_column(actual) - as_column(incremental_activity)
