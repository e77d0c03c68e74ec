"""Row-level status flags and counts for the ride log."""

from pyspark.sql import Column
from pyspark.sql.functions import when, zeroifnull

from peerlift.functions.columns import ColumnOrName, as_column

# Order statuses used in the metrics. Matching is case- and whitespace-sensitive.
DELIVERED = "DELIVERED"
CANCELLED = "CANCELLED"


def _has_status(status: ColumnOrName, *statuses: str) -> Column:
    return when(as_column(status).isin(*statuses), 1).otherwise(0)


def is_delivered(status: ColumnOrName = "status") -> Column:
    """Return 1 for a delivered order, else 0."""
    return _has_status(status, DELIVERED)


def is_request(status: ColumnOrName = "status") -> Column:
    """Return 1 for a delivered or cancelled order, else 0. Behavior features use this definition of a request."""
    return _has_status(status, DELIVERED, CANCELLED)


def ride_count(ride: ColumnOrName = "ride") -> Column:
    """Return the row's ride count as reported by the source, or 0 if it is null."""
    return zeroifnull(ride)


def request_count(
    ride: ColumnOrName = "ride", status: ColumnOrName = "status"
) -> Column:
    """Return the row's ride count, plus 1 if cancelled. Attribution uses this definition of a request.

    A null ride count gives 0, even for a cancelled order.
    """
    return zeroifnull(as_column(ride) + _has_status(status, CANCELLED))
