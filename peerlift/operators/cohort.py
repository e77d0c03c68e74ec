"""Pre- and post-enrollment daily totals for enrolled customers, computed in a single scan of the ride log."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    when,
    xxhash64,
)

from peerlift.config import DateRange
from peerlift.functions.dates import to_day
from peerlift.operators.activity import as_totals, customer_days, merge_totals
from peerlift.operators.enrollment import (
    spans_after_enrollment,
    spans_before_enrollment,
)
from peerlift.operators.frames import filter_by_period, require_columns
from peerlift.operators.joins import bloom_might_contain
from peerlift.operators.spans import join_spans, count_spans
from peerlift.schemas import (
    CUSTOMER_COL,
    REQUIRED_RIDE_COLUMNS,
    ROSTER,
    ROSTER_CUSTOMER_COL,
)
from peerlift.session import get_broadcast_limit, materialize


@dataclass(frozen=True)
class MaterializedSpans:
    """Precomputed `spans_after_enrollment` and `count_enrollments` results for a roster, reused across ride batches."""

    after: DataFrame
    counts: tuple[int, int]


def count_enrollments(roster: DataFrame) -> tuple[int, int]:
    """Return the total and per-customer maximum count of roster rows without nulls, as upper bounds on `count_spans`."""
    return count_spans(_get_enrollment_days(roster))


@dataclass(frozen=True)
class Cohort:
    """Rides of roster customers in a period. A ride counts once for each enrollment it precedes or follows.

    Attributes:
        shared: Whether both `days_before` and `days_after` will be used. If so, their partial aggregates
            are materialized so that the ride log is scanned only once.
        spans: Precomputed spans for this roster and period, if available.
    """

    rides: DataFrame
    roster: DataFrame
    period: DateRange
    shared: bool = False
    spans: MaterializedSpans | None = None

    def days_before(self) -> DataFrame:
        """Return `customer_days` totals for rides strictly before an enrollment."""
        return merge_totals(
            self._within(spans_before_enrollment(self.roster, self.period)),
            weight="enrollments",
        )

    def days_after(self) -> DataFrame:
        """Return `customer_days` totals for rides strictly after an enrollment, with the latest preceding `joining_date`."""
        require_columns(self.rides.columns, REQUIRED_RIDE_COLUMNS, "the ride log")
        latest_joining_date = to_day(F.max("joining_date")).alias("joining_date")
        return merge_totals(
            self._after, weight="enrollments", also=[latest_joining_date]
        )

    def has_days_after(self) -> bool:
        """Return whether `days_after` is non-empty, short-circuiting on the first matching ride."""
        return not self._after.isEmpty()

    @cached_property
    def _after(self) -> DataFrame:
        return self._within(
            self.spans.after
            if self.spans
            else spans_after_enrollment(self.roster, self.period)
        )

    def _within(self, spans: DataFrame) -> DataFrame:
        return join_spans(self._pieces, spans, "first_order_date", self._counts)

    @cached_property
    def _listings(self) -> DataFrame:
        return _get_enrollment_days(self.roster)

    @cached_property
    def _counts(self) -> tuple[int, int]:
        return self.spans.counts if self.spans else count_enrollments(self.roster)

    @cached_property
    def _pieces(self) -> DataFrame:
        """Partial ride aggregates that never cross an enrollment boundary.

        For a small roster that is joined only once, each ride stays a separate row. Otherwise rides are grouped by
        day, or by exact timestamp on the customer's enrollment days. A roster too large to broadcast is replaced by
        bounded-size Bloom filters, whose false positives only produce additional, finer-grained aggregates.
        """
        rides = filter_by_period(self.rides, self.period).withColumn(
            "day", to_day("created_date")
        )
        num_enrollments, _ = self._counts
        if num_enrollments > get_broadcast_limit(rides.sparkSession):
            customer_id = col(CUSTOMER_COL).cast("long")
            rides = rides.filter(
                bloom_might_contain(
                    xxhash64(customer_id), self._listings, num_enrollments
                )
            )
            is_enrollment_day = bloom_might_contain(
                xxhash64(customer_id, "day"), self._listings, num_enrollments
            )
        elif self.shared:
            enrollment_days = self._listings.groupBy(CUSTOMER_COL).agg(
                collect_set("day").alias("enrollment_days")
            )
            rides = rides.join(broadcast(enrollment_days), CUSTOMER_COL)
            is_enrollment_day = array_contains("enrollment_days", col("day"))
        else:
            return as_totals(rides)
        keyed_rides = rides.withColumn(
            "instant", when(is_enrollment_day, col("created_date"))
        )
        return materialize(
            customer_days(keyed_rides, (CUSTOMER_COL, "instant")).drop("instant")
        )


def _get_enrollment_days(roster: DataFrame) -> DataFrame:
    valid_roster = roster.dropna(subset=ROSTER.names)
    return valid_roster.select(
        col(ROSTER_CUSTOMER_COL).alias(CUSTOMER_COL),
        to_day("joining_date").alias("day"),
    )
