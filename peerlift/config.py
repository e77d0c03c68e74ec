"""Run configuration and the date ranges derived from it."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)

# Default maximum rows per file or database batch for tables published downstream.
BATCH_ROWS = 100_000

# Maximum segments per model. Centroids are collected to the driver and embedded in query plans.
MAX_SEGMENTS = 1_000


@dataclass(frozen=True)
class DateRange:
    """A range of full calendar days from `first` to `last`, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def trailing(cls, last: date, lookback_days: int) -> DateRange:
        """Return the range covering `last` and the `lookback_days` days before it."""
        return cls(last - timedelta(days=lookback_days), last)

    @property
    def end(self) -> date:
        """The day after the range, whose midnight is the exclusive upper bound for timestamps."""
        return self.last + ONE_DAY

    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=n) for n in range((self.end - self.first).days)
        ]

    def months(self) -> list[DateRange]:
        """Split the range at month boundaries into contiguous, non-overlapping slices."""
        slices = []
        slice_start = self.first
        while slice_start <= self.last:
            month_end = slice_start.replace(
                day=calendar.monthrange(slice_start.year, slice_start.month)[1]
            )
            slices.append(DateRange(slice_start, min(month_end, self.last)))
            slice_start = slices[-1].end
        return slices


@dataclass(frozen=True)
class RunConfig:
    """All settings that determine a run's results. The run date is explicit so that runs are reproducible.

    Attributes:
        run_date: The last ride date to include.
        lookback_days: The number of days before the run date that the population window covers.
        history_start: The first day of the enrolled customers' ride history.
        segments: The number of segments to fit.
        starts: The number of independent k-means initializations. The lowest-cost fit is kept.
        seed: The seed for all random sampling.
        outlier_threshold: The z-score above which a customer is excluded from the fit.
        default_segment: The segment assigned to unlabelled customers. The default, 0, is also a real
            segment; use -1 to keep unlabelled customers separate.
    """

    run_date: date
    lookback_days: int = 56
    history_start: date = date(2024, 3, 1)
    segments: int = 5
    starts: int = 10
    seed: int = 42
    outlier_threshold: float = 3.0
    default_segment: int = 0

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")
        if self.segments < 1 or self.starts < 1:
            raise ValueError("segments and starts must be at least 1")
        if self.segments > MAX_SEGMENTS:
            raise ValueError(
                f"A segment model may have at most {MAX_SEGMENTS} segments"
            )
        if self.history_start > self.run_date:
            raise ValueError(
                f"history_start {self.history_start} lies after the run date {self.run_date}"
            )

    @property
    def window(self) -> DateRange:
        """The lookback window used for population features and baselines."""
        return DateRange.trailing(self.run_date, self.lookback_days)

    @property
    def earlier_window(self) -> DateRange:
        """The window of equal length that ends the day before `window` begins."""
        return DateRange.trailing(self.window.first - ONE_DAY, self.lookback_days)

    @property
    def history(self) -> DateRange:
        """The date range of the enrolled customers' ride history."""
        return DateRange(self.history_start, self.run_date)

    @property
    def attributed_days(self) -> DateRange:
        """The intersection of `history` and `window`."""
        return DateRange(max(self.history_start, self.window.first), self.run_date)

    @property
    def needed_days(self) -> DateRange:
        """The union of `history` and `window`, which is the full range that a daily run reads."""
        return DateRange(min(self.history_start, self.window.first), self.run_date)
