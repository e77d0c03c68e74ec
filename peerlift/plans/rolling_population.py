"""A rolling-window population table, updated incrementally to avoid a full daily reload."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, pmod, unix_date

from peerlift.config import ONE_DAY, DateRange
from peerlift.functions.dates import EPOCH, to_day
from peerlift.operators.frames import filter_by_period
from peerlift.plans.reruns import filter_loaded_as_of
from peerlift.schemas import DATE, LONG, RIDES, build_schema
from peerlift.session import materialize
from peerlift.sources.tables import ParquetTable


class RollingPopulation:
    """The rides in the lookback window, with `added_on` holding the run date on which each was added.

    The table is a ring buffer with one `slot` partition per day of the window. Each new day overwrites
    the slot of the day that just expired, so storage never exceeds one window. Late-arriving rows go to
    a separate `visible_on` subpartition of their day's slot, keyed by the date they became visible. The
    only stored rows ever rewritten are those of the last run date, since that day may have been incomplete.
    """

    def __init__(
        self, spark: SparkSession, output: str, lookback_days: int = 56
    ) -> None:
        self.lookback_days = lookback_days
        schema = build_schema(RIDES, added_on=DATE, slot=LONG, visible_on=DATE)
        self.table = ParquetTable(
            spark,
            output,
            "rolling_population",
            schema,
            partition_by=["slot", "visible_on"],
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("slot", "visible_on")

    def advance(self, rides: DataFrame, run_date: date) -> None:
        """Update the table to its state as of `run_date`. Do nothing if it is already past that date."""
        first_run, last_run = self._progress() or (run_date, None)
        if last_run is not None and run_date < last_run:
            return
        window = DateRange.trailing(run_date, self.lookback_days)
        day = to_day("created_date")
        # The date a row first becomes visible is independent of the run history. An update that skips
        # days or follows an interrupted run therefore writes the same partitions as daily updates would.
        visible_on = greatest(day, to_day("loaded_at"), lit(first_run - ONE_DAY))
        metadata_cols = {
            "slot": pmod(unix_date(day), lit(self.lookback_days + 1)),
            "visible_on": visible_on,
            "added_on": greatest(visible_on, lit(first_run)),
        }
        visible_rides = filter_loaded_as_of(
            filter_by_period(rides, window), run_date
        ).withColumns(metadata_cols)
        if last_run is None:
            self.table.replace(visible_rides)
        else:
            self._add(visible_rides, last_run, window)
        run_dates = {
            "first_run": first_run.isoformat(),
            "run_date": run_date.isoformat(),
        }
        self.table.save_record(
            "reached", {**run_dates, "lookback_days": self.lookback_days}
        )

    def _add(self, visible_rides: DataFrame, last_run: date, window: DateRange) -> None:
        """Write the rows that became visible after `last_run`, plus that day's rows if their count has changed."""
        day = to_day("created_date")
        visible_on = col("visible_on")
        new_rides = materialize(visible_rides.filter(visible_on >= last_run))
        existing = filter_by_period(self.table.read(), window)
        if (
            new_rides.filter(visible_on == last_run).count()
            == existing.filter(visible_on == last_run).count()
        ):
            new_rides = new_rides.filter(visible_on > last_run)
        for new_day in window.days():
            if new_day > last_run:
                slot = (new_day - EPOCH).days % (self.lookback_days + 1)
                self.table.replace_partition(new_rides.filter(day == new_day), slot)
        self.table.replace_partitions(new_rides.filter(day <= last_run))

    def _progress(self) -> tuple[date, date] | None:
        """Return the first and last processed run dates, or None if no run has been recorded."""
        record = self.table.record("reached")
        if record is None:
            return None
        if record["lookback_days"] != self.lookback_days:
            raise ValueError(
                f"{self.table.path} was built with a lookback of {record['lookback_days']} days"
            )
        return date.fromisoformat(record["first_run"]), date.fromisoformat(
            record["run_date"]
        )
