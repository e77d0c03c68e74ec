"""Segment customers and attribute a campaign's lift."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from peerlift import schemas
from peerlift.config import BATCH_ROWS, DateRange, RunConfig
from peerlift.operators.attribution import Campaign
from peerlift.plans import backfill, handover
from peerlift.plans.corrections import RideLog
from peerlift.plans.daily_run import STAGE_NAMES, Retries
from peerlift.plans.database_run import DatabaseRun, DatabaseTable
from peerlift.plans.month_extract import extract_months
from peerlift.plans.rolling_population import RollingPopulation
from peerlift.plans.stages import TABLE_NAMES
from peerlift.queries import catalog
from peerlift.session import build_session, materialize
from peerlift.sources.database import Database
from peerlift.sources.extract import ingest_extract
from peerlift.sources.inputs import read_parquet, read_rides
from peerlift.streaming.attribution import (
    AttributionStream,
    BaselineStream,
    SlidingAttribution,
)
from peerlift.streaming.features import FeatureStream
from peerlift.streaming.ingest import RideIngest
from peerlift.streaming.jobs import StreamJob, read_stream
from peerlift.streaming.matching import EnrollmentMatching
from peerlift.streaming.target_daily import TargetDailyStream

MODEL_TABLES = {
    "customer_segments": schemas.SEGMENT_LABELS,
    "segment_profiles": schemas.FEATURE_PROFILES,
    "target_segments": schemas.TARGET_LABELS,
}


def database_file(path: str) -> Database:
    """Load a `Database` from a JSON config file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(path).read_text()))


def sink(text: str) -> tuple[str, DatabaseTable]:
    """Parse TABLE=NAME@JSON_FILE into an output table name and its destination."""
    table, destination = text.split("=", 1)
    name, path = destination.split("@", 1)
    return table, DatabaseTable(database_file(path), name)


DATABASE = {"type": database_file, "metavar": "JSON_FILE"}
OPTIONS = {
    "--rides": {
        "required": True,
        "help": "the ride log: a Parquet path, or a table of --rides-database",
    },
    "--roster": {
        "required": True,
        "help": "the roster: a Parquet path, or a table of --roster-database",
    },
    "--output": {
        "required": True,
        "help": "the folder for the tables and the progress records",
    },
    "--model": {
        "required": True,
        "help": "the output folder of the daily run whose segments to use",
    },
    "--rides-database": {**DATABASE, "help": "the database that holds the ride log"},
    "--roster-database": {**DATABASE, "help": "the database that holds the roster"},
    "--publish-to": {
        **DATABASE,
        "help": "a database that gets a copy of all tables, under their own names",
    },
    "--sink": {
        "type": sink,
        "action": "append",
        "default": [],
        "metavar": "TABLE=NAME@JSON_FILE",
        "help": "publish one table under this name in this database; may be repeated",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on text that cannot be parsed, instead of taking it for null",
    },
    "--retry-wait": {
        "type": float,
        "default": Retries.delay_seconds,
        "help": "seconds; default: %(default)s",
    },
    "--keep-model": {
        "dest": "model",
        "help": "the output folder of a run whose segments replace a fresh fit",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the stages that this run date has finished",
    },
    "--until": {
        "choices": STAGE_NAMES,
        "default": STAGE_NAMES[-1],
        "help": "the last stage to run",
    },
    "--rows-per-file": {
        "type": int,
        "default": BATCH_ROWS,
        "help": "0 for no limit; default: %(default)s",
    },
    "--redo": {"action": "store_true", "help": "compute finished partitions again"},
    "--extract": {
        "required": True,
        "help": "the Parquet path of a text export of orders",
    },
    "--load": {"help": "a Parquet ride log with which to replace the stored one first"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "--partitions": {
        "type": int,
        "help": "how many ways to split a new stream's state; best about one per core",
    },
    "--export": {
        "help": "a new path that gets the table as plain Parquet once the stream has caught up"
    },
    "--data": {"required": True, "help": "the folder of input tables"},
    "--save": {
        "help": "a new Parquet path for the result; without it, the first rows are shown"
    },
    "name": {
        "choices": catalog(),
        "metavar": "NAME",
        "help": "a name that the list command shows",
    },
}


class Commands:
    """CLI subcommands and the helpers that load their inputs."""

    def __init__(self, options: argparse.Namespace) -> None:
        self.options = options
        self.output = options.output
        self.config = RunConfig(
            **{
                field.name: getattr(options, field.name)
                for field in dataclasses.fields(RunConfig)
            }
        )
        self.spark = build_session()

    def run(self) -> None:
        """Run the six daily stages and write their seven output tables."""
        options = self.options
        model = (
            (self._model("customer_segments"), self._model("segment_profiles"))
            if options.model
            else None
        )
        rides = (
            DatabaseTable(options.rides_database, options.rides)
            if options.rides_database
            else self._whole_log()
        )
        roster = (
            DatabaseTable(options.roster_database, options.roster)
            if options.roster_database
            else self._roster()
        )
        sinks = {
            name: DatabaseTable(options.publish_to, name)
            for name in TABLE_NAMES
            if options.publish_to
        }
        DatabaseRun(
            self.spark,
            rides,
            roster,
            self.output,
            self.config,
            sinks=sinks | dict(options.sink),
            retries=Retries(delay_seconds=options.retry_wait),
            strict=options.strict,
            model=model,
            rows_per_file=options.rows_per_file,
        ).run(options.resume, options.until)

    def query(self) -> None:
        """Show or save the result of a named query."""
        result = catalog()[self.options.name](
            self.spark, self.options.data, self.config
        )
        if self.options.save:
            result.write.parquet(self.options.save)
        else:
            result.show(truncate=40)

    def extract_months(self) -> None:
        """Extract the ride history into one directory per month."""
        history = self.config.history
        manifest = extract_months(
            self._rides(history, once=False),
            history,
            self.output,
            redo=self.options.redo,
        )
        manifest.orderBy("slice_start").show(len(history.months()), truncate=False)

    def roll_population(self) -> None:
        """Advance the rolling population table to the run date."""
        population = RollingPopulation(
            self.spark, self.output, self.config.lookback_days
        )
        population.advance(
            self._rides(self.config.window, once=False), self.config.run_date
        )

    def correct_rides(self) -> None:
        """Upsert a text export into the stored ride log and quarantine invalid records."""
        ride_log = RideLog(self.spark, self.output)
        if self.options.load:
            ride_log.load(
                read_parquet(
                    self.spark,
                    self.options.load,
                    schemas.RIDES,
                    required=schemas.ORDERS.names,
                )
            )
        extract = read_parquet(self.spark, self.options.extract, schemas.RIDE_EXTRACT)
        ingest_extract(extract, self.output, self.options.strict)
        ride_log.apply(extract, loaded_at=self.config.run_date)

    def backfill_features(self) -> None:
        """Backfill point-in-time features for each past weekly run date."""
        rides = self._rides(self.config.history)
        run_dates = backfill.weekly_run_dates(self.config)
        backfill.backfill_features(
            rides,
            run_dates,
            self.output,
            self.config.lookback_days,
            redo=self.options.redo,
        )

    def backfill_attribution(self) -> None:
        """Backfill attribution over the full history, month by month."""
        rides = self._whole_log()
        model = self._model("segment_profiles"), self._model("target_segments")
        backfill.backfill_attribution(
            rides,
            self._roster(),
            *model,
            self.output,
            self.config,
            redo=self.options.redo,
        )

    def stream_rides(self) -> None:
        """Ingest incoming ride files and deduplicate redelivered rows."""
        self._follow(RideIngest(self._ride_stream(), self.output))

    def stream_features(self) -> None:
        """Update customer features as ride files arrive."""
        self._follow(
            FeatureStream(self._ride_stream(), self.output, self.config.window)
        )

    def stream_baseline(self) -> None:
        """Update the segment baseline as ride files arrive."""
        self._follow(
            BaselineStream(
                self._ride_stream(),
                self._model("customer_segments"),
                self.output,
                self.config,
            )
        )

    def stream_target_daily(self) -> None:
        """Update target customers' daily totals as ride and roster files arrive."""
        streams = self._ride_stream(), self._roster_stream()
        self._follow(
            TargetDailyStream(
                *streams, self._model("target_segments"), self.output, self.config
            )
        )

    def stream_attribution(self) -> None:
        """Update the attribution table as ride files arrive."""
        self._follow(AttributionStream(self._live_campaign(), self.output))

    def stream_sliding(self) -> None:
        """Update attribution over a sliding window, advancing the run date with the load times of new ride files."""
        self._follow(SlidingAttribution(self._live_campaign(), self.output))

    def stream_matching(self) -> None:
        """Match enrollments to segments as roster files arrive."""
        rides = self._whole_log()
        profiles = self._model("segment_profiles")
        self._follow(
            EnrollmentMatching(
                self._roster_stream(), rides, profiles, self.output, self.config
            )
        )

    def _whole_log(self) -> DataFrame:
        return read_rides(self.spark, self.options.rides)

    def _rides(self, period: DateRange, once: bool = True) -> DataFrame:
        """Read the rides in `period`. If `once` is set, materialize database reads to avoid repeating the query."""
        if self.options.rides_database is None:
            return read_rides(self.spark, self.options.rides, period)
        rides = self.options.rides_database.read_rides(
            self.spark, self.options.rides, period, self.options.strict
        )
        return materialize(rides) if once else rides

    def _roster(self) -> DataFrame:
        if self.options.roster_database is None:
            return read_parquet(self.spark, self.options.roster, schemas.ROSTER)
        return handover.fetch_roster(
            self.spark, self.options.roster_database, self.options.roster
        )

    def _model(self, table: str) -> DataFrame:
        """Read and materialize a model table, since a daily run may overwrite it while this job is running."""
        return materialize(
            read_parquet(
                self.spark, f"{self.options.model}/{table}", MODEL_TABLES[table]
            )
        )

    def _ride_stream(self) -> DataFrame:
        return read_stream(self.spark, self.options.rides, schemas.RIDES)

    def _roster_stream(self) -> DataFrame:
        return read_stream(self.spark, self.options.roster, schemas.ROSTER)

    def _live_campaign(self) -> Campaign:
        labels = self._model("customer_segments"), self._model("target_segments")
        return Campaign(self._ride_stream(), self._roster(), *labels, self.config)

    def _follow(self, job: StreamJob) -> None:
        job.start(self.options.every, self.options.partitions).awaitTermination()
        if self.options.export:
            job.result().write.parquet(self.options.export)


RIDES_OPTIONS = ("--rides", "--rides-database", "--strict")
ROSTER_OPTIONS = ("--roster", "--roster-database")
OUTPUT_OPTIONS = ("--output", "--rows-per-file", "--publish-to", "--sink")
STREAM_OPTIONS = ("--output", "--every", "--partitions", "--export")
COMMAND_OPTIONS: dict[Callable[[Commands], None], Sequence[str]] = {
    Commands.run: (
        *RIDES_OPTIONS,
        *ROSTER_OPTIONS,
        *OUTPUT_OPTIONS,
        "--keep-model",
        "--resume",
        "--until",
        "--retry-wait",
    ),
    Commands.query: ("name", "--data", "--save"),
    Commands.extract_months: (*RIDES_OPTIONS, "--output", "--redo"),
    Commands.roll_population: (*RIDES_OPTIONS, "--output"),
    Commands.correct_rides: ("--extract", "--load", "--output", "--strict"),
    Commands.backfill_features: (*RIDES_OPTIONS, "--output", "--redo"),
    Commands.backfill_attribution: (
        "--rides",
        *ROSTER_OPTIONS,
        "--model",
        "--output",
        "--redo",
    ),
    Commands.stream_rides: ("--rides", *STREAM_OPTIONS),
    Commands.stream_features: ("--rides", *STREAM_OPTIONS),
    Commands.stream_baseline: ("--rides", "--model", *STREAM_OPTIONS),
    Commands.stream_target_daily: ("--rides", "--roster", "--model", *STREAM_OPTIONS),
    Commands.stream_attribution: (
        "--rides",
        *ROSTER_OPTIONS,
        "--model",
        *STREAM_OPTIONS,
    ),
    Commands.stream_sliding: ("--rides", *ROSTER_OPTIONS, "--model", *STREAM_OPTIONS),
    Commands.stream_matching: ("--rides", "--roster", "--model", *STREAM_OPTIONS),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="peerlift", description=__doc__)
    parser.set_defaults(
        command=None, output=None, rides_database=None, roster_database=None
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for command, flags in COMMAND_OPTIONS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **OPTIONS[flag])
        _add_run_settings(subparser)
    return parser


def _add_run_settings(parser: argparse.ArgumentParser) -> None:
    """Add a command-line option for each `RunConfig` field."""
    settings = parser.add_argument_group("run settings")
    settings.add_argument(
        "--run-date",
        type=date.fromisoformat,
        required=True,
        help="the last day whose rides count",
    )
    for field in dataclasses.fields(RunConfig):
        if field.default is not dataclasses.MISSING:
            parse = (
                date.fromisoformat
                if isinstance(field.default, date)
                else type(field.default)
            )
            flag = "--" + field.name.replace("_", "-")
            settings.add_argument(
                flag, type=parse, default=field.default, help="default: %(default)s"
            )


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    if options.command is None:
        for name, query in catalog().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("peerlift").setLevel(logging.INFO)
    options.command(Commands(options))
