"""Command-line interface with one subcommand per job and one option per job setting."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from swimmable.calendars import CalendarError
from swimmable.catalog import JOBS, STREAMS, Job
from swimmable.plans.cycle import snapshot_database
from swimmable.quirks import Quirk
from swimmable.rules import DEFAULT_RULES, Period, Rules
from swimmable.sources.csv_files import write_csv
from swimmable.sources.database import Database
from swimmable.sources.folders import Folder, StaleStateError, IncompleteOutputError
from swimmable.sources.season_periods import with_season_periods
from swimmable.sources.station_buckets import store_by_station
from swimmable.sources.tables import FULL_MEASUREMENTS, MonitoringTables, SchemaError
from swimmable.streaming.job import StreamJob


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if "rules" in arguments:
        try:
            arguments.rules = _rules(arguments)
        except (OSError, TypeError, ValueError) as error:
            parser.error(f"bad settings: {error}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"swimmable {arguments.command}").getOrCreate()
    try:
        if getattr(arguments, "season_periods", None):
            arguments.rules = with_season_periods(
                spark, arguments.rules, arguments.season_periods
            )
        result_df = arguments.run(spark, arguments)
    except (
        CalendarError,
        SchemaError,
        StaleStateError,
        IncompleteOutputError,
    ) as error:
        print(f"swimmable: {error}", file=sys.stderr)
        return 1
    if not arguments.save:
        result_df.show(truncate=False)
    elif arguments.format == "csv":
        write_csv(result_df, Folder(spark, arguments.save) / arguments.command)
    else:
        (Folder(spark, arguments.save) / arguments.command).store(result_df)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="swimmable", description=sys.modules[__package__].__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, handler: Job
    ) -> argparse.ArgumentParser:
        summary = description.splitlines()[0].replace("%", "%%")
        formatter = argparse.RawDescriptionHelpFormatter
        command = subparsers.add_parser(
            name, help=summary, description=description, formatter_class=formatter
        )
        command.add_argument(
            "--save", metavar="DIR", help=f"store the result in DIR/{name}"
        )
        command.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        command.set_defaults(run=handler)
        return command

    for name, job in JOBS.items():
        command = add_command(name, inspect.getdoc(job), _run_job)
        command.add_argument(
            "data_dir", help="folder of the input tables, or catalog:DATABASE"
        )
        for setting, default in _get_job_settings(job).items():
            _add_setting_option(command, setting, default)

    watch = add_command("watch", inspect.getdoc(_run_watch), _run_watch)
    watch.add_argument("stream", choices=STREAMS)
    watch.add_argument(
        "data_dir", help="folder of the station tables, or catalog:DATABASE"
    )
    watch.add_argument(
        "--inbox", required=True, help="folder in which new Parquet files land"
    )
    watch.add_argument(
        "--output-dir", required=True, help="folder of the results and checkpoint"
    )
    watch.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    watch.add_argument("--max-files-per-batch", type=int)
    watch.add_argument(
        "--max-file-age",
        default=StreamJob.max_file_age,
        help="forget, and skip, files this much older than the newest; default: %(default)s",
    )
    _add_rule_options(watch)

    snapshot = add_command(
        "snapshot_database", inspect.getdoc(snapshot_database), _run_snapshot
    )
    snapshot.add_argument("url", help="JDBC URL of the monitoring database")
    snapshot.add_argument("--output-dir", required=True)
    snapshot.add_argument(
        "--options", type=Path, help="TOML file of JDBC options, such as user"
    )
    snapshot.add_argument("--connections", type=int, default=Database.connections)
    _add_rule_options(snapshot)

    bucketing = add_command(
        "store_by_station", inspect.getdoc(store_by_station), _run_bucketing
    )
    bucketing.add_argument(
        "data_dir", help="folder of the input tables, or catalog:DATABASE"
    )
    bucketing.add_argument(
        "database", help="catalog database that has none of the three tables yet"
    )
    bucketing.add_argument(
        "--buckets", type=int, default=1024, help="default: %(default)s"
    )
    return parser


def _get_job_settings(job: Job) -> dict[str, object]:
    return job.__kwdefaults__ or {}


def _add_setting_option(
    command: argparse.ArgumentParser, name: str, default: object
) -> None:
    """Add a CLI option for a keyword parameter, inferring its type from the default value."""
    flag = f"--{name.replace('_', '-')}"
    help_text = "default: %(default)s"
    if isinstance(default, Rules):
        _add_rule_options(command)
    elif isinstance(default, Quirk):
        command.add_argument(
            flag, nargs="*", choices=Quirk.__members__, default=[default.name]
        )
    elif is_dataclass(default):
        for setting, value in vars(default).items():
            _add_setting_option(command, setting, value)
    elif default is None:
        command.add_argument(flag, metavar="PATH")
    elif isinstance(default, bool):
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        command.add_argument(
            flag, nargs="*", type=type(default[0]), default=default, help=help_text
        )
    else:
        arg_type = date.fromisoformat if isinstance(default, date) else type(default)
        command.add_argument(flag, type=arg_type, default=default, help=help_text)


def _add_rule_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--rules", type=Path, help="TOML file of limits and other settings"
    )
    command.add_argument(
        "--cycle", type=int, metavar="YEAR", help="cycle, with its usual period"
    )
    command.add_argument(
        "--period",
        type=date.fromisoformat,
        nargs=2,
        metavar=("START", "END"),
        help="period of record, both dates included",
    )
    command.add_argument(
        "--primary-days",
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="swimming season, such as 05-15 09-15; it may run across New Year",
    )
    command.add_argument(
        "--season-periods", metavar="TABLE", help="instances with own dates"
    )


def _rules(arguments: argparse.Namespace) -> Rules:
    rules = (
        Rules.from_toml(arguments.rules.read_text())
        if arguments.rules
        else DEFAULT_RULES
    )
    if arguments.cycle:
        rules = rules.for_cycle(arguments.cycle)
    if arguments.period:
        rules = replace(rules, period=Period(*arguments.period))
    if arguments.primary_days:
        first, last = arguments.primary_days
        calendar = replace(
            rules.calendar, first_primary_day=first, last_primary_day=last
        )
        rules = replace(rules, calendar=calendar)
    return rules


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.command]

    def resolve(name: str, default: object) -> object:
        if isinstance(default, Quirk):
            return Quirk.named(getattr(arguments, name))
        if name in arguments:
            return getattr(arguments, name)
        return replace(
            default, **{field: getattr(arguments, field) for field in vars(default)}
        )

    settings = {
        name: resolve(name, default) for name, default in _get_job_settings(job).items()
    }
    return job(spark, arguments.data_dir, **settings)


def _run_watch(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the files that have landed in an inbox since its last run."""
    folder = Folder(spark, arguments.output_dir)
    job_class = STREAMS[arguments.stream]
    job = job_class(folder, arguments.data_dir, arguments.rules, arguments.max_file_age)
    if not arguments.every:
        return job.catch_up(arguments.inbox, arguments.max_files_per_batch)
    writer = job.watch(arguments.inbox, arguments.max_files_per_batch)
    writer.trigger(processingTime=arguments.every).start().awaitTermination()
    return job.results()


def _run_snapshot(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    options = tomllib.loads(arguments.options.read_text()) if arguments.options else {}
    database = Database(arguments.url, options, arguments.connections)
    return snapshot_database(
        spark, database, output_dir=arguments.output_dir, rules=arguments.rules
    )


def _run_bucketing(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    tables = MonitoringTables.read(spark, arguments.data_dir, FULL_MEASUREMENTS)
    store_by_station(tables, arguments.database, arguments.buckets)
    return spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", {"database": arguments.database}
    )
