"""Command-line interface. Run with ``python -m skylull <command>`` or through spark-submit."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame

from skylull.operators.delivered_files import audit, union_by_position
from skylull.plans import cleaning, incremental, intake, studies
from skylull.plans.compaction import MergedFolders, compact_folders
from skylull.plans.delay_reports import store_delay_reports
from skylull.plans.restatement import RestatedFlights
from skylull.plans.traffic_reports import (
    load_duration_series,
    store_traffic_reports,
    traffic_reports,
)
from skylull.queries.catalog import TOPICS, get_all_queries, get_topic_queries
from skylull.queries.traffic import PREVIEW_ROWS
from skylull.session import build_session
from skylull.sources.csv_files import CsvFiles
from skylull.sources.feeds import FEEDS
from skylull.sources.inputs import Inputs
from skylull.sources.lookups import lookup_entries
from skylull.sources.tables import write_csv, write_table
from skylull.streaming.aircraft import Duties, LastSeen
from skylull.streaming.delays import MeanDelays
from skylull.streaming.deliveries import read_feed_stream
from skylull.streaming.flights import CleanFlights, DistinctFlights, MatchedFlights
from skylull.streaming.job import StreamJob
from skylull.streaming.traffic import RouteMonths, WeeklyDepartures
from skylull.study import Study

MAX_DISPLAY_ROWS = 20
INPUT_NAMES = ("tracked", "filed", "regions", "aircraft", "lockdowns", "landing")

STREAM_JOBS: dict[str, Callable[[Inputs, str, Study], StreamJob]] = {
    "clean": lambda inputs, folder, study: CleanFlights(
        inputs.spark, folder, inputs.scope(study), inputs.lockdowns()
    ),
    "distinct": lambda inputs, folder, _: DistinctFlights(inputs.spark, folder),
    "route-months": lambda inputs, folder, study: RouteMonths(
        inputs.spark, folder, study
    ),
    "weekly": lambda inputs, folder, _: WeeklyDepartures(
        inputs.spark, folder, inputs.aircraft()
    ),
    "duties": lambda inputs, folder, study: Duties(inputs.spark, folder, study),
    "last-seen": lambda inputs, folder, _: LastSeen(inputs.spark, folder),
    "delay-means": lambda inputs, folder, study: MeanDelays(
        inputs.spark, folder, study
    ),
    "pairs": lambda inputs, folder, _: MatchedFlights(inputs.spark, folder),
}

Command = Callable[[Namespace, Inputs, Study], DataFrame | None]
Option = tuple[str, dict]

OUTPUT = ("--output", {"required": True, "help": "where to write"})
CLEAN = ("--clean", {"required": True, "help": "the stored cleaned table"})
FORMAT = ("--format", {"choices": ("csv", "parquet"), "default": "csv"})
EXPORT = (
    "--export",
    {"help": "afterwards, copy the current rows here as plain Parquet"},
)

_ARGPARSE_KWARGS_BY_TYPE = {tuple: {"nargs": "*"}, date: {"type": date.fromisoformat}}
_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@command("traffic-study", OUTPUT)
def _traffic_study(args: Namespace, inputs: Inputs, study: Study) -> DataFrame:
    """Run or resume the whole traffic study."""
    return studies.run_traffic_study(inputs, args.output, study)


@command(
    "delay-study",
    OUTPUT,
    ("--cleaning", {"action": BooleanOptionalAction, "default": True}),
    ("--reports", {"action": BooleanOptionalAction, "default": True}),
)
def _delay_study(args: Namespace, inputs: Inputs, study: Study) -> DataFrame:
    """Run or resume the delay study, or just one of its two stages."""
    return studies.run_delay_study(
        inputs, args.output, study, clean=args.cleaning, report=args.reports
    )


@command(
    "clean-tracked",
    OUTPUT,
    FORMAT,
    (
        "--whole-days",
        {"action": "store_true", "help": "let periods take in their whole last day"},
    ),
)
def _clean_tracked(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Clean the tracked feed into a new table."""
    cleaning.store_clean_tracked(
        inputs, args.output, study, args.format, whole_days=args.whole_days
    )


@command("clean-filed", OUTPUT, FORMAT)
def _clean_filed(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Clean the filed feed into a new table."""
    cleaning.store_clean_filed(inputs, args.output, study, args.format)


@command("preview", CLEAN)
def _preview(args: Namespace, inputs: Inputs, study: Study) -> DataFrame:
    """Show a few rows of a cleaned tracked table."""
    return cleaning.load_clean_tracked(inputs.spark, args.clean).limit(PREVIEW_ROWS)


@command(
    "traffic-reports",
    CLEAN,
    OUTPUT,
    ("--only", {"nargs": "+", "choices": list(traffic_reports())}),
    ("--append", {"action": "store_true", "help": "add to existing report folders"}),
)
def _traffic_reports(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Write the traffic reports from a cleaned tracked table."""
    store_traffic_reports(
        inputs.spark,
        args.clean,
        args.output,
        study,
        names=args.only,
        append=args.append,
    )


@command("delay-reports", CLEAN, OUTPUT, ("--side", {"choices": ("covid", "nocovid")}))
def _delay_reports(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Write the delay reports from a cleaned filed table."""
    during_covid = None if args.side is None else args.side == "covid"
    store_delay_reports(
        inputs.spark, args.clean, args.output, during_covid=during_covid
    )


@command(
    "series",
    ("--results", {"required": True, "help": "reports or merged files"}),
    OUTPUT,
)
def _series(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Write the hub's stored mean durations as chart series."""
    write_csv(load_duration_series(inputs.spark, args.results, study), args.output)


@command("compact", OUTPUT)
def _compact(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Merge each folder under --landing into one CSV file."""
    compact_folders(inputs.landing_files(), args.output)


@command("refresh", OUTPUT)
def _refresh(args: Namespace, inputs: Inputs, study: Study) -> DataFrame:
    """Recompact only the folders under --landing that have new files."""
    return MergedFolders(inputs.spark, args.output).refresh(inputs.path_of("landing"))


@command(
    "stack",
    ("files", {"nargs": "*"}),
    ("--columns", {"nargs": "+", "required": True}),
    OUTPUT,
)
def _stack(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Union CSV files, naming their columns by position."""
    write_csv(
        union_by_position(CsvFiles.at(inputs.spark, args.files), args.columns),
        args.output,
    )


@command("audit", OUTPUT, FORMAT)
def _audit(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Report on every file under --landing."""
    write_table(audit(inputs.landing_files()), args.output, args.format)


@command("lookups", OUTPUT, FORMAT)
def _lookups(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Write the three lookups as one typed table, to check how they are parsed."""
    paths = map(inputs.path_of, ("regions", "aircraft", "lockdowns"))
    write_table(lookup_entries(inputs.spark, *paths), args.output, args.format)


@command("load-files", OUTPUT)
def _load_files(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Load the flights under --landing and quarantine invalid data."""
    intake.load_tracked_files(inputs.landing_files(), args.output)


@command("ingest", OUTPUT)
def _ingest(args: Namespace, inputs: Inputs, study: Study) -> DataFrame:
    """Store both feeds as typed tables, with control totals for every delivery."""
    totals = intake.compute_control_totals(
        *intake.store_typed_feeds(inputs, args.output)
    )
    return write_table(totals, f"{args.output}/totals", "parquet")


@command("restate", OUTPUT, EXPORT)
def _restate(args: Namespace, inputs: Inputs, study: Study) -> DataFrame:
    """Build a cleaned table or restate it with revised lookups, and show what changed."""
    table = RestatedFlights(inputs.spark, args.output)
    changes = table.restate(
        inputs.raw_tracked(), inputs.scope(study), inputs.lockdowns()
    )
    _export(table.read(), args)
    return changes


@command("quarantine", OUTPUT)
def _quarantine(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Split the filed feed into valid and invalid rows."""
    intake.quarantine_filed(inputs.raw_filed(), args.output)


@command("update-clean", OUTPUT, EXPORT)
def _update_clean(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Incrementally load new tracked files into a cleaned table."""
    table = incremental.CleanTrackedFlights(inputs.spark, args.output)
    table.load(inputs.raw_tracked(), inputs.scope(study), inputs.lockdowns())
    _export(table.read(), args)


@command("update-filed", OUTPUT, EXPORT)
def _update_filed(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Merge filed deliveries into a table of current flights."""
    table = incremental.CurrentFiledFlights(inputs.spark, args.output)
    table.merge(inputs.raw_filed())
    _export(table.read(), args)


@command("update-counts", OUTPUT, EXPORT)
def _update_counts(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Merge new tracked files into monthly route counts."""
    report = incremental.MonthlyRouteCounts(inputs.spark, args.output)
    tracked = inputs.tracked()
    report.merge_timely_rows(tracked)
    report.merge_late_rows(tracked)
    _export(report.read(), args)


@command(
    "stream",
    ("job", {"choices": list(STREAM_JOBS)}),
    OUTPUT,
    EXPORT,
    (
        "--every",
        {"help": "keep running, with a batch at this interval, such as '5 minutes'"},
    ),
    (
        "--tracked-header",
        {"nargs": "+", "help": "the columns of tracked files, if they are CSV"},
    ),
    (
        "--filed-header",
        {"nargs": "+", "help": "the columns of filed files, if they are CSV"},
    ),
)
def _stream(args: Namespace, inputs: Inputs, study: Study) -> None:
    """Start or resume a streaming job on the folders given as --tracked and --filed."""
    job = STREAM_JOBS[args.job](inputs, args.output, study)
    feeds = [
        read_feed_stream(
            inputs.spark,
            inputs.path_of(name),
            FEEDS[name],
            getattr(args, f"{name}_header"),
        )
        for name in job.reads
    ]
    job.start(*feeds, every=args.every).awaitTermination()
    _export(job.read(), args)


@command(
    "query",
    ("name", {"choices": list(get_all_queries()), "metavar": "name"}),
    ("--output", {"help": "store the result here, in place of showing its first rows"}),
    ("--format", {"choices": ("csv", "parquet"), "default": "parquet"}),
)
def _query(args: Namespace, inputs: Inputs, study: Study) -> DataFrame | None:
    """Run a ready-made query on the tables in --data."""
    if args.data is None or study != Study():
        raise ValueError(
            "ready-made queries read the folder --data, with the default study"
        )
    result = get_all_queries()[args.name](inputs.spark, args.data)
    if args.output is None:
        return result
    write_table(result, args.output, args.format)
    return None


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_queries()
        return
    try:
        study = _study(args)
        result = _COMMANDS[args.command][0](args, _inputs(args), study)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parent_parser = ArgumentParser(add_help=False)
    input_group = parent_parser.add_argument_group("inputs, each Parquet or CSV")
    input_group.add_argument(
        "--data", help="a folder with all tables under their usual names"
    )
    for name in INPUT_NAMES:
        input_group.add_argument(f"--{name}", metavar="PATH")
    input_group.add_argument(
        "--multi-line", action="store_true", help="feed values may span lines"
    )
    study_group = parent_parser.add_argument_group("study")
    for field in fields(Study):
        field_type = type(field.default)
        type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(field_type, {"type": field_type})
        study_group.add_argument(
            f"--{field.name.replace('_', '-')}",
            default=field.default,
            help="default: %(default)s",
            **type_kwargs,
        )

    parser = ArgumentParser(
        prog="skylull", description="Flight traffic and delay studies."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[parent_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _study(args: Namespace) -> Study:
    study_kwargs = {field.name: getattr(args, field.name) for field in fields(Study)}
    tuple_kwargs = {
        name: tuple(value)
        for name, value in study_kwargs.items()
        if isinstance(value, list)
    }
    return Study(**(study_kwargs | tuple_kwargs))


def _inputs(args: Namespace) -> Inputs:
    spark = build_session()
    defaults = Inputs.in_folder(spark, args.data) if args.data else Inputs(spark)
    overrides = {
        f"{name}_path": getattr(args, name)
        for name in INPUT_NAMES
        if getattr(args, name)
    }
    return replace(defaults, multi_line=args.multi_line, **overrides)


def _export(df: DataFrame, args: Namespace) -> None:
    if args.export:
        write_table(df, args.export, "parquet")


def _print_queries() -> None:
    for topic in TOPICS:
        print(topic.__doc__)
        for name, query in get_topic_queries(topic).items():
            print(f"  {name:32}{query.__doc__.splitlines()[0]}")
