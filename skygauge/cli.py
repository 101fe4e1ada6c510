"""Command-line interface: ``python -m skygauge <command> --input <folder> --output <folder>``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skygauge import findings
from skygauge.jobs import (
    corrections,
    documents,
    end_to_end,
    ingest,
    live_tables,
    manifest,
    reports,
    station_table,
)
from skygauge.plans.catalog import named_queries
from skygauge.session import build_session
from skygauge.sinks.reports import REPORTS, ReportRun, new_run_stamp
from skygauge.sinks.table import StoredTable
from skygauge.sources.csv_files import read_manifest
from skygauge.sources.inputs import InputTables
from skygauge.sources.tables import SCHEMAS
from skygauge.streaming.catalog import LIVE_TABLES
from skygauge.weather import clear_sky, feed_audit, swing, views
from skygauge.weather.feed import Feed
from skygauge.weather.stations import scan_stations

Args = argparse.Namespace
Action = Callable[[InputTables, Args], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a strict data quality check fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    paths = {name: getattr(args, name) for name in SCHEMAS}
    data = InputTables(build_session(f"skygauge {args.command}"), args.input, **paths)
    if args.manifest:
        data.manifest = read_manifest(data.spark, args.manifest)
    try:
        args.action(data, args)
    except findings.DataQualityError as error:
        findings.log.error(error)
        return 1
    return 0


def _report_clear_spring(data: InputTables, args: Args) -> None:
    """Report the cities with enough clear days in every spring month."""
    feed = Feed(data.feed_lines)
    run = _create_and_announce_run(args)
    options = {"months": args.months, "min_days": args.min_days, "label": args.label}
    if args.rule == "share":
        reports.clear_spring_by_share(feed, run, args.min_share, **options)
    else:
        reports.clear_spring_by_hours(feed, run, args.min_hours, **options)


def _report_monthly_stats(data: InputTables, args: Args) -> None:
    """Report the statistics of each metric per country and month."""
    feed = Feed(data.feed_lines)
    stations = data.stations_with_country
    run = _create_and_announce_run(args)
    reports.monthly_stats(feed, stations, run, rounded=args.rounded, strict=args.strict)


def _report_seasonal_range(data: InputTables, args: Args) -> None:
    """Write each country's ranking by summer-winter temperature range and show the top cities."""
    job_args = (
        Feed(data.feed_lines),
        data.enriched_stations,
        _create_and_announce_run(args),
    )
    options = {
        "strict": args.strict,
        "year": args.year,
        "previous_year": args.previous_year or args.year - 1,
        "seasons": swing.Seasons(args.summer, args.winter, tuple(args.hours)),
    }
    if args.leaders_only:
        top_k_df = reports.swing_leaders(*job_args, k=args.top, **options)
    else:
        top_k_df = swing.filter_top_ranks(
            reports.seasonal_range_ranking(*job_args, **options), args.top
        )
    _show(top_k_df.orderBy("country", "rank"), args)


def _export_documents(data: InputTables, args: Args) -> None:
    """Export the three stored reports as import-ready document collections."""
    report_paths = {name: getattr(args, name) for name in REPORTS}
    documents.export_documents(data.spark, args.output, **report_paths)
    _print_collection_paths(args.output)


def _run_all(data: InputTables, args: Args) -> None:
    """Run ingestion, station enrichment, reports and export. Reuse a run id to resume."""
    run = _create_and_announce_run(args)
    _print_collection_paths(end_to_end.run_all(data, run.folder, run.stamp))


def _ingest(data: InputTables, args: Args) -> None:
    """Load new wide-format files into the long-format readings and conditions tables."""
    if args.manifest:
        manifest.load_by_manifest(data.path("feed_lines"), data.manifest, args.output)
    else:
        ingest.ingest_readings(data.deliveries, args.output)
        ingest.ingest_conditions(data.deliveries, args.output)


def _merge_deliveries(data: InputTables, args: Args) -> None:
    """Merge new wide-format files into the table keyed by city, metric and timestamp."""
    corrections.merge_deliveries(data.deliveries, args.output, args.batches)


def _upsert_readings(data: InputTables, args: Args) -> None:
    """Upsert live readings, keeping the latest version of each."""
    corrections.upsert_readings(data.readings, args.output)


def _upsert_stations(data: InputTables, args: Args) -> None:
    """Upsert records from amendment files into the station table."""
    station_table.upsert_stations(
        data.stations, data.station_lines, data.places, data.zones, args.output
    )


def _refresh_stats(data: InputTables, args: Args) -> None:
    """Incrementally update the published monthly statistics with new readings."""
    stations = data.stations_with_country
    live_tables.refresh_monthly_stats(
        data.readings, stations, args.output, args.edition
    )


def _validate(data: InputTables, args: Args) -> None:
    """Split live readings into accepted and rejected tables."""
    live_tables.validate_readings(data.readings, args.output)


def _quality_control(data: InputTables, args: Args) -> None:
    """Publish the live readings that pass every check, and quarantine the others."""
    live_tables.publish_good_readings(data.readings, data.stations, args.output)


def _resolve_names(data: InputTables, args: Args) -> None:
    """Write aliases for city names that match no station, and show those that need review."""
    unmatched_df = feed_audit.find_unlisted_cities(data.stations, **data.city_mentions)
    aliases_df = live_tables.store_aliases(unmatched_df, data.stations, args.output)
    _show(
        aliases_df.filter("status != 'matched'").orderBy(
            "occurrences", ascending=False
        ),
        args,
    )


def _hourly_table(data: InputTables, args: Args) -> None:
    """Write all four metrics with one row per city and hour."""
    live_tables.store_hourly_weather(data.readings, data.conditions, args.output)


def _export_csv(data: InputTables, args: Args) -> None:
    """Write live readings as wide-format hourly CSV files."""
    live_tables.export_wide_csv(data.readings, data.stations_with_country, args.output)


def _audit_inputs(data: InputTables, args: Args) -> None:
    """Audit the structure of the wide-format files, their station columns, or the station files."""
    if args.subject == "files":
        audit_df = feed_audit.audit_files(Feed(data.feed_lines), strict=args.strict)
    elif args.subject == "columns":
        headers = Feed(data.feed_lines).headers()
        audit_df = feed_audit.find_missing_stations(
            data.stations, headers, strict=args.strict
        )
    else:
        audit_df = scan_stations(data.station_lines, strict=args.strict)
    _write_or_show(audit_df, args)


def _run_query(data: InputTables, args: Args) -> None:
    """Run a named query on the tables in the input directory."""
    _write_or_show(named_queries()[args.name](data.spark, args.input), args)


def _run_sql(data: InputTables, args: Args) -> None:
    """Run SQL over views of the input tables."""
    tables = {name: getattr(data, name) for name in SCHEMAS if data.has(name)}
    _write_or_show(views.run_sql(data.spark, args.text, tables), args)


def _run_stream(data: InputTables, args: Args) -> None:
    """Run the streaming query that updates a live table, resuming from its output directory."""
    data.files_per_batch = args.files_per_batch
    LIVE_TABLES[args.name](data, args.output).start(args.every).awaitTermination()


def _list_table_folders(data: InputTables, args: Args) -> None:
    """List a table's active data directories, or its unreferenced ones."""
    table = StoredTable(data.spark, args.path)
    if args.compact:
        table.compact()
    print(*(table.unused_folders() if args.unused else table.folders()), sep="\n")


def _create_and_announce_run(args: Args) -> ReportRun:
    print(f"run {args.run_id}")
    return ReportRun(args.output, args.run_id)


def _print_collection_paths(export_dir: str) -> None:
    for name in documents.COLLECTIONS:
        print(name, f"{export_dir}/{name}")


def _show(df: DataFrame, args: Args) -> None:
    df.show(args.rows, truncate=False)


def _write_or_show(df: DataFrame, args: Args) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        _show(df, args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    inputs, output, run_id, strict, console, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    inputs.add_argument("--input", metavar="FOLDER", help="the folder of input tables")
    for name in SCHEMAS:
        option = f"--{name.replace('_', '-')}"
        inputs.add_argument(
            option, metavar="PATH", help=f"read {name} from here instead"
        )
    inputs.add_argument(
        "--manifest", metavar="CSV", help="lines of file,metric for the wide files"
    )
    output.add_argument("--output", metavar="FOLDER", required=True)
    run_id.add_argument(
        "--run-id", default=new_run_stamp(), help="default: the time in ms"
    )
    strict.add_argument("--strict", action="store_true", help="stop on a data problem")
    console.add_argument(
        "--rows", type=int, default=1000, help="the most rows to print"
    )
    result.add_argument(
        "--output", metavar="FOLDER", help="store the result instead of printing"
    )
    result.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )

    parser = argparse.ArgumentParser(
        prog="skygauge", description="Weather-station jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, action: Action, *parents: argparse.ArgumentParser
    ) -> Callable:
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            name, parents=[inputs, *parents], help=help_text, description=help_text
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    month_kwargs = {
        "type": int,
        "nargs": "+",
        "choices": range(1, 13),
        "metavar": "MONTH",
    }

    option = add_command("clear-spring", _report_clear_spring, output, run_id)
    option(
        "--rule",
        choices=("share", "hours"),
        default="share",
        help="what makes a day clear",
    )
    option("--min-share", type=float, default=clear_sky.MIN_CLEAR_SHARE)
    option("--min-hours", type=int, default=clear_sky.MIN_CLEAR_HOURS)
    option("--min-days", type=int, default=clear_sky.MIN_CLEAR_DAYS)
    option("--months", default=clear_sky.SPRING_MONTHS, **month_kwargs)
    option(
        "--label", default=clear_sky.CLEAR_LABEL, help="the description of a clear sky"
    )

    option = add_command("monthly-stats", _report_monthly_stats, output, run_id, strict)
    option(
        "--rounded", action="store_true", help="store flat records with two decimals"
    )

    option = add_command(
        "swing", _report_seasonal_range, output, run_id, strict, console
    )
    option("--year", type=int, default=swing.CHART_YEAR)
    option("--previous-year", type=int, help="default: the year before")
    option("--summer", default=swing.DEFAULT_SEASONS.summer, **month_kwargs)
    option("--winter", default=swing.DEFAULT_SEASONS.winter, **month_kwargs)
    option(
        "--hours",
        type=int,
        nargs=2,
        default=swing.DEFAULT_SEASONS.hours,
        metavar="HOUR",
    )
    option(
        "-k",
        "--top",
        type=int,
        default=swing.DEFAULT_TOP_K,
        help="leaders to show per country",
    )
    option(
        "--leaders-only",
        action="store_true",
        help="do not rank and store the whole chart",
    )

    option = add_command("export-documents", _export_documents, output)
    for report_flag in ("--clear-spring", "--monthly-stats", "--swing-chart"):
        option(
            report_flag,
            metavar="PATH",
            required=True,
            help="where that report is stored",
        )

    add_command("run-all", _run_all, output, run_id)
    add_command("ingest", _ingest, output)
    add_command("upsert-readings", _upsert_readings, output)
    add_command("upsert-stations", _upsert_stations, output)
    add_command("validate", _validate, output)
    add_command("quality-control", _quality_control, output)
    add_command("resolve-names", _resolve_names, output, console)
    add_command("hourly-table", _hourly_table, output)
    add_command("export-csv", _export_csv, output)

    option = add_command("merge-deliveries", _merge_deliveries, output)
    option(
        "--batches", type=int, default=1, help="load the new files in this many steps"
    )

    option = add_command("refresh-stats", _refresh_stats, output)
    option(
        "--edition",
        type=int,
        required=True,
        help="a number that rises with each refresh",
    )

    option = add_command("audit", _audit_inputs, strict, result, console)
    option("subject", choices=("files", "columns", "stations"))

    option = add_command("query", _run_query, result, console)
    option(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )

    option = add_command("sql", _run_sql, result, console)
    option("text", help="the statement")

    option = add_command("stream", _run_stream, output)
    option("name", choices=sorted(LIVE_TABLES))
    option(
        "--every",
        metavar="INTERVAL",
        help='such as "1 minute"; default: catch up and end',
    )
    option("--files-per-batch", type=int)

    option = add_command("table", _list_table_folders)
    option("path")
    option(
        "--unused", action="store_true", help="list superseded and half-written folders"
    )
    option(
        "--compact", action="store_true", help="first rewrite the table into few files"
    )
    return parser
