"""Run the ingest, load, report and streaming jobs, or any ready-made query."""

import argparse
import datetime as dt
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.database_merge import merge_into_database
from tickerloom.jobs.load import import_tables, load_feed, refresh_touched_stocks
from tickerloom.jobs.refresh import refresh_from_folders
from tickerloom.jobs.report import SECTIONS, write_report
from tickerloom.operators.audits import count_key_violations
from tickerloom.operators.panel import register_views
from tickerloom.plans.catalog import all_queries
from tickerloom.plans.inputs import read_feed, read_listings
from tickerloom.session import build_session
from tickerloom.sources.price_files import SUFFIXES
from tickerloom.sources.tables import read_star, read_star_snapshot, read_table_stream
from tickerloom.storage.database import Database, read_database, write_database
from tickerloom.storage.publishing import Snapshot
from tickerloom.streaming.ingest import merge_feed_prices, merge_price_files
from tickerloom.streaming.metrics import update_latest_metrics, update_monthly_movers
from tickerloom.streaming.monitoring import count_deliveries, track_spells
from tickerloom.streaming.runner import start_folder_stream, start_stream

STREAM_STEPS = {
    "files": merge_price_files,
    "prices": merge_feed_prices,
    "metrics": update_latest_metrics,
    "movers": update_monthly_movers,
    "monitor": count_deliveries,
    "spells": track_spells,
}

_FOLDER_HELP = {
    "prices": "tree of .yaml and .yml price files",
    "sectors": "sector CSV file, or a folder of them",
    "tables": "folder of <name>.parquet tables",
    "warehouse": "root of the warehouse",
    "inbox": "folder in which input files land",
    "target": "root under which results are published",
}
_QUERY_OPTIONS = {
    "start": {"type": dt.date.fromisoformat, "help": "first date, yyyy-mm-dd"},
    "end": {"type": dt.date.fromisoformat, "help": "last date, yyyy-mm-dd"},
    "month": {"help": "month, yyyy-mm"},
    "clock": {
        "type": dt.datetime.fromisoformat,
        "help": "time to look back a year from",
    },
    "n": {"type": int, "help": "length of each top list"},
    "window": {"type": int, "help": "length of the rolling window, in bars"},
    "bits": {
        "type": int,
        "help": "hash length of the pair search, about log2(tickers / 256)",
    },
    "date_format": {
        "help": "one further form of dates in price files, such as dd.MM.yyyy"
    },
    "prices": {"help": _FOLDER_HELP["prices"]},
    "target": {"help": _FOLDER_HELP["target"]},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run its job."""
    args = _build_parser().parse_args(argv)
    published = args.run(build_session(f"tickerloom {args.command}"), args)
    for table in published.tables if published else []:
        for folder in published.folders(table):
            print(f"{table}\t{folder}")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """Rebuild the warehouse from raw files, and optionally report from it."""
    built = refresh_from_folders(
        spark, args.prices, args.sectors, args.warehouse, args.date_format
    )
    return (
        write_report(read_star_snapshot(built), args.report) if args.report else built
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """Start a warehouse from existing stocks, daily_prices and performance_metrics tables."""
    star = read_star(spark, args.tables)
    if broken := count_key_violations(star).filter("violations > 0").collect():
        counts = (
            f"{row.violations} x {row.rule} in {row.table_name}" for row in broken
        )
        raise SystemExit(f"nothing imported: {', '.join(counts)}")
    return import_tables(star, args.warehouse)


def _load(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """Load price_bars and sector_listings into the warehouse in one commit."""
    feed = read_feed(spark, args.tables)
    listings = read_listings(spark, args.tables)
    return load_feed(feed, listings, args.warehouse)


def _restate(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """Merge price_bars into the warehouse and recompute the touched stocks' whole histories."""
    return refresh_touched_stocks(read_feed(spark, args.tables), args.warehouse)


def _report(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """Publish the tables behind the market dashboard, from a warehouse or a SQL database."""
    star = (
        read_database(spark, _connect_database(args))
        if args.url
        else read_star(spark, args.warehouse)
    )
    return write_report(
        star,
        args.target,
        **_get_provided_options(args, "start", "end", "n", "sections"),
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """Keep tables current as YAML files (job 'files') or Parquet feed files land."""
    job = STREAM_STEPS[args.job], args.target, args.every
    if args.job == "files":
        stream = start_folder_stream(
            spark, args.inbox, SUFFIXES, *job, args.files_per_batch
        )
    else:
        feed = read_table_stream(spark, args.inbox, "price_bars", args.files_per_batch)
        stream = start_stream(feed, *job)
    stream.awaitTermination()
    return Snapshot(spark, args.target)


def _database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the three tables of a SQL database by those of the warehouse."""
    write_database(read_star(spark, args.warehouse), _connect_database(args))


def _merge(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """Merge price_bars and sector_listings into a SQL database in one commit, and export them."""
    feed = read_feed(spark, args.tables)
    listings = read_listings(spark, args.tables)
    return merge_into_database(feed, listings, _connect_database(args), args.target)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query and show its first rows, or write all of them."""
    query = all_queries()[args.name]
    options = _get_provided_options(args, *_QUERY_OPTIONS)
    if unknown := options.keys() - inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} takes no --{min(unknown).replace('_', '-')}")
    _write_or_show(query(spark, args.tables, **options), args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over stocks, daily_prices, performance_metrics and their join, panel."""
    register_views(read_star(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args.output)


def _locate(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """List the folders that hold the current tables and exports."""
    return Snapshot(spark, args.target)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of earlier versions, which can be deleted once nothing reads them."""
    for folder in Snapshot(spark, args.target).superseded():
        print(folder)


def _connect_database(args: argparse.Namespace) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(args.url, properties, args.connections)


def _get_provided_options(args: argparse.Namespace, *names: str) -> dict[str, object]:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tickerloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        return subparser

    def add_options(subparser: argparse.ArgumentParser, *names: str) -> None:
        for name in names:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **_QUERY_OPTIONS[name]
            )

    refresh = command(_refresh, "prices", "sectors", "warehouse")
    add_options(refresh, "date_format")
    refresh.add_argument(
        "--report", help="also publish the market report under this root"
    )

    for run in (_import, _load, _restate):
        command(run, "tables", "warehouse")

    report = command(_report, "target")
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--warehouse", help=_FOLDER_HELP["warehouse"])
    source.add_argument("--url", help="JDBC URL")
    add_options(report, "start", "end", "n")
    report.add_argument("--sections", nargs="+", choices=SECTIONS, help="default: all")

    stream = command(_stream, "inbox", "target")
    stream.add_argument("job", choices=STREAM_STEPS)
    stream.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)

    writers = command(_database, "warehouse"), command(_merge, "tables", "target")
    for writer in writers:
        writer.add_argument("--url", required=True, help="JDBC URL")
    for client in (*writers, report):
        client.add_argument(
            "--properties", type=Path, help="JSON file of connection properties"
        )
        client.add_argument("--connections", type=int, default=Database.connections)

    query = command(_query, "tables")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    add_options(query, *_QUERY_OPTIONS)

    sql = command(_sql, "warehouse")
    sql.add_argument("statement")

    for asking in (query, sql):
        asking.add_argument(
            "--output", help="new folder for the whole result as Parquet"
        )

    for run in (_locate, _superseded):
        command(run, "target")
    return parser
