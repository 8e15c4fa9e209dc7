"""The command line: `python -m clickrefine --help`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, timedelta
from fractions import Fraction
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickrefine.analytics import queries as analytics
from clickrefine.graph import queries as graph
from clickrefine.models import queries as models
from clickrefine.plans import maintenance, retention
from clickrefine.plans.ingest import Extent, load_csv, load_leniently, skipped_files
from clickrefine.plans.loads import load_silver, load_with_lookback
from clickrefine.quality import queries as quality
from clickrefine.scratch import temporary_stages
from clickrefine.session import build_session
from clickrefine.settings import Installation
from clickrefine.sources.csv import CsvFormat, EventFiles
from clickrefine.sources.tables import ParquetTable, Table
from clickrefine.streaming.carts import CartConversions, OpenCarts
from clickrefine.streaming.dedupe import FirstCopies
from clickrefine.streaming.job import StreamJob
from clickrefine.streaming.loads import FileIngest, SilverFeed
from clickrefine.streaming.sessions import LiveVisits, SessionAlerts
from clickrefine.streaming.traffic import HourlyTraffic, TrendingProducts

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (quality, analytics, graph, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}
STREAMS: dict[str, type[StreamJob]] = {
    "csv_load": FileIngest,
    "silver_load": SilverFeed,
    "dedupe": FirstCopies,
    "hourly_traffic": HourlyTraffic,
    "trending_products": TrendingProducts,
    "heavy_sessions": SessionAlerts,
    "user_visits": LiveVisits,
    "open_carts": OpenCarts,
    "cart_conversion": CartConversions,
}


@temporary_stages()
def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its outcome as JSON."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(message)s")
    logging.getLogger("clickrefine").setLevel(logging.INFO)
    spark = build_session()
    command = arguments.pop("command")
    subject = (
        Installation.from_file(spark, arguments.pop("config"))
        if "config" in arguments
        else spark
    )
    print(json.dumps(command(subject, **arguments), default=str))


def _load_csv(
    site: Installation,
    files: list[str],
    multiline: bool,
    dates_alone: bool,
    **options: Any,
) -> dict:
    """Load event files into the raw table, refusing faulty files whole."""
    csv = CsvFormat(quoted_line_breaks=multiline, dates_alone=dates_alone)
    return asdict(load_csv(site.spark, files, site.raw, csv=csv, **options))


def _salvage_csv(
    site: Installation,
    files: list[str],
    multiline: bool,
    dates_alone: bool,
    **options: Any,
) -> dict:
    """Append the sound records of event files to the raw table, and quarantine the other lines."""
    read = EventFiles.read(
        site.spark,
        files,
        CsvFormat(quoted_line_breaks=multiline, dates_alone=dates_alone),
    )
    report = load_leniently(read, site.raw, site.quarantine, **options)
    return {
        **asdict(report),
        "skipped_files": skipped_files(site.spark, files),
        "quarantine": site.quarantine.path,
    }


def _full(site: Installation) -> dict:
    """Rebuild silver from all raw events."""
    return _run_silver_load(site, full=True)


def _incremental(site: Installation, lookback_hours: float | None) -> dict:
    """Append the raw events above the mark to silver, and the late ones within a lookback below it."""
    if lookback_hours is None:
        return _run_silver_load(site, full=False)
    if site.mark_expression != "event_time":
        raise SystemExit("A lookback needs a mark on event_time.")
    state = (
        site.raw,
        site.silver,
        site.marks,
        site.dropped_sessions,
        timedelta(hours=lookback_hours),
    )
    load = partial(
        load_with_lookback,
        *state,
        session_cap=site.session_cap,
        mark_name=site.mark_name,
    )
    return asdict(site.runs.record(load))


def _run_silver_load(site: Installation, full: bool) -> dict:
    settings = {
        "session_cap": site.session_cap,
        "mark_name": site.mark_name,
        "mark_expression": site.mark_expression,
    }
    return asdict(
        site.runs.record(
            partial(
                load_silver, site.raw, site.silver, site.marks, full=full, **settings
            )
        )
    )


def _history(site: Installation, last: int) -> list[dict]:
    """Show the latest loads with their status and metrics."""
    return [run.asDict() for run in site.runs.read().take(last)]


def _counts(site: Installation) -> dict:
    """Count the rows of raw and silver."""
    return maintenance.reconcile(site.raw, site.silver)._asdict()


def _backfill(site: Installation, days: int | None) -> dict:
    """Add the late events that the mark has missed."""
    lookback = None if days is None else timedelta(days=days)
    added = maintenance.backfill(
        site.raw, site.silver, site.current_mark(), site.session_cap, lookback
    )
    return {"rows_added": added.row_count}


def _compact(site: Installation) -> dict:
    """Rewrite a Parquet silver table in one piece, and list the folders that are no longer used."""
    silver = _require_parquet_table(site.silver)
    maintenance.compact(silver, site.current_mark())
    return {"unused_folders": silver.unused_folders()}


def _expire(site: Installation, before: date) -> dict:
    """Move the silver events before a date into daily totals per product."""
    silver = _require_parquet_table(site.silver)
    retention.expire(silver, site.summary, before)
    return {"unused_folders": silver.unused_folders()}


def _erase(site: Installation, requests: str) -> dict:
    """Erase users from raw and silver, and list the folders that must be removed for that to be final."""
    return asdict(
        retention.erase_users(
            _require_parquet_table(site.raw),
            _require_parquet_table(site.silver),
            site.spark.read.parquet(requests),
        )
    )


def _require_parquet_table(table: Table) -> ParquetTable:
    if not isinstance(table, ParquetTable):
        raise SystemExit("This command works on plain Parquet tables only.")
    return table


def _reset(site: Installation) -> dict:
    """Empty raw and silver, and clear the mark."""
    maintenance.reset(site.raw, site.silver, site.marks, site.mark_name)
    return {"reset": True}


def _report(
    spark: SparkSession, name: str, data_dir: str, output: str, **options: object
) -> dict:
    """Run a quality check, report, graph job or model, and write its result to a new Parquet folder."""
    given = {option: value for option, value in options.items() if value is not None}
    if unknown := given.keys() - inspect.signature(REPORTS[name]).parameters.keys():
        raise SystemExit(f"{name} takes no {', '.join(sorted(unknown))}.")
    REPORTS[name](spark, data_dir, **given).write.parquet(output)
    return {"output": output}


def _stream(
    spark: SparkSession,
    name: str,
    arrivals: str,
    folder: str,
    max_files: int | None,
    output: str | None,
) -> dict:
    """Bring a streaming job up to date with the files that have arrived since its last run."""
    job = STREAMS[name](spark, folder)
    job.catch_up(job.watch(arrivals, max_files))
    if output:
        job.read().write.parquet(output)
    return {"folder": folder, "output": output}


def _extent(text: str) -> Extent:
    return Fraction(text) if "/" in text else int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickrefine", description="Load, refine and analyse shop events."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(name: str, command: Callable, **options: object) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, **options
        )
        subparser.set_defaults(command=command)
        return subparser

    configured = argparse.ArgumentParser(add_help=False)
    configured.add_argument(
        "--config", required=True, help="TOML file that describes the tables"
    )

    from_files = argparse.ArgumentParser(add_help=False, parents=[configured])
    from_files.add_argument("files", nargs="+", help="files, folders or patterns")
    from_files.add_argument(
        "--load-no",
        type=int,
        help="arrival number, for a raw table with the column load_no",
    )
    from_files.add_argument(
        "--multiline", action="store_true", help="let quoted values hold line breaks"
    )
    from_files.add_argument(
        "--dates-alone",
        action="store_true",
        help="take a date without a time as midnight",
    )

    ingest = add("load-csv", _load_csv, parents=[from_files])
    ingest.add_argument(
        "--offset",
        type=_extent,
        default=0,
        help="records to skip in each file, or a share like 1/4",
    )
    ingest.add_argument(
        "--limit",
        type=_extent,
        help="records to take from each file, or a share like 1/2",
    )
    ingest.add_argument(
        "--append", action="store_true", help="keep the rows that the table has"
    )
    salvage = add("salvage-csv", _salvage_csv, parents=[from_files])
    salvage.add_argument(
        "--batch", default="", help="label under which the records are stored once"
    )
    for command in (_full, _counts, _compact, _reset):
        add(command.__name__.lstrip("_"), command, parents=[configured])
    add("incremental", _incremental, parents=[configured]).add_argument(
        "--lookback-hours", type=float
    )
    add("expire", _expire, parents=[configured]).add_argument(
        "before", type=date.fromisoformat
    )
    add("erase", _erase, parents=[configured]).add_argument(
        "requests", help="Parquet table with a column user_id"
    )
    add("backfill", _backfill, parents=[configured]).add_argument(
        "--days", type=int, help="how far to look back"
    )
    add("history", _history, parents=[configured]).add_argument(
        "--last", type=int, default=100
    )

    stream = add("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("arrivals", help="folder in which the files appear")
    stream.add_argument(
        "folder", help="where the job keeps its tables and its checkpoint"
    )
    stream.add_argument(
        "--max-files", type=int, help="files per micro-batch; not for the two loads"
    )
    stream.add_argument("--output", help="folder to create for the present result")

    listing = "\n".join(
        f"  {name}: {function.__doc__}" for name, function in REPORTS.items()
    )
    report = add(
        "report",
        _report,
        epilog=f"names:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report.add_argument("name", choices=REPORTS, metavar="name")
    report.add_argument(
        "data_dir",
        help="folder that holds raw_events.parquet and the other input tables",
    )
    report.add_argument("output", help="folder to create")
    report.add_argument(
        "--tables-dir", help="where a report that maintains a table keeps it"
    )
    report.add_argument(
        "--cutoff", type=date.fromisoformat, help="the first date that a model predicts"
    )
    return parser
