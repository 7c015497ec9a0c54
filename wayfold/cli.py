"""Command-line interface for the trip job (batch, incremental or streaming) and the built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wayfold.operators.places import AddressSource, PlaceIndex
from wayfold.plans.batches import split_into_batches
from wayfold.plans.geocode_cache import GeocodeCache
from wayfold.plans.trip_job import STAGES, TripJob, publish_report
from wayfold.plans.updates import apply_changes
from wayfold.plans.workspace import Workspace
from wayfold.queries import catalog
from wayfold.session import build_session
from wayfold.sources.sql_tables import open_tables
from wayfold.sources.tables import SCHEMAS
from wayfold.sources.track_folder import FileFilter, TrackFolder
from wayfold.streaming.track_files import TrackFileStream


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wayfold").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wayfold", description="GPS trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run, update, watch, report = (
        add_command(name, handler)
        for name, handler in {
            "run": _run,
            "update": _run_update,
            "watch": _run_watch,
            "report": _run_report,
        }.items()
    )
    for job in (run, update, watch, report):
        job.add_argument(
            "workspace", help="shared folder for the layers, tables and progress notes"
        )
        job.add_argument(
            "--database", default="wayfold", help="catalog database of the SQL tables"
        )
    for job in (run, update, watch):
        source_group = job.add_mutually_exclusive_group(required=job is not run)
        source_group.add_argument(
            "--places",
            help="take addresses from the nearest of this Parquet table of places",
        )
        source_group.add_argument(
            "--geocode-cache",
            help="take addresses from the cache in this folder; see 'geocodes'",
        )
        job.add_argument(
            "--max-km",
            type=float,
            default=0.5,
            help="how far away the nearest place may be",
        )
        job.add_argument(
            "--prefix",
            default=FileFilter.prefix,
            help="folder of the recordings, below the root",
        )
        job.add_argument(
            "--suffix",
            default=FileFilter.suffix,
            help="how the names of recordings end",
        )
    for job in (run, watch):
        job.add_argument(
            "--root",
            required=job is watch,
            help="folder that trip names are relative to",
        )

    stage_group = run.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        default=[],
        help="run only this; may be repeated",
    )
    stage_group.add_argument(
        "--resume", action="store_true", help="start at the first unfinished stage"
    )
    run.add_argument("--strict", action="store_true", help="stop at a rejected file")
    update.add_argument(
        "--changes", required=True, help="Parquet table of puts and deletes"
    )
    update.add_argument(
        "--batches", type=int, default=1, help="apply the changes in this many batches"
    )
    watch.add_argument("--files-per-batch", type=int, default=100_000)
    watch.add_argument(
        "--every",
        help="keep watching at this interval, such as '1 minute'; default: catch up and stop",
    )

    geocodes = add_command("geocodes", _run_geocodes)
    geocodes.add_argument("cache", help="shared folder of the geocode cache")
    geocodes.add_argument(
        "--replies", required=True, help="Parquet table of saved geocoder replies"
    )

    add_command("list", _run_list)
    query = add_command("query", _run_query)
    query.add_argument(
        "name",
        choices=catalog(),
        metavar="name",
        help="one of the names that 'list' shows",
    )
    query.add_argument("data_dir", help="folder of the input tables")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=TEXT",
        help="a parameter of the query",
    )
    query.add_argument(
        "--save", help="new Parquet folder for the result; default: show the first rows"
    )
    return parser


def _run(options: argparse.Namespace) -> None:
    """Build the layers, the point table and the trip table from a folder of GPX recordings."""
    spark = build_session()
    recordings = (
        TrackFolder(spark, options.root, _build_selection(options))
        if options.root
        else None
    )
    job = TripJob(
        _open_workspace(spark, options),
        recordings,
        _load_address_source(spark, options),
        options.strict,
    )
    if options.resume:
        job.resume()
    else:
        job.run(*options.stage)


def _run_update(options: argparse.Namespace) -> None:
    """Apply new, replaced and deleted recordings to the point table and the trip table."""
    spark = build_session()
    workspace = _open_workspace(spark, options)
    address_source = _load_address_source(spark, options)
    changes = spark.read.schema(SCHEMAS["file_changes"]).parquet(options.changes)
    for batch in split_into_batches(changes, "change_id", options.batches):
        apply_changes(workspace, batch, address_source, _build_selection(options))


def _run_watch(options: argparse.Namespace) -> None:
    """Add recordings to the point table and the trip table as they arrive."""
    spark = build_session()
    recordings = TrackFolder(spark, options.root, _build_selection(options))
    job = TrackFileStream(
        _open_workspace(spark, options),
        recordings,
        _load_address_source(spark, options),
    )
    if options.every:
        job.watch(
            spark.sql(f"SELECT INTERVAL {options.every}").first()[0],
            options.files_per_batch,
        )
    else:
        job.take_arrivals(options.files_per_batch)


def _run_geocodes(options: argparse.Namespace) -> None:
    """Merge saved geocoder replies into the cache that the other commands can take addresses from."""
    spark = build_session()
    GeocodeCache(spark, options.cache).merge(
        spark.read.schema(SCHEMAS["geocoder_replies"]).parquet(options.replies)
    )


def _run_report(options: argparse.Namespace) -> None:
    """Refresh the table behind the demand report from the trip table."""
    publish_report(_open_workspace(build_session(), options))


def _run_list(options: argparse.Namespace) -> None:
    """Show the ready-made queries."""
    for name, query in catalog().items():
        print(f"{name:26} {inspect.getdoc(query)}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    parameters = dict(setting.split("=", 1) for setting in options.set)
    result = catalog()[options.name](build_session(), options.data_dir, **parameters)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _open_workspace(spark: SparkSession, options: argparse.Namespace) -> Workspace:
    return Workspace(
        spark,
        options.workspace,
        open_tables(spark, f"{options.workspace}/tables", options.database),
    )


def _build_selection(options: argparse.Namespace) -> FileFilter:
    return FileFilter(options.prefix, options.suffix)


def _load_address_source(
    spark: SparkSession, options: argparse.Namespace
) -> AddressSource | None:
    if options.geocode_cache:
        return GeocodeCache(spark, options.geocode_cache)
    if options.places:
        return PlaceIndex(
            spark.read.schema(SCHEMAS["places"]).parquet(options.places), options.max_km
        )
    return None
