"""Command-line interface to list and run jobs, maintain saved state, and stream from an inbox."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql.streaming import DataStreamWriter

from alertloom.catalog import all_jobs
from alertloom.lifecycle.state import stored_state
from alertloom.plans.processing import advance_state, repair_state, sync_state
from alertloom.session import build_session
from alertloom.settings import DEFAULTS, Settings
from alertloom.sources.landing import stream_landed
from alertloom.sources.receivers import current_receivers
from alertloom.sources.tables import Tables
from alertloom.sources.versions import Version
from alertloom.streaming import monitors
from alertloom.streaming.intake import deliveries_writer
from alertloom.streaming.lifecycle import bumps_writer, current_site, lifecycle_writer
from alertloom.streaming.sinks import start

STREAMS: dict[str, Callable[..., DataStreamWriter]] = {
    "deliveries": deliveries_writer,
    "lifecycle": lifecycle_writer,
    "bumps": bumps_writer,
    "rates": monitors.rates_writer,
    "pairs": monitors.pairs_writer,
    "sources": monitors.sources_writer,
    "bursts": monitors.bursts_writer,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("alertloom").setLevel(logging.INFO)
    arguments.command(arguments)


def _list(arguments: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:27}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    option_names = (
        "output_dir",
        "landed_dir",
        "state_dir",
        "state_partitions",
        "settings",
    )
    parsed_options = {name: getattr(arguments, name) for name in option_names}
    options = {
        name: value for name, value in parsed_options.items() if value is not None
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{arguments.job} takes no {' or '.join(sorted(unsupported))}")
    result = job(build_session(arguments.master), arguments.data_dir, **options)
    if arguments.result_dir:
        result.write.parquet(arguments.result_dir)
    else:
        result.show(truncate=40)


def _run_advance(arguments: argparse.Namespace) -> None:
    version = advance_state(
        build_session(arguments.master),
        arguments.data_dir,
        arguments.state_dir,
        arguments.through_seq,
        arguments.settings or DEFAULTS,
    )
    _print_version(version)


def _run_repair(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    settings = arguments.settings or DEFAULTS
    _print_version(
        repair_state(spark, arguments.data_dir, arguments.state_dir, settings)
    )


def _run_sync(arguments: argparse.Namespace) -> None:
    _print_version(
        sync_state(
            build_session(arguments.master), arguments.data_dir, arguments.state_dir
        )
    )


def _list_superseded(arguments: argparse.Namespace) -> None:
    version = Version.latest(build_session(arguments.master), arguments.state_dir)
    for directory in version.superseded(arguments.keep):
        print(directory)


def _print_version(version: Version) -> None:
    print(
        f"version {version.number} is current through seq {version.marks.get('last_seq')}"
    )


def _run_stream(arguments: argparse.Namespace) -> None:
    tables = Tables(build_session(arguments.master), arguments.data_dir)
    settings = arguments.settings or DEFAULTS
    make_writer = STREAMS[arguments.stream]
    loaders = {
        "site": partial(current_site, tables.spark, tables.data_dir, settings),
        "receivers": partial(current_receivers, tables.spark, tables.data_dir),
        "initial": partial(stored_state, tables, settings),
    }
    supported = loaders.keys() & inspect.signature(make_writer).parameters.keys()
    raw = stream_landed(
        tables.spark, arguments.inbox, arguments.format, arguments.max_files
    )
    writer = make_writer(
        raw, arguments.output_dir, **{name: loaders[name] for name in supported}
    )
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    start(
        tables.spark, writer.trigger(**trigger), arguments.state_partitions
    ).awaitTermination()


def _read_settings(path: str) -> Settings:
    try:
        return Settings(**tomllib.loads(Path(path).read_text("utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="alertloom", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)

    spark_args = argparse.ArgumentParser(add_help=False)
    spark_args.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    common_args = argparse.ArgumentParser(add_help=False, parents=[spark_args])
    common_args.add_argument(
        "--data-dir", required=True, help="the folder of input tables"
    )
    common_args.add_argument(
        "--settings", type=_read_settings, help="a TOML file of site settings"
    )
    state_args = argparse.ArgumentParser(add_help=False)
    state_args.add_argument(
        "--state-dir", required=True, help="the folder of saved versions"
    )
    stream_args = argparse.ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--state-partitions", type=int, help="for the state of a new stream"
    )

    run = commands.add_parser(
        "run", parents=[common_args, stream_args], help="run one job"
    )
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("--output-dir", help="where the job writes its tables")
    run.add_argument("--landed-dir", help="the JSON-lines files to ingest")
    run.add_argument(
        "--state-dir", help="report on this saved state instead of the stored tables"
    )
    run.add_argument(
        "--result-dir", help="save the result here instead of showing its first rows"
    )
    run.set_defaults(command=_run)

    advance = commands.add_parser(
        "advance", parents=[common_args, state_args], help="apply new deliveries"
    )
    advance.add_argument(
        "--through-seq", type=int, help="leave later deliveries for the next run"
    )
    advance.set_defaults(command=_run_advance)
    repair = commands.add_parser(
        "repair", parents=[common_args, state_args], help="take in late deliveries"
    )
    repair.set_defaults(command=_run_repair)
    sync = commands.add_parser(
        "sync", parents=[common_args, state_args], help="follow the site's deletions"
    )
    sync.set_defaults(command=_run_sync)
    superseded = commands.add_parser(
        "superseded", parents=[spark_args, state_args], help="list folders to expire"
    )
    superseded.add_argument(
        "--keep", type=int, required=True, help="the number of versions still needed"
    )
    superseded.set_defaults(command=_list_superseded)

    stream = commands.add_parser(
        "stream", parents=[common_args, stream_args], help="follow an inbox"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder where deliveries land"
    )
    stream.add_argument(
        "--output-dir", required=True, help="the folder of checkpoint and tables"
    )
    stream.add_argument("--format", choices=["parquet", "json"], default="parquet")
    stream.add_argument(
        "--max-files", type=int, help="the most files in one micro-batch"
    )
    stream.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    stream.set_defaults(command=_run_stream)
    return parser
