"""Trending-tag leaderboards and analytics on Apache Spark."""

import argparse
import dataclasses
import inspect
import logging
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

from tagtide import catalog
from tagtide.folders import Folder
from tagtide.session import build_session
from tagtide.settings import DEFAULTS, BoardSettings
from tagtide.sinks.batches import BatchTable
from tagtide.sources.heartbeat import with_heartbeat
from tagtide.sources.tables import stream_table
from tagtide.streaming.publishers import TrendingBoardsApp
from tagtide.streaming.sliding import SlidingJob


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        return _list_queries()

    try:
        settings = BoardSettings(
            **{
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(DEFAULTS)
            }
        )
        _validate_args(args, settings)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    spark = build_session(f"tagtide {args.name}", dict(args.conf))
    return (_run_batch if args.command == "run" else _run_stream)(spark, args, settings)


def _list_queries() -> None:
    stream_jobs = catalog.get_stream_jobs()
    for name, query in catalog.queries().items():
        print(
            f"{name:29}{'stream' if name in stream_jobs else 'batch':8}{catalog.get_query_summary(query)}"
        )


def _validate_args(args: argparse.Namespace, settings: BoardSettings) -> None:
    """Raise ``ValueError`` for options that the selected query would ignore."""
    if (
        settings != DEFAULTS
        and "settings" not in inspect.signature(catalog.queries()[args.name]).parameters
    ):
        raise ValueError(f"{args.name} takes no board settings")
    if args.command != "stream":
        if (
            args.dates
            and "dates"
            not in inspect.signature(catalog.queries()[args.name]).parameters
        ):
            raise ValueError(f"{args.name} takes no --dates")
        return
    job_class = catalog.get_stream_jobs()[args.name]
    if args.stop_when_idle and not issubclass(job_class, TrendingBoardsApp):
        raise ValueError(f"{args.name} takes no --stop-when-idle")
    if (args.heartbeat, args.lateness_s, args.no_heartbeat) != (
        None,
        None,
        False,
    ) and not job_class.follows_clock:
        raise ValueError(
            f"{args.name} never waits for the clock, so it takes no heartbeat or lateness"
        )
    if args.heartbeat is not None and (
        args.once or args.files_per_batch and not issubclass(job_class, SlidingJob)
    ):
        raise ValueError(
            "--heartbeat follows real time, so here it does not go with --once or --files-per-batch"
        )


def _run_batch(
    spark: SparkSession, args: argparse.Namespace, settings: BoardSettings
) -> None:
    query = catalog.queries()[args.name]
    options = {"output_dir": args.output, "settings": settings, "dates": args.dates}
    query_params = inspect.signature(query).parameters
    result = query(
        spark,
        args.data,
        **{key: value for key, value in options.items() if key in query_params},
    )
    if args.output:
        result_table = BatchTable(
            Folder(spark, args.output) / "result", result.schema.toDDL()
        )
        result_table.add(result)
        print(result_table.batch_folder(result_table.batch_ids()[-1]).path)
    else:
        result.show(truncate=False)


def _run_stream(
    spark: SparkSession, args: argparse.Namespace, settings: BoardSettings
) -> None:
    job = catalog.get_stream_jobs()[args.name](
        spark, args.data, args.output, settings, args.lateness_s
    )
    stop_event = threading.Event()
    if isinstance(job, TrendingBoardsApp):
        job.echo = None if args.quiet else print
        job.on_idle = stop_event.set if args.stop_when_idle else None
    stream = stream_table(
        spark, args.data, job.source, args.format, args.files_per_batch
    )
    if isinstance(job, SlidingJob):
        if args.no_heartbeat or args.heartbeat is not None:
            job.silence_grace_s = args.heartbeat
    elif args.heartbeat is not None:
        stream = with_heartbeat(stream, args.heartbeat)

    if args.once:
        job.catch_up(stream)
    else:
        with _set_event_on_signals(stop_event):
            job.follow(stop_event, stream, args.duration)
    if args.finish:
        job.finish()


@contextmanager
def _set_event_on_signals(event: threading.Event) -> Iterator[None]:
    """Temporarily handle SIGINT and SIGTERM by setting ``event`` instead of terminating the process."""
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _parse_seconds(text: str) -> int:
    if not text.isdigit():
        raise argparse.ArgumentTypeError(
            f"expected a whole number of seconds, got {text!r}"
        )
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    common_parser.add_argument(
        "--k", type=int, default=DEFAULTS.k, help="entries per board (%(default)s)"
    )
    common_parser.add_argument(
        "--window-s",
        type=int,
        default=DEFAULTS.window_s,
        help="window length (%(default)s)",
    )
    common_parser.add_argument(
        "--slide-s",
        type=int,
        default=DEFAULTS.slide_s,
        help="seconds between boards (%(default)s)",
    )
    common_parser.add_argument(
        "--prefix",
        default=DEFAULTS.prefix,
        help="what a counted word starts with (%(default)s)",
    )
    common_parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )

    parser = argparse.ArgumentParser(prog="tagtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a query over stored tables"
    )
    run_parser.add_argument("name", choices=catalog.queries(), metavar="QUERY")
    run_parser.add_argument(
        "--output",
        help="folder for the result and the query's own tables; without it, show some rows",
    )
    run_parser.add_argument(
        "--dates",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="UTC dates to mend",
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[common_parser], help="start or resume a streaming job"
    )
    stream_parser.add_argument("name", choices=catalog.get_stream_jobs(), metavar="JOB")
    stream_parser.add_argument(
        "--output",
        required=True,
        help="folder for the job's outputs, state and checkpoint",
    )
    stream_parser.add_argument(
        "--format",
        default="parquet",
        choices=("parquet", "json", "orc"),
        help="input file format",
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog this many files at a time",
    )
    heartbeat_group = stream_parser.add_mutually_exclusive_group()
    heartbeat_group.add_argument(
        "--heartbeat",
        type=_parse_seconds,
        help="move the clock in a silence after this wait (boards: 5)",
    )
    heartbeat_group.add_argument(
        "--no-heartbeat", action="store_true", help="let only rows move the clock"
    )
    stream_parser.add_argument(
        "--lateness-s",
        type=_parse_seconds,
        help="wait this long for rows that come out of order",
    )
    termination_group = stream_parser.add_mutually_exclusive_group()
    termination_group.add_argument(
        "--once", action="store_true", help="stop after the input that is there now"
    )
    termination_group.add_argument(
        "--duration",
        type=float,
        default=float("inf"),
        metavar="SECONDS",
        help="stop after this time",
    )
    stream_parser.add_argument(
        "--finish",
        action="store_true",
        help="then publish the open windows and end the job for good",
    )
    stream_parser.add_argument(
        "--stop-when-idle",
        action="store_true",
        help="stop the application after four empty boards",
    )
    stream_parser.add_argument(
        "--quiet", action="store_true", help="do not print the boards"
    )
    return parser
