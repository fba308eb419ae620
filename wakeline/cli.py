"""Command-line interface for running all connectors, a built-in query, or a streaming job on a landing directory."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.framing import SERVER_LAYOUTS, Layout
from wakeline.jobs.replication import run_connectors
from wakeline.operators.settings import broker_settings, resolve_settings
from wakeline.queries import (
    auditing,
    capture_reports,
    consuming,
    decoding,
    delivery,
    monitoring,
    streams,
)
from wakeline.session import build_session
from wakeline.sinks.sender import Sender
from wakeline.sinks.subject_store import DEFAULT_FILE_BYTES, SubjectStore
from wakeline.sources.tables import (
    BROKER_MESSAGES,
    CONNECTORS,
    SLOT_SAMPLES,
    WAL_EVENTS,
)
from wakeline.streaming.connectors import (
    BrokerStream,
    ConnectorStream,
    EnvelopeStream,
    FleetStream,
    LogStream,
    MetricsStream,
    PublishingStream,
)
from wakeline.streaming.feedback import FeedbackStream
from wakeline.streaming.job import StreamJob
from wakeline.streaming.mirrors import MirrorStream
from wakeline.streaming.monitors import SlotAlertStream
from wakeline.streaming.replicas import (
    HistoryStream,
    JoinedPaymentsStream,
    PaymentTotalsStream,
    ReplicaStream,
)
from wakeline.streaming.traffic import DedupeStream, RateStream
from wakeline.streaming.transactions import TransactionStream

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        delivery,
        decoding,
        capture_reports,
        consuming,
        auditing,
        monitoring,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Job name -> (job class, input table, settings resolver or None if the job needs no connector settings).
STREAM_JOBS = {
    "fleet": (FleetStream, WAL_EVENTS, resolve_settings),
    "broker": (BrokerStream, WAL_EVENTS, broker_settings),
    "publish": (PublishingStream, WAL_EVENTS, broker_settings),
    "feedback": (FeedbackStream, WAL_EVENTS, broker_settings),
    "metrics": (MetricsStream, WAL_EVENTS, resolve_settings),
    "envelopes": (EnvelopeStream, WAL_EVENTS, None),
    "log": (LogStream, WAL_EVENTS, None),
    "transactions": (TransactionStream, WAL_EVENTS, None),
    "mirrors": (MirrorStream, WAL_EVENTS, None),
    "dedupe": (DedupeStream, BROKER_MESSAGES, None),
    "rates": (RateStream, BROKER_MESSAGES, None),
    "replica": (ReplicaStream, BROKER_MESSAGES, None),
    "history": (HistoryStream, BROKER_MESSAGES, None),
    "payment-totals": (PaymentTotalsStream, BROKER_MESSAGES, None),
    "joined-payments": (JoinedPaymentsStream, BROKER_MESSAGES, None),
    "slot-alerts": (SlotAlertStream, SLOT_SAMPLES, None),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and show its result or save it as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    save_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    result_df = command(spark or build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(50, truncate=60)


def follow(
    spark: SparkSession,
    job: str,
    folder: str,
    every: str | None,
    max_files: int | None,
    **options: Any,
) -> DataFrame:
    """Run a streaming job on files arriving in a directory. SIGINT and SIGTERM stop it after the current batch."""
    stream_job, (_, table, _) = (
        _create_stream_job(spark, job, **options),
        STREAM_JOBS[job],
    )
    with _handle_stop_signals() as stop_requested:
        query = stream_job.start(table.stream(spark, folder, max_files), every)
        while not query.awaitTermination(timeout=1):
            if stop_requested.is_set():
                stream_job.stop(query)
    stream_job.conclude()
    return stream_job.result()


def drain(spark: SparkSession, job: str, **options: Any) -> DataFrame:
    """Deliver a stopped stream's stalled backlog using the new limits, and return the remaining stalls."""
    return _create_stream_job(spark, job, **options).release_stalled()


def compact(spark: SparkSession, output: str, target_bytes: int) -> DataFrame:
    """Compact small files in a stopped job's message store, and list the replaced files that can now be deleted."""
    store = SubjectStore(spark, f"{output}/messages")
    store.compact(target_bytes)
    return store.files.unlisted()


def _create_stream_job(
    spark: SparkSession,
    job: str,
    output: str,
    settings: str | None,
    sender: Sender | None,
    layout: Layout | None,
    **intervals: int | None,
) -> StreamJob:
    job_class, table, settings_resolver = STREAM_JOBS[job]
    options = {name: interval for name, interval in intervals.items() if interval}
    for name in options.keys() - inspect.signature(job_class).parameters:
        raise SystemExit(f"the {job} job takes no --{name.replace('_', '-')}")
    if table is WAL_EVENTS:
        options["layout"] = layout
    if settings_resolver:
        if not settings:
            raise SystemExit(f"the {job} job needs --settings")
        options["settings"] = settings_resolver(
            CONNECTORS.read_checked(spark, settings)
        )
    if issubclass(job_class, PublishingStream):
        if not sender:
            raise SystemExit(f"the {job} job needs --sender")
        options["sender"] = sender
    return job_class(spark, output, **options)


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_requested
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, function: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=function.__doc__.splitlines()[0], description=function.__doc__
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        subparser.set_defaults(command=function)
        return subparser

    fleet_parser = add_command("fleet", run_connectors)
    fleet_parser.add_argument(
        "--capture",
        dest="capture_path",
        required=True,
        help="the table of replication events",
    )
    fleet_parser.add_argument(
        "--settings",
        dest="connectors_path",
        required=True,
        help="the table of connectors",
    )
    fleet_parser.add_argument(
        "--output",
        required=True,
        help="the folder for messages, logs, failures and progress",
    )

    follow_parser = add_command("follow", follow)
    follow_parser.add_argument("job", choices=STREAM_JOBS)
    follow_parser.add_argument("folder", help="where the input files land")
    follow_parser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    follow_parser.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )
    follow_parser.add_argument(
        "--compact-every",
        type=int,
        help="compact the message store after this many batches",
    )
    follow_parser.add_argument(
        "--retry-every",
        type=int,
        help="try blocked lanes again after this many batches",
    )

    compact_parser = add_command("compact", compact)
    compact_parser.add_argument("--output", required=True, help="the job's own folder")
    compact_parser.add_argument(
        "--target-bytes",
        type=int,
        default=DEFAULT_FILE_BYTES,
        help="the payload to put in one file",
    )

    drain_parser = add_command("drain", drain)
    connector_jobs = [
        name
        for name, (job_class, *_) in STREAM_JOBS.items()
        if issubclass(job_class, ConnectorStream)
    ]
    drain_parser.add_argument("job", choices=connector_jobs)

    for subparser in (follow_parser, drain_parser):
        subparser.add_argument(
            "--output",
            required=True,
            help="the job's own folder; give the same one to resume",
        )
        subparser.add_argument("--settings", help="the table of connectors")
        subparser.add_argument(
            "--sender",
            type=_sender,
            help="module:function that returns the Sender to publish with",
        )
    for subparser in (fleet_parser, follow_parser, drain_parser):
        subparser.add_argument(
            "--layout",
            type=_layout,
            help=f"{' or '.join(SERVER_LAYOUTS)}; guessed if not given",
        )

    for name, query in QUERIES.items():
        subparser = add_command(name, query)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for param in list(inspect.signature(query).parameters.values())[2:]:
            arg_type = {int: int, date: date.fromisoformat, datetime: _moment}.get(
                type(param.default), str
            )
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(
                flag, type=arg_type, default=param.default, help="default: %(default)s"
            )
    return parser


def _layout(name: str) -> Layout:
    if name not in SERVER_LAYOUTS:
        raise argparse.ArgumentTypeError(f"unknown layout {name!r}")
    return SERVER_LAYOUTS[name]


def _sender(name: str) -> Sender:
    try:
        sender_factory = pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"cannot load {name!r}: {error}") from error
    return sender_factory()


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
