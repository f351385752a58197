"""Command-line interface: ``python -m shopsignals COMMAND ...``."""

import argparse
import inspect
import json
import pkgutil
import signal
import threading
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import SparkSession

from shopsignals.catalog import STREAMING_TABLES, discover_jobs
from shopsignals.functions.payloads import FEEDS
from shopsignals.operators.messages import DEFAULT_TOPIC
from shopsignals.plans.stored_logs import backfill_signals, load_events, load_report
from shopsignals.session import build_session
from shopsignals.sinks.tables import write_table
from shopsignals.sinks.topics import Broker, TopicFolder
from shopsignals.sources.feeds import DEFAULT_FEEDS, open_feed, open_messages
from shopsignals.sources.folders import EARLIEST, LATEST, ReadOptions
from shopsignals.sources.log_files import read_log_files
from shopsignals.sources.shop import Shop
from shopsignals.streaming.consumers import TopicSubscriber
from shopsignals.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    RunningJobs,
)
from shopsignals.streaming.signals import SignalSettings, start_signal_jobs

# Streaming tables need a replayable source. Only Parquet logs carry ids and delivery metadata.
_SOURCE_PREFIXES_BY_INPUT = {
    "bare lines": ("text:", "kafka:"),
    "messages": ("parquet:", "kafka:"),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session(
        f"shopsignals {arguments.command}", arguments.master, dict(arguments.conf)
    )
    arguments.action(spark, arguments)


def _run_batch_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {name: _parse_literal(value) for name, value in arguments.option}
    result = discover_jobs()[arguments.job](spark, arguments.data, **options)
    if arguments.save:
        write_table(result, arguments.save)
    else:
        result.show(truncate=60)


def _run_signal_jobs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    selected_sources = {
        job: getattr(arguments, job) for job in FEEDS if getattr(arguments, job)
    }
    selected_sources |= {
        pkgutil.resolve_name(job): address for job, address in arguments.job
    }
    addresses = selected_sources or DEFAULT_FEEDS
    broker = arguments.broker
    read_options = _build_intake_options(arguments)
    feeds = {
        job: open_feed(spark, address, broker, read_options)
        for job, address in addresses.items()
    }
    destination = TopicFolder(spark, arguments.folder) if arguments.folder else broker
    settings = SignalSettings(
        destination, arguments.checkpoint, arguments.topic, arguments.trigger
    )
    consumers = (
        [TopicSubscriber(spark, arguments.decode_to)] if arguments.decode_to else []
    )
    _run_until_stopped(
        start_signal_jobs(feeds, settings, consumers), arguments.restarts
    )
    if arguments.trigger == AVAILABLE_NOW_TRIGGER:
        # Available-now consumers do not wait for the producers, so rerun them for the new messages.
        _run_until_stopped(
            start_signal_jobs({}, settings, consumers), arguments.restarts
        )


def _maintain_table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_class, inputs = STREAMING_TABLES[arguments.table]
    if len(arguments.sources) != len(inputs):
        raise SystemExit(
            f"{arguments.table} needs these sources, in order: {', '.join(inputs)}"
        )
    for input_type, address in zip(inputs, arguments.sources):
        allowed_prefixes = _SOURCE_PREFIXES_BY_INPUT.get(input_type, ("parquet:",))
        if not address.startswith(allowed_prefixes):
            raise SystemExit(
                f"the {input_type} source must start with {' or '.join(allowed_prefixes)}"
            )
    read_options = _build_intake_options(arguments)
    streams = [
        (
            open_messages(
                spark,
                address,
                arguments.broker,
                read_options,
                progress=arguments.folder,
            )
            if input_type == "messages"
            else open_feed(spark, address, arguments.broker, read_options).lines
        )
        for input_type, address in zip(inputs, arguments.sources)
    ]
    job_kwargs = {}
    if arguments.table == "type-demand":
        if not arguments.data:
            raise SystemExit("type-demand needs --data, the folder with the type lists")
        job_kwargs["product_types"] = Shop(spark, arguments.data).product_types()
    if arguments.table == "recommendations" and arguments.topic:
        job_kwargs |= {"destination": arguments.broker, "topic": arguments.topic}
    job = job_class(spark, folder=arguments.folder, **job_kwargs)
    _run_until_stopped(
        job.start(*streams, trigger=arguments.trigger), arguments.restarts
    )


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lines = read_log_files(spark, arguments.logs, arguments.root)
    messages = backfill_signals(
        lines, arguments.folder, arguments.topic, arguments.broker
    )
    messages.groupBy("job").count().show()


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tables = load_events(
        read_log_files(spark, arguments.logs, arguments.root), arguments.folder
    )
    load_report(tables).groupBy("outcome").sum("lines").show()


def _build_intake_options(arguments: argparse.Namespace) -> ReadOptions:
    return ReadOptions(
        **{
            option.name: getattr(arguments, option.name)
            for option in fields(ReadOptions)
        }
    )


def _run_until_stopped(jobs: RunningJobs, max_restarts: int) -> None:
    """Run until the streams end or SIGINT/SIGTERM is received, then flush pending output."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        with jobs:
            jobs.wait(stop_event, max_restarts)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopsignals")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs that `run` accepts")
    key_value_kwargs = {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    broker_kwargs = {"type": _load_broker_config, "metavar": "FILE"}

    def add_command(
        name: str, action, summary: str, streaming: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
        if streaming:
            trigger_help = f"time between batches, or '{AVAILABLE_NOW_TRIGGER}' to stop once caught up"
            subparser.add_argument(
                "--trigger", default=DEFAULT_TRIGGER, help=trigger_help
            )
            subparser.add_argument(
                "--broker", **broker_kwargs, default=Broker(), help="Kafka settings"
            )
            subparser.add_argument(
                "--start", choices=[EARLIEST, LATEST], help="for a first start"
            )
            subparser.add_argument(
                "--max-records", type=int, help="the most in a batch from Kafka"
            )
            subparser.add_argument(
                "--max-bytes", type=int, help="the most in a batch from a folder"
            )
            subparser.add_argument(
                "--file-memory-days", type=int, help="forget and skip older files"
            )
            subparser.add_argument(
                "--restarts", type=int, help="how many failures to restart after"
            )
            subparser.set_defaults(restarts=0, **vars(ReadOptions()))
        return subparser

    run = add_command(
        "run", _run_batch_job, "run one job over a folder of the shop's tables"
    )
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder with the tables")
    run.add_argument(
        "--save", help="a new folder for the result; without it a sample is shown"
    )
    run.add_argument(
        "--option", **key_value_kwargs, help="a keyword argument of the job"
    )

    signals = add_command(
        "signals",
        _run_signal_jobs,
        "publish interest signals from live feeds",
        streaming=True,
    )
    for job in FEEDS:
        source_help = f"run the {job} job; its default source is {DEFAULT_FEEDS[job]}"
        signals.add_argument(
            f"--{job}", nargs="?", const=DEFAULT_FEEDS[job], help=source_help
        )
    custom_job_kwargs = key_value_kwargs | {"metavar": "MODULE:NAME=SOURCE"}
    signals.add_argument(
        "--job", **custom_job_kwargs, help="also run the SignalJob of this name"
    )
    signals.add_argument(
        "--decode-to", help="also decode the topic into a table in this folder"
    )
    signals.add_argument(
        "--checkpoint", required=True, help="a shared folder for the progress"
    )
    signals.add_argument("--topic", default=DEFAULT_TOPIC)
    signals.add_argument(
        "--folder", help="publish to this folder instead of the broker"
    )

    maintain = add_command(
        "maintain", _maintain_table, "keep a table current from streams", streaming=True
    )
    maintain.add_argument("table", choices=sorted(STREAMING_TABLES))
    maintain.add_argument(
        "sources", nargs="+", help="such as parquet:FOLDER or kafka:TOPICS"
    )
    maintain.add_argument(
        "--folder", required=True, help="a shared folder for tables and progress"
    )
    maintain.add_argument("--data", help="the folder with the type lists")
    maintain.add_argument(
        "--topic", help="publish recommendations to this topic of the broker"
    )

    backfill = add_command("backfill", _backfill, "compute signals from text log files")
    backfill.add_argument("--topic", default=DEFAULT_TOPIC)
    backfill.add_argument(
        "--broker", **broker_kwargs, help="also send the new messages to Kafka"
    )
    load = add_command("load", _load, "load text log files into event tables")
    for file_command in (backfill, load):
        file_command.add_argument("logs", help="a folder or glob of log files")
        file_command.add_argument(
            "--root", help="name files by their path below this folder"
        )
        file_command.add_argument(
            "--folder", required=True, help="where the results are kept"
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _parse_literal(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _load_broker_config(path: str) -> Broker:
    """Load broker settings from a JSON file, which keeps passwords off the command line."""
    return Broker(**json.loads(Path(path).read_text(encoding="utf-8")))
