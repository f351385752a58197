"""Command-line interface: ``python -m shopsignals.llm JOB --data FOLDER --save FOLDER``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shopsignals.llm import queries
from shopsignals.llm.token_files import document_lengths
from shopsignals.session import build_session
from shopsignals.sinks.tables import write_table

JOBS = (
    queries.document_quality,
    queries.page_main_text,
    queries.near_duplicate_groups,
    queries.document_licenses,
    queries.document_likelihoods,
    queries.source_mix,
    queries.token_round_trip,
    queries.training_chats,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopsignals.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_command(subparsers, job, "the folder with the tables")
    lengths_parser = _add_command(
        subparsers, document_lengths, "the folder with the flat token files"
    )
    lengths_parser.add_argument(
        "--separator", type=int, required=True, help="the end-of-document id"
    )
    lengths_parser.add_argument(
        "--dtype", default="<u2", help="the numpy type of an id (default: <u2)"
    )
    options = vars(parser.parse_args(argv))
    job, data_dir, output_dir = (options.pop(name) for name in ("job", "data", "save"))
    spark = SparkSession.getActiveSession() or build_session(job.__name__)
    write_table(job(spark, data_dir, **options), output_dir)


def _add_command(subparsers, job: Callable, data_help: str) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(
        job.__name__, help=inspect.getdoc(job).partition("\n")[0]
    )
    subparser.add_argument("--data", required=True, help=data_help)
    subparser.add_argument("--save", required=True, help="a new folder for the result")
    subparser.set_defaults(job=job)
    return subparser


if __name__ == "__main__":
    main()
