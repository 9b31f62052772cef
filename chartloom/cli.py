"""Command-line interface with one subcommand per job, for scheduled or manual runs.

A command exits with status 1 if any step failed, even if the remaining steps continued.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime

from chartloom import commands
from chartloom.catalog import STREAM_REGISTRY, discover_queries
from chartloom.models.definitions import MODELS_BY_TABLE
from chartloom.plans.upkeep import DEFAULT_PACKED_BYTES
from chartloom.session import build_session
from chartloom.sources.warehouse import SOURCE_LAYOUT
from chartloom.streaming.feeds import EVENT_TIMES

AddCommand = Callable[..., ArgumentParser]

_RETRY_DELAY_SECONDS = 300


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartloom").setLevel(logging.INFO)
    return 0 if args.command(build_session(args.master), args) else 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="chartloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., bool], warehouse: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
        return subparser

    _add_pipeline_commands(add_command)
    _add_maintenance_commands(add_command)
    _add_stream_commands(add_command)
    _add_query_commands(add_command)
    return parser


def _add_pipeline_commands(add_command: AddCommand) -> None:
    parser = add_command("run", commands.run_all)
    _add_inbox_args(parser)
    _add_vocabulary_args(parser)
    _add_retry_delay_arg(parser)

    parser = add_command("ingest", commands.ingest)
    _add_inbox_args(parser)
    parser.add_argument("--batch", help="only this batch, named exactly")
    parser.add_argument(
        "--show-status", action="store_true", help="print each batch's state"
    )

    _add_vocabulary_args(add_command("seed", commands.seed_vocabulary))

    parser = add_command("models", commands.build_models)
    parser.add_argument(
        "--full-refresh", action="store_true", help="discard the stored rows"
    )
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the day of ages; default today"
    )
    parser.add_argument("--select", nargs="+", choices=MODELS_BY_TABLE, metavar="TABLE")

    add_command("check", commands.check_models)

    parser = add_command("publish", commands.publish_models)
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--folder", help="write one subfolder per table here")
    target_group.add_argument(
        "--database", help="write tables to this database of a Spark catalog"
    )
    target_group.add_argument(
        "--connector", help="write through this data source, such as jdbc"
    )
    parser.add_argument(
        "--format", default="parquet", help="of a folder's or database's tables"
    )
    _add_key_value_arg(
        parser, "--option", "a writer option; for a connector, one must contain {table}"
    )
    _add_retry_delay_arg(parser)

    parser = add_command("release", commands.release)
    parser.add_argument("--folder", required=True, help="a new folder for the release")
    parser.add_argument(
        "--key-folder", required=True, help="a new folder for its key, elsewhere"
    )
    parser.add_argument(
        "--secret-file", required=True, help="a local file with the secret"
    )

    parser = add_command("merge", commands.merge_load)
    parser.add_argument("--load-date", required=True, type=date.fromisoformat)


def _add_maintenance_commands(add_command: AddCommand) -> None:
    parser = add_command("import", commands.import_snapshot)
    parser.add_argument(
        "--snapshot", required=True, help="a folder of NAME.parquet tables"
    )
    parser.add_argument(
        "--tables", nargs="+", choices=SOURCE_LAYOUT, default=list(SOURCE_LAYOUT)
    )

    add_command("repair", commands.repair)
    _add_inbox_args(add_command("recover", commands.recover))

    parser = add_command("erase", commands.erase)
    parser.add_argument(
        "--ids", required=True, help="a text file with one person id per line"
    )

    parser = add_command("compact", commands.compact)
    parser.add_argument("--objects", help="a folder of files BATCH/TYPE/ID.json to add")
    parser.add_argument("--file-bytes", type=int, default=DEFAULT_PACKED_BYTES)


def _add_stream_commands(add_command: AddCommand) -> None:
    parser = add_command("stream", commands.run_stream)
    parser.add_argument("name", choices=STREAM_REGISTRY)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feed", help="a folder that the stream's input arrives in, as Parquet"
    )
    source_group.add_argument(
        "--inbox", help="batch folders that bundle files arrive in"
    )
    parser.add_argument(
        "--interval", type=float, help="seconds; without it, catch up and stop"
    )
    parser.add_argument(
        "--late-hours", type=float, help="how late a timed stream's rows may be"
    )

    parser = add_command("heartbeat", commands.send_heartbeat, warehouse=False)
    parser.add_argument("table", choices=EVENT_TIMES)
    parser.add_argument("--feed", required=True)
    parser.add_argument("--now", type=datetime.fromisoformat, default=datetime.now())


def _add_query_commands(add_command: AddCommand) -> None:
    queries = discover_queries()
    parser = add_command("query", commands.run_query, warehouse=False)
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those below"
    )
    parser.add_argument(
        "--data", required=True, help="a warehouse root or a snapshot folder"
    )
    _add_inbox_args(parser, required=False)
    parser.add_argument("--visits", help="the visit files, as a Parquet table")
    parser.add_argument(
        "--release", help="the CSV file of the vocabulary's next release"
    )
    _add_key_value_arg(
        parser, "--set", "a parameter of the query, such as as_of=2026-01-01"
    )
    _add_output_arg(parser)

    parser = add_command("sql", commands.run_sql)
    parser.add_argument("statement")
    _add_output_arg(parser)


def _add_inbox_args(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--inbox", required=required, help="a folder with one subfolder per batch"
    )
    parser.add_argument(
        "--packed", action="store_true", help="the inbox is a Parquet table"
    )


def _add_vocabulary_args(parser: ArgumentParser) -> None:
    parser.add_argument("--vocabulary", required=True, help="the vocabulary's CSV file")
    parser.add_argument("--separator", default=",")


def _add_retry_delay_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--retry-delay", type=float, default=_RETRY_DELAY_SECONDS, help="seconds"
    )


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for all rows; without it, print the first"
    )


def _add_key_value_arg(parser: ArgumentParser, flag: str, help_text: str) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        action="append",
        type=parse_key_value,
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )
