"""Command-line interface: ``python -m deskhours job|stream|query NAME``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from deskhours.jobs.commands import COMMANDS
from deskhours.plans import catalogue
from deskhours.settings import Settings
from deskhours.streaming.commands import STREAM_JOBS, run_stream


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deskhours",
        description="Working hours and attendance from workstation activity logs.",
    )
    subparsers = parser.add_subparsers(dest="kind", required=True)

    def add_subcommand(
        kind: str, summary: str, choices: Mapping[str, object]
    ) -> argparse.ArgumentParser:
        choices_help = "\n".join(
            f"  {name}\n      {inspect.getdoc(choice).splitlines()[0]}"
            for name, choice in choices.items()
        )
        subparser = subparsers.add_parser(
            kind,
            help=summary,
            epilog=f"names:\n{choices_help}",
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("name", choices=choices, metavar="NAME")
        subparser.add_argument(
            "--set",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a setting of a job or stream, or a parameter of a query",
        )
        subparser.add_argument(
            "--ui", action="store_true", help="serve the Spark UI while running"
        )
        return subparser

    for subparser in (
        add_subcommand("job", "run a batch job", COMMANDS),
        add_subcommand("stream", "run a streaming job", STREAM_JOBS),
    ):
        subparser.add_argument("--config", help="a TOML file of settings")
    query_parser = add_subcommand(
        "query", "run a named query on a folder of tables", catalogue.get_queries()
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of the standard tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, show a preview"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"deskhours {args.name}")
    spark = builder.config("spark.ui.enabled", args.ui).getOrCreate()
    if args.kind == "query":
        parameters = catalogue.parameters(args.name, dict(args.set))
        result = catalogue.get_queries()[args.name](spark, args.data, **parameters)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=40)
        return
    settings = Settings.load(spark, args.config, dict(args.set))
    if args.kind == "job":
        COMMANDS[args.name](spark, settings)
    else:
        run_stream(spark, args.name, settings)
