"""Command-line interface for the batch and streaming jobs."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tallylog.cli import batch, streams
from tallylog.session import get_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tallylog", description="HTTP access-log ingestion and analytics."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for handler, arguments in {**streams.COMMANDS, **batch.COMMANDS}.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_argument in arguments:
            add_argument(subparser)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if query := args.run(get_session(), args):
        query.awaitTermination()
