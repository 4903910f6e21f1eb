"""Command-line interface. Run with `python -m changewake <command> ...` or `spark-submit`."""

import argparse
from collections.abc import Sequence

from changewake.cli import capture, live, reports, runs
from changewake.cli.options import COMMANDS
from changewake.plans import get_named_queries
from changewake.session import get_session
from changewake.storage.tables import save

__all__ = ["capture", "live", "main", "reports", "runs"]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="changewake", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine's cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(get_named_queries().items()):
            print(f"{name}: {query.__doc__}")
        return
    handler, _ = COMMANDS[args.command]
    try:
        result_df = handler(get_session(args.local), args)
    except ValueError as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
    if result_df is None:
        return
    if args.output:
        save(result_df, args.output)
    else:
        result_df.show(args.show, truncate=False)
