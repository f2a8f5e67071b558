"""CLI for the warehouse jobs. Spark configuration comes from spark-submit or Spark's defaults."""

import argparse
import logging
from collections.abc import Sequence

from smeltery.cli.commands import ARGUMENTS, COMMANDS, EXIT_CHECKS_FAILED
from smeltery.session import get_cluster_session
from smeltery.sources.warehouse import Warehouse


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="smeltery",
        description="Turn raw CRM and ERP feeds into an audited star schema.",
        epilog=f"A failed audit and a refused merge exit with status {EXIT_CHECKS_FAILED}.",
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the stored tables"
    )
    parser.add_argument("--prefix", default="", help="start of every namespace's name")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    warehouse = Warehouse(get_cluster_session(), options.warehouse, options.prefix)
    return options.run(warehouse, options) or 0
