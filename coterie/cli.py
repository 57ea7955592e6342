"""Command-line interface for the file-based batch jobs."""

import argparse
from collections.abc import Callable, Sequence

from coterie.jobs.communities import (
    run_betweenness,
    run_divisive,
    run_label_propagation,
)
from coterie.jobs.loading import ingest_memberships
from coterie.operators.propagation import DEFAULT_ROUNDS
from coterie.scratch import scratch_scope
from coterie.session import session_builder

_PATH_HELP = {
    "input_path": "CSV file, folder or glob with user_id,business_id lines",
    "output_path": "folder for the report; an earlier one is replaced",
    "betweenness_path": "folder for the ranked edges; an earlier one is replaced",
    "community_path": "folder for the communities; an earlier one is replaced",
    "table_path": "folder for the table of distinct pairs; an earlier one is replaced",
    "quarantine_path": "folder for the malformed lines; an earlier one is replaced",
}


def _positive_int(text: str) -> int:
    if not (text.isascii() and text.isdigit() and int(text) >= 1):
        raise argparse.ArgumentTypeError(
            f"must be a whole number of at least 1, not {text!r}"
        )
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coterie", description="Find communities of similar users."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, summary: str, job: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for arg_name in arg_names:
            if arg_name == "threshold":
                subparser.add_argument(
                    arg_name, type=_positive_int, help="businesses two users must share"
                )
            else:
                subparser.add_argument(arg_name, help=_PATH_HELP[arg_name])
        subparser.set_defaults(job=job)
        return subparser

    graph_args = ("threshold", "input_path")
    propagation_parser = add_command(
        "label-propagation",
        "communities by label propagation",
        run_label_propagation,
        *graph_args,
        "output_path",
    )
    propagation_parser.add_argument(
        "--rounds", type=_positive_int, default=DEFAULT_ROUNDS
    )
    add_command(
        "betweenness",
        "edges ranked by betweenness",
        run_betweenness,
        *graph_args,
        "output_path",
    )
    add_command(
        "divisive",
        "ranked edges, and the best communities left by removing them",
        run_divisive,
        *graph_args,
        "betweenness_path",
        "community_path",
    )
    add_command(
        "ingest",
        "load the exports into a table of distinct pairs",
        ingest_memberships,
        "input_path",
        "table_path",
        "quarantine_path",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Exits on invalid arguments before starting Spark."""
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    spark = session_builder().getOrCreate()
    with scratch_scope(spark):
        job(spark, **args)
