"""Command-line interface for the corpus jobs. See ``python -m quartier.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from quartier.llm.queries import JOBS
from quartier.toolkit.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="quartier.llm", description="Run one corpus job and save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of Parquet tables")
        subparser.add_argument("output", help="the new Parquet folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(session_builder().getOrCreate(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
