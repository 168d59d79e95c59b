"""Command-line interface that runs a corpus job and writes its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from noticemart.llm import jobs
from noticemart.session import build_session

JOBS = {
    name: func
    for name, func in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="noticemart.llm", description="Prepares a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the source tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
