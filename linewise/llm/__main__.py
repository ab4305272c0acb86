"""Run a built-in corpus job on a data directory: ``python -m linewise.llm``."""

import argparse
from collections.abc import Sequence

from linewise.llm.jobs import JOBS
from linewise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "linewise.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__)
        subparser.add_argument("data_dir", help="folder of <table>.parquet")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.local), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
