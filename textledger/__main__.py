"""Command line: ``python -m textledger <job> <input_folder> <output_folder>``."""

from __future__ import annotations

import argparse
import sys

from textledger.jobs import JOBS
from textledger.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="textledger", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"textledger-{args.job}", master=args.master)
    try:
        JOBS[args.job](spark, args.input_folder, args.output_folder)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
