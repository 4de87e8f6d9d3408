"""Command line: ``python -m coverlake list`` or ``python -m coverlake run NAME FOLDER [--csv OUT]``."""

from __future__ import annotations

import argparse
import sys

from coverlake.catalog import QUERIES
from coverlake.session import build_session
from coverlake.sources.sinks import write_csv_report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coverlake")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query over a folder of feeds")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("folder")
    run.add_argument("--csv", help="write the result as CSV to this folder instead of printing it")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name, fn in sorted(QUERIES.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master)
    df = QUERIES[args.name](spark, args.folder)
    if args.csv:
        write_csv_report(df, args.csv)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
