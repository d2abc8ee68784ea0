"""Command line: run one job over a folder of source tables.

    python -m shelfwise list
    python -m shelfwise run NAME --data FOLDER [--out PATH] [--show N]
    python -m shelfwise sql TEXT --data FOLDER [--param NAME=VALUE ...] [--out PATH] [--show N]

``sql`` runs any Spark SQL over the tables found in FOLDER; ``:NAME`` in the
text stands for the parameter's value, as text.

With ``--out`` the result is written as Parquet to PATH (overwriting);
otherwise the first N rows are shown.  Set ``spark.checkpoint.dir`` through
spark-submit on a cluster; jobs that persist tables write under it.
"""

from __future__ import annotations

import argparse
import sys

from shelfwise.plans.catalog import JOBS
from shelfwise.sources.io import run_sql
from shelfwise.sources.tables import Tables


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name", choices=sorted(JOBS))
    sql = sub.add_parser("sql", help="run a SQL text over the tables")
    sql.add_argument("text")
    sql.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="value of :NAME in the text")
    for command in (run, sql):
        command.add_argument("--data", required=True, help="folder holding <table>.parquet or <table>.csv files")
        command.add_argument("--out", help="write the result as Parquet here")
        command.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    from shelfwise.session import build_session
    spark = build_session()
    if args.command == "sql":
        result = run_sql(spark, Tables(spark, args.data), args.text, **dict(p.split("=", 1) for p in args.param))
    else:
        result = JOBS[args.name](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
