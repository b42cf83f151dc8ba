"""Command-line entry: ``python -m tandem <job> ...``.

    python -m tandem colloc --algo g_2 -s 1 INPUT OUTPUT
    python -m tandem cooccur -n 1 --min 1 --top 5 INPUT OUTPUT
    python -m tandem battles INPUT OUTPUT
    spark-submit --py-files tandem.zip tandem/__main__.py colloc --algo freq INPUT OUTPUT

Input is a parquet table with a ``value`` column, or text with ``--format text``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tandem.plans.jobs import COLLOCATION_ALGORITHMS, run_battle_report, run_collocation, run_cooccurrence


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tandem")
    sub = p.add_subparsers(dest="job", required=True)
    c = sub.add_parser("colloc", help="rank ordered pairs of pair lines")
    c.add_argument("--algo", required=True, choices=COLLOCATION_ALGORITHMS)
    c.add_argument("-s", "--min-support", type=int, default=2)
    c.add_argument("-ml", "--min-llr", type=float, default=1.0)
    c.add_argument("--strict", action="store_true", help="fail on a malformed line")
    o = sub.add_parser("cooccur", help="top neighbours of parent/children lines")
    o.add_argument("-n", "--neighbors", type=int, default=1)
    o.add_argument("--min", dest="min_count", type=int, default=1)
    o.add_argument("--top", type=int, default=5)
    b = sub.add_parser("battles", help="battle table report")
    for s in (c, o, b):
        s.add_argument("input")
        s.add_argument("output")
        s.add_argument("--format", default="parquet")
        s.add_argument("--overwrite", action="store_true")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tandem-{args.job}").getOrCreate()
    if args.job == "colloc":
        run_collocation(spark, args.input, args.output, algo=args.algo, min_support=args.min_support,
                        min_llr=args.min_llr, fmt=args.format, strict=args.strict, overwrite=args.overwrite)
    elif args.job == "cooccur":
        run_cooccurrence(spark, args.input, args.output, neighbors=args.neighbors, min_count=args.min_count,
                         top=args.top, fmt=args.format, overwrite=args.overwrite)
    else:
        run_battle_report(spark, args.input, args.output, fmt=args.format, overwrite=args.overwrite)
    return 0


if __name__ == "__main__":
    sys.exit(main())
