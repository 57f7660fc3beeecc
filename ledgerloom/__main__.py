"""Command line: run one analysis job over a tables folder.

    python -m ledgerloom --list
    python -m ledgerloom top_contracts_by_value --tables s3a://bucket/ledger --k 20 --show 20
    python -m ledgerloom analyses_from_csv --tables s3a://bucket/csv --categories "Phishing,Fake ICO" --statuses Active
"""

from __future__ import annotations

import argparse
import inspect

from ledgerloom import jobs
from ledgerloom.session import build_session


def available() -> dict:
    """Job name -> job function, for every public job in ``ledgerloom.jobs``."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def _names(text: str) -> list[str]:
    return [name.strip() for name in text.split(",")]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", nargs="?", help="job name")
    parser.add_argument("--tables", help="folder holding the ledger tables as Parquet, or as CSV where the job reads that")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    settings = parser.add_argument_group("settings of some jobs")
    settings.add_argument("--k", type=int, help="rows of top lists")
    settings.add_argument("--threshold", type=int, help="least wei of a large transfer")
    settings.add_argument("--categories", type=_names, help="scam categories, separated by commas")
    settings.add_argument("--statuses", type=_names, help="scam report statuses, separated by commas")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs_by_name = available()
    if args.list or not args.analysis:
        for name in sorted(jobs_by_name):
            print(f"{name:40s} {(jobs_by_name[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not args.tables:
        parser.error("--tables is required")
    job = jobs_by_name[args.analysis]
    given = {name: getattr(args, name) for name in ("k", "threshold", "categories", "statuses") if getattr(args, name) is not None}
    unknown = given.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.analysis} has no setting {', '.join(sorted(unknown))}")
    spark = build_session(master=args.master)
    job(spark, args.tables, **given).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
