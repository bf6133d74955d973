"""Run one job from the command line.

    python -m tradelens QUERY TABLES_DIR [--param name=value ...] [--out ROOT] [--show N]

QUERY is a job name from ``tradelens.plans.jobs`` (``--list`` prints them).
Parameters override the job's defaults; numbers are read as numbers and a
value with ``|`` becomes a list (``--param exclude="A|B"``). With ``--out``
the result is stored as a new snapshot under ROOT/QUERY, otherwise the first
N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from tradelens.plans import jobs
from tradelens.session import build_session
from tradelens.sources import snapshots


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


def parse_value(text: str):
    if "|" in text:
        return [parse_value(part) for part in text.split("|")]
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tradelens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="store the result as a snapshot under OUT/QUERY")
    parser.add_argument("--format", default="parquet", help="file format of --out (parquet, csv, ...)")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(job_names()))
        return
    if args.query not in job_names():
        parser.error(f"unknown query {args.query!r}; see --list")
    if not args.tables_dir:
        parser.error("TABLES_DIR is required")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"tradelens-{args.query}", master=args.master)
    df = getattr(jobs, args.query)(spark, args.tables_dir,
                                   **{k: parse_value(v) for k, v in params.items()})
    if args.out:
        sid = snapshots.publish(df, f"{args.out.rstrip('/')}/{args.query}", fmt=args.format)
        print(f"stored {args.out.rstrip('/')}/{args.query} snapshot {sid}")
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
