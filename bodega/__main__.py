"""Command line: ``python -m bodega list`` or ``python -m bodega run NAME FOLDER [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse

from bodega.catalog import READ_JOBS, WRITE_JOBS
from bodega.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m bodega")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("name")
    run.add_argument("folder")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = {**READ_JOBS, **WRITE_JOBS}
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(args.master)
    df = jobs[args.name](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
