"""Command-line runner: ``python -m shelfcast <job> --root <table folder>``.

Jobs that return rows print them (``--show N``) or write them (``--out path``
as Parquet); jobs that publish tables report what they published.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame

from .plans import analytics, dashboard, forecasting, intake, jobs, loading, staging, stock, streams
from .session import build_session

def _is_job(fn) -> bool:
    """A job takes ``(spark, root)`` and nothing else without a default, and returns a DataFrame."""
    if not callable(fn) or not inspect.isfunction(fn):
        return False
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "root"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:])
            and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame))


JOBS = {
    name: getattr(module, name)
    for module in (staging, loading, intake, analytics, stock, forecasting, jobs, dashboard, streams)
    for name in dir(module)
    if not name.startswith("_") and getattr(getattr(module, name), "__module__", "") == module.__name__
    and _is_job(getattr(module, name))
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS) + ["ingest"])
    parser.add_argument("--root", required=True, help="folder holding one Parquet dataset per table")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None, help="write the result here as Parquet instead of showing it")
    parser.add_argument("--extract", action="append", default=[],
                        help="for ingest: table=path of a raw CSV extract (repeatable)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "ingest":
        from .sources.extracts import stage_extracts
        files = dict(item.split("=", 1) for item in args.extract)
        for table, path in stage_extracts(spark, files, args.root).items():
            print(f"{table}: appended to {path}")
        return 0
    now = dt.datetime.now().replace(microsecond=0)
    if args.job == "load_star_batch":
        result = loading.run_star_batch(spark, args.root, now, strict=True)
        result.summary.show(truncate=False)
        return 0
    times = {"run_ts": now, "change_date": now.date()}
    accepted = inspect.signature(JOBS[args.job]).parameters
    df = JOBS[args.job](spark, args.root, **{name: value for name, value in times.items() if name in accepted})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
