"""Run one job from the command line.

    python -m tarmac list
    python -m tarmac JOB DATA_DIR [--out PATH] [--show N] [--param NAME=VALUE ...]

The job's result is written to ``PATH`` as Parquet when ``--out`` is given,
otherwise its first ``N`` rows are printed. ``--param`` passes keyword
arguments (integers are converted), for example ``--param metric=p95``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tarmac.plans import airports, carriers, ingest, quality, reference, routes, streams, trips
from tarmac.session import build_session

MODULES = [airports, carriers, ingest, quality, reference, routes, streams, trips]


def jobs() -> dict:
    """Every public function ``(spark, data_dir, ...)`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and not required:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list' to list the jobs")
    parser.add_argument("data_dir", nargs="?", help="folder of the Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE keyword argument")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job from 'list' and a data folder")
    kwargs = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    result = registry[args.job](spark, args.data_dir, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
