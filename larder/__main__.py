"""Run one job from the command line.

    python -m larder list
    python -m larder run JOB FOLDER [--output PATH] [--show N] [--master URL]

``FOLDER`` holds the tables as Parquet files (``recipes.parquet``,
``interactions.parquet``, ...). With ``--output`` the result is written as
Parquet to a new folder (an existing one is never written over); otherwise
the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from larder.plans import ingredients, popularity, profiling, streaming, temporal, uploads

MODULES = [popularity, temporal, ingredients, profiling, uploads, streaming]


def jobs() -> dict:
    """Every public job ``f(spark, folder)`` defined in the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "folder"] and runnable \
                    and sig.return_annotation in ("DataFrame", "'DataFrame'"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m larder", description="Run a larder job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m larder list'")
    from larder.session import build_session
    spark = build_session(args.master)
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
