"""Run a ready-made job over a folder of Parquet tables.

    python -m linework <job> <tables-folder> [--out PATH] [--show N] [--on-error fail|drop]
    python -m linework --list

Without ``--out`` the first rows are printed; with it the result is
written as Parquet to PATH (which must not exist).  ``--on-error`` says
whether a rejected record stops the job (the default) or is skipped.
"""

from __future__ import annotations

import argparse
import inspect

from linework.operators.policy import POLICIES
from linework.plans import cities, landing, listing, records, textfiles, texts, tracks
from linework.session import local_session


def jobs() -> dict:
    """Every public ``(spark, folder)`` job of the plan modules, by name."""
    found = {}
    for module in (cities, records, tracks, listing, texts, landing, textfiles):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "load_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _session():
    """The configured session (for example under spark-submit), else a local one."""
    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("linework").getOrCreate()
    return local_session()


def describe(available: dict) -> str:
    """One line per job: its name and the first line of its docstring."""
    width = max(len(n) for n in available)
    lines = []
    for name in sorted(available):
        doc = (available[name].__doc__ or "").strip().splitlines()
        lines.append(f"{name:<{width}}  {doc[0] if doc else ''}")
    return "\n".join(lines)


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    if argv is None:
        import sys

        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print(describe(available))
        return
    parser = argparse.ArgumentParser(prog="python -m linework", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding <table>.parquet inputs, or the files themselves for file jobs")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--on-error", choices=POLICIES, help="what a rejected record does, for jobs that reject any")
    args = parser.parse_args(argv)
    options = {"on_error": args.on_error} if args.on_error else {}
    if options and "on_error" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} rejects no records, so --on-error does not apply")
    spark = _session()
    result = available[args.job](spark, args.folder, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
