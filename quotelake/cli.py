"""Command line: run one job and store or show its result.

    python -m quotelake <job> <argument>... [--out PATH] [--format parquet|json] [--master local[8]]
    python -m quotelake --list

Arguments are given in order or as ``name=value``; ``--list`` shows them. Most
jobs take ``data_dir``, the folder holding the tables as ``<name>.parquet``.
The exit status is 1 if a job found that expected input is missing.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import warnings
from collections.abc import Callable

from quotelake.jobs import analytics, daily, history, lake, landing_checks, medallion, risk, serving
from quotelake.plans.layers import InputsMissing
from quotelake.session import build_session, checkpoint_root

_MODULES = [daily, analytics, risk, landing_checks, history, serving, medallion, lake]


def available_jobs() -> dict[str, Callable]:
    """Every job function ``(spark, ...) -> DataFrame`` by name."""
    return {name: fn for module in _MODULES for name, fn in inspect.getmembers(module, inspect.isfunction)
            if fn.__module__ == module.__name__ and not name.startswith("_")}


def _parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def job_arguments(job: Callable, given: list[str]) -> dict[str, str | int]:
    """The job's keyword arguments from ``given``; a ValueError says what is missing or unknown."""
    known = {p.name: p for p in _parameters(job)}
    left, found = list(known), {}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in known:
            name, value = next((n for n in left if n not in found), None), text
        if name is None or name in found:
            raise ValueError(f"too many arguments: {text}")
        found[name] = int(value) if "int" in str(known[name].annotation) else value
    missing = [n for n, p in known.items() if p.default is p.empty and n not in found]
    if missing:
        raise ValueError(f"missing arguments: {', '.join(missing)}")
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="quotelake", description="Run a quotelake job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("arguments", nargs="*", help="the job's arguments, in order or as name=value")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            takes = " ".join(p.name if p.default is p.empty else f"[{p.name}]" for p in _parameters(jobs[name]))
            print(f"{name} {takes}: {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    try:
        given = job_arguments(jobs[args.job], args.arguments)
    except ValueError as problem:
        parser.error(str(problem))
    spark = build_session(master=args.master)
    checkpoint_root(spark)
    with warnings.catch_warnings(record=True) as raised:
        warnings.simplefilter("always", InputsMissing)
        result = jobs[args.job](spark, **given)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "json":
            writer.option("ignoreNullFields", "false").json(args.out)
        else:
            writer.parquet(args.out)
    else:
        result = result.persist()
        result.show(50, truncate=False)
        print(f"{result.count()} rows in all; --out stores them")
    for warning in raised:
        print(warning.message, file=sys.stderr)
    return int(any(issubclass(w.category, InputsMissing) for w in raised))
