"""Run one job from the command line and write its result as Parquet.

    spark-submit tessera/__main__.py <job> <base_dir> <output_path> [--master local[8]]

``<job>`` is any job function of ``tessera.plans`` or ``tessera.streaming`` that
takes ``(spark, base_dir)``, for example ``prediction_report`` or ``ingest_feed``.
"""

from __future__ import annotations

import argparse
import inspect

from tessera.plans import arrays, books, ingest, readings, scoring, training
from tessera.session import build_session
from tessera.streaming import ingest as ingest_stream
from tessera.streaming import readings as reading_stream

MODULES = [readings, scoring, training, ingest, books, arrays, reading_stream, ingest_stream]


def available_jobs() -> dict:
    """Public functions taking ``(spark, base_dir)`` whose other parameters have defaults."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "base_dir"] and rest_default:
                jobs.setdefault(name, fn)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one tessera job.")
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("base_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.base_dir or not args.output:
        parser.error(f"unknown job or missing arguments; jobs: {', '.join(sorted(jobs))}")
    spark = build_session(master=args.master)
    jobs[args.job](spark, args.base_dir).write.mode("errorifexists").parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
