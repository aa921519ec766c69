"""Run one job over a store and write its result.

    python -m railspark JOB STORE OUTPUT [--format parquet|csv|json] [--master URL]

JOB is any function of :mod:`railspark.plans.jobs` taking (spark, store),
for example ``ridership_report`` or ``integrity_audit``. The result is
written to OUTPUT (which must not exist yet); the job's own scratch work
goes to ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from railspark.plans import jobs
from railspark.session import build_session


def runnable_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name.startswith("write_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        required = [p for p in params if p.default is inspect.Parameter.empty]
        if [p.name for p in required] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    available = runnable_jobs()
    parser = argparse.ArgumentParser(prog="python -m railspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("store", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"railspark-{args.job}")
    result = available[args.job](spark, args.store)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
