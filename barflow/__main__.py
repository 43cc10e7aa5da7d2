"""Command line for the scheduled jobs.

    python -m barflow refresh --data /data/bars --root /shared/published [--as-of 2026-01-01]
    python -m barflow merge   --data /data/bars --root /shared/bars
    python -m barflow stream  --source /landing/bar_loads --root /shared/stream
    python -m barflow export  --data /data/bars --root /shared/csv
    python -m barflow run summary_table --data /data/bars --out /shared/summary
    python -m barflow list

``run`` writes any job's result as Parquet into a new folder ``--out`` (the
folder must not exist yet).  The session comes from ``spark-submit`` (its
master and settings), or is a local one when run with plain ``python``.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    """The session ``spark-submit`` configured, or a local one; the settings jobs assume are added."""
    from barflow.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName("barflow").config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _job_names() -> list[str]:
    from barflow import jobs

    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barflow", description="Equity price analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="publish the seven tables, resuming a stopped run")
    refresh.add_argument("--data", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--as-of", type=_dt.date.fromisoformat, default=None)
    merge = sub.add_parser("merge", help="merge loads not merged yet into the stored bars")
    merge.add_argument("--data", required=True)
    merge.add_argument("--root", required=True)
    stream = sub.add_parser("stream", help="keep bars, returns and the summary current from a landing folder")
    stream.add_argument("--source", required=True)
    stream.add_argument("--root", required=True)
    stream.add_argument("--files", default="*.parquet")
    stream.add_argument("--once", action="store_true", help="process what is there and stop")
    export = sub.add_parser("export", help="write the lookback bars as CSV")
    export.add_argument("--data", required=True)
    export.add_argument("--root", required=True)
    for command in (stream, export):
        command.add_argument("--as-of", type=_dt.date.fromisoformat, default=None)
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--as-of", type=_dt.date.fromisoformat, default=None)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0
    spark = _session()
    from barflow import jobs

    kwargs = {"as_of": args.as_of} if getattr(args, "as_of", None) else {}
    if args.command == "refresh":
        jobs.daily_refresh(spark, args.data, root=args.root, **kwargs).show(truncate=False)
    elif args.command == "merge":
        print(jobs.merge_bar_loads(spark, args.data, root=args.root).count(), "stored bars")
    elif args.command == "stream":
        from barflow.streaming import bars as stream_job

        query = stream_job.start(spark, args.source, args.root, files=args.files, available_now=args.once, **kwargs)
        query.awaitTermination()
    elif args.command == "export":
        print(jobs.export_bars_csv(spark, args.data, target=args.root, **kwargs).count(), "rows exported")
    elif args.command == "run":
        if args.job not in _job_names():
            parser.error(f"unknown job {args.job!r}; see 'python -m barflow list'")
        getattr(jobs, args.job)(spark, args.data, **kwargs).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
