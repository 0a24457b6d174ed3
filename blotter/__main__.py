"""Run one job from the command line, e.g. under spark-submit or a scheduler.

    spark-submit --py-files blotter.zip blotter/__main__.py refresh_all_reports /data/incidents
    python -m blotter incidents_by_year /data/incidents --output /reports/by_year
    python -m blotter --csv crimes.csv offense_codes.csv districts.csv --destination /reports
    python -m blotter refresh_all_reports /data/incidents --jdbc jdbc:postgresql://db/reports --jdbc-property user=me
    python -m blotter watch /data/incidents --landing /arriving --destination /reports --interval "1 minute"
    python -m blotter --list

The session comes from the launcher (``SparkSession.builder.getOrCreate``);
with ``--output`` the result replaces the Parquet table at that path,
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from blotter.streaming.feed import DEFAULT_TRIGGER


def job_names() -> list[str]:
    from blotter.plans import jobs

    names = []
    for name in sorted(getattr(jobs, "__all__", dir(jobs))):
        fn = getattr(jobs, name, None)
        if not callable(fn) or name.startswith("_"):
            continue
        try:
            params = list(inspect.signature(fn).parameters)
        except (TypeError, ValueError):
            continue
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return names


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blotter", description="Run one incident-report job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="replace the Parquet table at this path with the result")
    parser.add_argument("--destination", help="lasting folder whose tables the writing jobs replace")
    parser.add_argument(
        "--csv", nargs=3, metavar=("INCIDENTS", "CODES", "DISTRICTS"), help="refresh all reports from these CSV exports"
    )
    parser.add_argument("--jdbc", metavar="URL", help="publish all reports to this database")
    parser.add_argument("--jdbc-property", action="append", default=[], metavar="NAME=VALUE", help="such as user=me")
    parser.add_argument("--landing", help="with watch: the folder where incident files arrive")
    parser.add_argument("--interval", default=DEFAULT_TRIGGER, help="with watch: how often to look for files")
    parser.add_argument("--once", action="store_true", help="with watch: take in the files present and stop")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.csv and not (args.job and args.data_dir):
        parser.error("a job name and a data folder are required")
    if args.job == "watch" and not (args.landing and args.destination):
        parser.error("watch needs --landing and --destination")
    if args.jdbc and not (args.csv or args.job in ("watch", "refresh_all_reports")):
        parser.error("--jdbc goes with --csv, refresh_all_reports or watch")
    if not args.csv and args.job not in [*job_names(), "watch"]:
        parser.error(f"unknown job {args.job!r}; see --list")

    from blotter.plans import jobs, publish
    from blotter.sources.sinks import JdbcSink
    from blotter.streaming.service import read_log, run_refresh_service

    spark = SparkSession.builder.appName(f"blotter-{args.job or 'csv'}").getOrCreate()
    if args.destination:
        spark.conf.set("spark.blotter.output.dir", args.destination)
    sink = JdbcSink(args.jdbc, dict(p.split("=", 1) for p in args.jdbc_property)) if args.jdbc else None
    if args.job == "watch":
        interval = None if args.once else args.interval
        run_refresh_service(spark, args.data_dir, args.landing, args.destination, interval, sink).awaitTermination()
        result = read_log(spark, args.destination)
    elif args.csv:
        result = publish.refresh_from_csv_exports(spark, *args.csv, sink=sink)
    elif args.job == "refresh_all_reports":
        result = publish.refresh_all_reports(spark, args.data_dir, sink)
    else:
        result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
