"""Command line: run a report, all eight tasks, a feed ingest, or a streaming-table compaction on Spark.

Examples::

    spark-submit -m linkstats report top_pages --access-log logs/ --profiles pages/ \\
        --format csv --out out/top_pages
    python -m linkstats all-tasks --profiles p.parquet --friendships f.parquet \\
        --access-log a.parquet --out out/tasks
    python -m linkstats ingest --feed feed_lines.parquet --out loaded/
    python -m linkstats compact page_counts --table state/page_counts/table

The output folder must not exist (reports and all-tasks) so that an earlier
result is never overwritten.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from linkstats.plans import feed, reports
from linkstats.streaming import counts, unvisited, upsert

# Compaction of each streaming change table, by the name used on the command line.
COMPACTIONS = {
    "page_counts": counts.compact_page_access_counts,
    "last_access": counts.compact_last_access,
    "inactive_users": counts.compact_inactive_users,
    "visited_pairs": unvisited.compact_visited_pairs,
    "in_degree": upsert.compact_in_degree,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="linkstats", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def inputs(q):
        q.add_argument("--profiles")
        q.add_argument("--friendships")
        q.add_argument("--access-log", dest="access_log")
        q.add_argument("--format", default="parquet", choices=["parquet", "csv", "table"])
        q.add_argument("--out", required=True)

    r = sub.add_parser("report", help="write one task report as key<TAB>value lines")
    r.add_argument("name", choices=sorted(reports.REPORT_LINES))
    inputs(r)
    r.add_argument("--nationality", help="british_users: the nationality, exactly as stored")
    r.add_argument("--k", type=int, help="top_pages, top_profiles: how many")
    r.add_argument("--now", type=int, help="inactive_users: the clock, in seconds")
    r.add_argument("--days", type=int, help="inactive_users: idle for at least so many days")
    a = sub.add_parser("all-tasks", help="write tasks a to h under one output folder")
    inputs(a)
    i = sub.add_parser("ingest", help="load raw feed lines into typed tables and a quarantine")
    i.add_argument("--feed", required=True, help="Parquet table of line_id, source, line")
    i.add_argument("--out", required=True)
    c = sub.add_parser("compact", help="snapshot a streaming change table so reads skip the batches it covers")
    c.add_argument("kind", choices=sorted(COMPACTIONS))
    c.add_argument("--table", required=True, help="the change table a streaming job writes")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"linkstats-{args.command}").getOrCreate()
    if args.command == "compact":
        print(f"compacted up to batch {COMPACTIONS[args.kind](spark, args.table)}")
        return
    if args.command == "ingest":
        feed.ingest_feed_lines(spark, spark.read.parquet(args.feed), args.out).show(truncate=False)
        return
    given = {k: getattr(args, k) for k in ("profiles", "friendships", "access_log") if getattr(args, k)}
    needed = reports.REPORT_INPUTS[args.name] if args.command == "report" else ("profiles", "friendships", "access_log")
    missing = [k for k in needed if k not in given]
    if missing:
        raise SystemExit(f"{args.command} needs --{' --'.join(m.replace('_', '-') for m in missing)}")
    if args.command == "report":
        options = {k: v for k in ("nationality", "k", "now", "days") if (v := getattr(args, k)) is not None}
        unknown = options.keys() - inspect.signature(reports.REPORT_LINES[args.name]).parameters.keys()
        if unknown:
            raise SystemExit(f"report {args.name} has no --{' --'.join(sorted(unknown))}")
        reports.run_report(spark, args.name, args.out, given, args.format, **options)
    else:
        reports.all_task_reports(spark, args.out, given, args.format)


if __name__ == "__main__":
    main()
