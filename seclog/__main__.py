"""Command line: ``python -m seclog <command> ...`` runs the storing jobs.

Commands
  ingest     --input ROOT --store STORE --batch ID        store syslog lines and Windows events
  tick       --input ROOT --store STORE --at TIME         run every rule due at one tick
  replay     --store STORE --batch ID                     replay the SSH and USB rules over the store
  reprocess  --input ROOT --store STORE --first DAY --last DAY --batch ID
  compact    --store STORE --name TABLE --first DAY --last DAY --batch ID
                                                          rewrite days written by many micro-batches
  export     --input ROOT --out FOLDER                    one JSON line per stored alert
  query      --input ROOT --name NAME --out FOLDER        write one query's result as Parquet

ROOT holds the delivered tables (``raw_syslog``, ``win_events``, ``probes``, ``alert_history``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m seclog", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("command", choices=["ingest", "tick", "replay", "reprocess", "compact", "export", "query"])
    p.add_argument("--input")
    p.add_argument("--store")
    p.add_argument("--batch")
    p.add_argument("--at")
    p.add_argument("--first")
    p.add_argument("--last")
    p.add_argument("--out")
    p.add_argument("--name")
    p.add_argument("--master")
    return p


def main(argv: list[str] | None = None, spark=None) -> int:
    args = _parser().parse_args(argv)
    from seclog.operators import feed
    from seclog.plans import jobs
    from seclog.plans import queries as Q
    from seclog.session import build_session
    from seclog.sources.tables import read_alert_history, read_probes, read_syslog, read_windows_events

    spark = spark or build_session(args.master)
    if args.command == "ingest":
        jobs.ingest_syslog_job(read_syslog(spark, args.input), args.store, f"{args.batch}-syslog")
        win = read_windows_events(spark, args.input)
        jobs.ingest_windows_job(win, args.store, f"{args.batch}-windows", win.agg(F.max("ts")).first()[0])
    elif args.command == "tick":
        jobs.run_all_rules_job(spark, args.store, read_probes(spark, args.input), args.at,
                               read_alert_history(spark, args.input))
    elif args.command == "replay":
        jobs.ssh_replay_job(spark, args.store, f"{args.batch}-ssh")
        jobs.usb_replay_job(spark, args.store, f"{args.batch}-usb")
    elif args.command == "reprocess":
        jobs.reprocess_syslog_range_job(read_syslog(spark, args.input), args.store, args.first, args.last,
                                        args.batch)
    elif args.command == "compact":
        import datetime as dt

        from seclog import schemas as S
        from seclog.sources.store import SIEM_INGEST, SIEM_RULES, compact_days
        schema = {"syslog": S.INGEST_ROWS, "beats": S.WIN_EVENTS, "siem": S.SIEM}[args.name]
        first, last = dt.date.fromisoformat(args.first), dt.date.fromisoformat(args.last)
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        for name in (SIEM_INGEST, SIEM_RULES) if args.name == "siem" else (args.name,):
            compact_days(spark, args.store, name, schema, days, args.batch)
    elif args.command == "export":
        jobs.export_alerts_json_job(feed.latest_view(read_alert_history(spark, args.input)), args.out)
    elif args.command == "query":
        getattr(Q, args.name)(spark, args.input).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
