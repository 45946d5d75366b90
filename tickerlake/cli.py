"""Command-line runner for the daily jobs.

    python -m tickerlake.cli daily-screen --data DIR --out DIR [--as-of YYYY-MM-DD]
    python -m tickerlake.cli fundamentals --data DIR --out DIR [--as-of ...] [--exclude SYM ...]
    python -m tickerlake.cli company-metrics --data DIR --out DIR [--as-of ...]
    python -m tickerlake.cli merge-bars --data DIR --store DIR
    python -m tickerlake.cli ingest --source DIR --store DIR --checkpoint DIR [--glob PATTERN]
    python -m tickerlake.cli prepare-payloads --data DIR [--source TABLE]
    python -m tickerlake.cli run JOB --data DIR --out DIR       (any job, written as Parquet)

``--master`` picks the Spark master (default: the one spark-submit provides).
"""

from __future__ import annotations

import argparse
import datetime as dt

from tickerlake.plans import jobs
from tickerlake.plans.bar_store import merge_feed
from tickerlake.plans.sinks import write_reports, write_snapshot
from tickerlake.session import build_session
from tickerlake.sources.tables import read_table
from tickerlake.streaming.ingest import run_ingest


def _date(text):
    return dt.date.fromisoformat(text) if text else None


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="tickerlake")
    ap.add_argument("--master")
    ap.add_argument("--checkpoint-dir",
                    help="shared folder for checkpoints and stored tables, used only when the "
                         "session has none (spark.checkpoint.dir)")
    sub = ap.add_subparsers(dest="cmd", required=True)
    for name in ("daily-screen", "fundamentals", "company-metrics"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--as-of")
        if name == "fundamentals":
            p.add_argument("--exclude", nargs="*", default=[])
    p = sub.add_parser("merge-bars")
    p.add_argument("--data", required=True)
    p.add_argument("--store", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("--source", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--glob")
    p = sub.add_parser("prepare-payloads")
    p.add_argument("--data", required=True)
    p.add_argument("--source")
    p = sub.add_parser("run")
    p.add_argument("job")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    args = ap.parse_args(argv)

    spark = build_session(args.master)
    if args.checkpoint_dir and not (spark.sparkContext.getCheckpointDir()
                                    or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.cmd == "daily-screen":
        as_of = _date(args.as_of) or jobs.latest_bar_date(read_table(spark, args.data, "bar_feed"))
        wrote = write_reports(jobs.daily_screen(spark, args.data, as_of), args.out, as_of)
        print("written" if wrote else f"report for {as_of} already complete")
    elif args.cmd == "fundamentals":
        as_of = _date(args.as_of) or jobs.latest_bar_date(read_table(spark, args.data, "bar_feed"))
        snap = jobs.fundamentals_snapshot(spark, args.data, as_of, args.exclude)
        print("written universes:", write_snapshot(snap, args.out, as_of, ("universe",)))
    elif args.cmd == "company-metrics":
        as_of = _date(args.as_of) or dt.date.today()
        print("written:", write_snapshot(jobs.company_metrics(spark, args.data), args.out, as_of))
    elif args.cmd == "merge-bars":
        print("version", merge_feed(spark, args.store, read_table(spark, args.data, "bar_feed")))
    elif args.cmd == "ingest":
        run_ingest(spark, args.source, args.store, args.checkpoint, file_glob=args.glob)
    elif args.cmd == "prepare-payloads":
        print("new responses:", jobs.prepare_payloads(spark, args.data, args.source))
    else:
        getattr(jobs, args.job)(spark, args.data).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
