"""Command line: ingest the topic, refresh the reports, publish trades, or run one job.

    python -m tradewatch ingest --kafka broker:9092 --topic equity-trades --root /path/to/surveillance
    python -m tradewatch report --log /path/to/trade_log.parquet --root /path/to/surveillance --strict
    python -m tradewatch publish --data /path/to/tables --kafka broker:9092 --topic equity-trades
    python -m tradewatch list
    python -m tradewatch run mart_trader_risk --data /path/to/tables --out /path/to/result
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from tradewatch.config import RuleConfig
from tradewatch.operators.decode import encode_trades
from tradewatch.operators.quality import QualityGateError
from tradewatch.plans import daily, desks, drills, history, ingestion, market, models, orders, outbox, streams, topic
from tradewatch.plans.reporting import refresh_reports
from tradewatch.session import scratch_root
from tradewatch.sources.topic import kafka_writer, read_kafka, read_topic_stream, write_topic_archive
from tradewatch.streaming.ingest import run_ingest

JOB_MODULES = [topic, history, desks, market, orders, outbox, ingestion, drills, streams, daily, models]


def available_jobs() -> dict:
    """Public job functions taking (spark, data_dir), by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                jobs[name] = fn
    return jobs


def _add_topic(parser: argparse.ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers; needs Spark's Kafka connector")
    place.add_argument("--archive", metavar="PATH", help="Parquet archive of the topic's records")
    parser.add_argument("--topic", default="equity-trades")


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in the records that arrived since the last ingest into this root, then stop."""
    stream = read_kafka(spark, args.kafka, args.topic) if args.kafka else read_topic_stream(spark, args.archive)
    run_ingest(stream, args.root, redelivery_seconds=args.redelivery_seconds)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all reports under the root; with --strict, exit with the names of failed data checks."""
    try:
        refresh_reports(spark, daily.stored_log(spark, args.log, args.root), f"{args.root}/reports", strict=args.strict)
    except QualityGateError as error:
        sys.exit(str(error))


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Value the waiting tickets, send them to the topic, keyed by symbol, and write notices and feed counts."""
    trades = outbox.trade_valuation(spark, args.data)
    side = args.side or scratch_root(spark, "publish")
    if args.kafka:
        kafka_writer(encode_trades(trades), args.kafka, args.topic).save()
    else:
        write_topic_archive(encode_trades(trades), args.archive, args.topic)
    outbox.write_side_outputs(trades, side)
    print(f"labelled_trade_notices and feed_summary are in {side}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradewatch", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for command in (ingest, report, publish):
        own = sub.add_parser(command.__name__, help=command.__doc__)
        own.set_defaults(action=command)
        if command is not report:
            _add_topic(own)
        if command is publish:
            own.add_argument("--data", required=True, help="folder holding trade_tickets.parquet")
            own.add_argument("--side", metavar="PATH", help="where notices and counts go; by default a new folder under the checkpoint folder")
        else:
            own.add_argument("--root", required=True, help="lasting folder of the tables, progress and reports")
        if command is ingest:
            own.add_argument("--redelivery-seconds", type=int, help="drop records that repeat another within this time")
        if command is report:
            own.add_argument("--log", required=True, help="stored trade log; runs ingested under the root are added to it")
            own.add_argument("--strict", action="store_true", help="fail if a data check fails; the reports stay written")
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="where to write the result as Parquet")
    run.add_argument("--overwrite", action="store_true", help="replace an existing result at --out")
    defaults = RuleConfig()
    run.add_argument("--volume-spike-ratio", type=float, default=defaults.volume_spike_ratio)
    run.add_argument("--spoofing-quantity", type=int, default=defaults.spoofing_quantity)
    run.add_argument("--price-deviation-pct", type=float, default=defaults.price_deviation_pct)
    run.add_argument("--no-label-rule", action="store_true", help="do not count the sender's label as a rule")
    args = parser.parse_args(argv)

    if "action" in args:
        args.action(SparkSession.builder.appName(f"tradewatch-{args.command}").getOrCreate(), args)
        return
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m tradewatch list'")
    spark = SparkSession.builder.appName(f"tradewatch-{args.job}").getOrCreate()
    job = jobs[args.job]
    kwargs = {}
    if "config" in inspect.signature(job).parameters:
        kwargs["config"] = RuleConfig(
            volume_spike_ratio=args.volume_spike_ratio,
            spoofing_quantity=args.spoofing_quantity,
            price_deviation_pct=args.price_deviation_pct,
            use_label_rule=not args.no_label_rule,
        )
    if "strict" in inspect.signature(job).parameters:
        kwargs["strict"] = True
    mode, failed = "overwrite" if args.overwrite else "errorifexists", None
    try:
        result = job(spark, args.data, **kwargs)
    except QualityGateError as error:
        result, failed = error.result, str(error)
    result.write.mode(mode).parquet(args.out)
    if failed:
        sys.exit(failed)


if __name__ == "__main__":
    main()
