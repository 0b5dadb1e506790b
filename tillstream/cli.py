"""Command-line interface: `python -m tillstream <command> --help`."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from datetime import date
from time import sleep

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream import bronze, silver, status_history
from tillstream.analytics import dashboard
from tillstream.analytics.report import print_report, print_table
from tillstream.plans import get_all_plans
from tillstream.schemas import (
    BRONZE_SCHEMA,
    CATEGORY_PRICES_SCHEMA,
    OUTBOX_SCHEMA,
    PRODUCT_CATALOG_SCHEMA,
    SILVER_SCHEMA,
)
from tillstream.session import build_session, defer_interrupts
from tillstream.sources import delta_table
from tillstream.sources.parquet_table import ParquetTable
from tillstream.sources.tables import Table
from tillstream.sources.topics import Topic, open_topic
from tillstream.streaming import (
    ingest,
    lifecycle,
    live,
    progress,
    totals,
    velocity,
    windows,
)
from tillstream.streaming.processor import (
    BATCHES_PER_COMPACTION,
    TABLE_TRIGGER,
    run_processor,
)
from tillstream.streaming.runner import RunConfig, compact_every, await_all, supervise
from tillstream.wire import encode_orders, repair_rejected_records

TABLE_FORMATS = {"parquet": ParquetTable, "delta": delta_table.DeltaTable}

# Jobs that write an order stream to one table, as job name -> (start function, output schema).
STREAM_JOBS = {
    "silver": (windows.start_silver, SILVER_SCHEMA),
    "silver-upserts": (windows.start_silver_upserts, SILVER_SCHEMA),
    "silver-deduplicated": (windows.start_deduplicated_silver, SILVER_SCHEMA),
    "sliding-revenue": (windows.start_sliding_revenue, SILVER_SCHEMA),
    "hourly-rollup": (windows.start_hourly_rollup, windows.HOURLY_REVENUE),
    "hourly-reach": (windows.start_hourly_reach, windows.HOURLY_REACH),
    "top-products": (windows.start_top_products, windows.TOP_PRODUCT),
    "sessions": (windows.start_sessions, windows.SESSION),
    "running-totals": (totals.start_running_totals, totals.RUNNING_TOTAL_SCHEMA),
    "order-state": (lifecycle.start_order_state, lifecycle.ORDER_STATE_SCHEMA),
    "shipments": (lifecycle.start_shipment_matching, lifecycle.SHIPMENT_SCHEMA),
    "stuck-orders": (lifecycle.start_stuck_order_alerts, lifecycle.STUCK_ORDER_SCHEMA),
    "velocity-alerts": (velocity.start_velocity_alerts, velocity.VELOCITY_ALERT),
}

REFRESH_SECONDS = range(3, 31)

Command = Callable[[SparkSession, argparse.Namespace], None]


def process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into bronze, silver and the live preview."""
    run_processor(
        spark,
        _open_topic(spark, args),
        *_open_bronze_and_silver(spark, args),
        args.checkpoints,
        live=not args.catch_up,
        skip_backlog=not args.from_start,
        through_bronze=args.through_bronze,
        batches_per_compaction=args.compact_every,
    )


def ingest_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the topic into bronze only, optionally quarantining invalid records."""
    bronze_table = _open_table(spark, args, args.bronze, BRONZE_SCHEMA)
    if args.quarantine:
        quarantine_table = _open_table(
            spark, args, args.quarantine, ingest.QUARANTINE_SCHEMA
        )
        _run_stream(
            spark,
            args,
            "bronze",
            ingest.start_bronze_with_quarantine,
            bronze_table,
            quarantine_table,
        )
    else:
        _run_stream(spark, args, "bronze", ingest.start_bronze, bronze_table)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one streaming job from the topic or from bronze into a table."""
    start_job, schema = STREAM_JOBS[args.job]
    _run_stream(
        spark, args, args.job, start_job, _open_table(spark, args, args.table, schema)
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into silver and log each micro-batch's input, dropped rows, output and state."""
    schemas = {
        args.log: progress.PROGRESS_SCHEMA,
        args.silver: SILVER_SCHEMA,
        args.tallies: progress.WINDOW_COUNTS_SCHEMA,
    }
    tables = (
        _open_table(spark, args, location, schema)
        for location, schema in schemas.items()
    )
    _run_stream(spark, args, "watch", progress.start_logged_silver, *tables)


def enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream orders into a table with their catalog category and a price range check."""
    enriched_table = _open_table(spark, args, args.table, ingest.ENRICHED_ORDER_SCHEMA)
    catalog = spark.read.schema(PRODUCT_CATALOG_SCHEMA).parquet(args.catalog)
    prices = spark.read.schema(CATEGORY_PRICES_SCHEMA).parquet(args.prices)
    _run_stream(
        spark,
        args,
        "enrich",
        ingest.start_enrichment,
        enriched_table,
        catalog=catalog,
        prices=prices,
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish orders from a Parquet outbox to the topic."""
    _open_topic(spark, args).publish(
        encode_orders(spark.read.schema(OUTBOX_SCHEMA).parquet(args.outbox))
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the report over bronze and silver."""
    print_report(*_open_bronze_and_silver(spark, args))


def show_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard's panels until interrupted."""
    _run_display_loop(_iter_dashboards(spark, args), args)


def live_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into bronze and silver while refreshing the dashboard, until interrupted."""
    with live.table_streams(
        _open_topic(spark, args),
        *_open_bronze_and_silver(spark, args),
        args.checkpoints,
    ) as queries:
        _run_display_loop(
            live.refresh_while_running(queries, _iter_dashboards(spark, args)), args
        )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver from all of bronze."""
    bronze_table, silver_table = _open_bronze_and_silver(spark, args)
    silver.backfill(silver_table, bronze_table.read())


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair closed silver windows affected by late-arriving orders."""
    bronze_table, silver_table = _open_bronze_and_silver(spark, args)
    orders = (
        bronze_table.read_date("event_time", args.date)
        if args.date
        else bronze_table.read()
    )
    repaired = silver.repair(
        silver_table, silver.filter_to_closed_windows(orders, silver_table.read())
    )
    print_table("Repaired windows", repaired.groupBy("action").count())


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the windows in which silver and bronze disagree, newest first."""
    bronze_table, silver_table = _open_bronze_and_silver(spark, args)
    drifted = silver.detect_drift(silver_table.read(), bronze_table.read())
    print_table("Windows that differ", drifted.orderBy("window_start", ascending=False))


def recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay the topic after a lost checkpoint and append the events missing from bronze."""
    added = bronze.merge_replay(
        _open_table(spark, args, args.bronze, BRONZE_SCHEMA),
        _open_topic(spark, args).read(),
    )
    print(f"Added {added.count()} events")


def mend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair quarantined records and append the recoverable orders to bronze."""
    records = repair_rejected_records(
        _open_table(spark, args, args.quarantine, ingest.QUARANTINE_SCHEMA).read()
    )
    print(
        f"Added {bronze.merge_replay(_open_table(spark, args, args.bronze, BRONZE_SCHEMA), records).count()} events"
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small files into larger ones."""
    _open_table(spark, args, args.table, StructType()).compact(args.by)


def fold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove superseded rows from an order state table, one bucket at a time, while its stream runs."""
    for bucket in range(args.buckets):
        lifecycle.compact_order_state(
            _open_table(spark, args, args.table, lifecycle.ORDER_STATE_SCHEMA),
            bucket,
            args.buckets,
        )


def statuses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the status periods table from bronze, or incrementally merge events appended after a version."""
    bronze_table = _open_table(spark, args, args.bronze, BRONZE_SCHEMA)
    periods = _open_table(spark, args, args.table, status_history.STATUS_PERIOD_SCHEMA)
    version = bronze_table.latest_version()
    if args.after is None:
        periods.overwrite(status_history.build_status_periods(bronze_table.read()))
    elif args.after < version:
        status_history.merge_events(
            periods,
            bronze_table.appended(args.after, version),
            bronze_table.read(args.after),
        )
    print(f"Current as of bronze version {version}")


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's latest versions."""
    print_table(
        "Versions",
        _open_table(spark, args, args.table, StructType()).history(args.latest),
    )


def plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined plan over a directory of exported tables."""
    result = get_all_plans()[args.name](spark, args.data)
    if args.output:
        _open_table(spark, args, args.output, result.schema).overwrite(result)
    else:
        print_table(args.name, result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Order stream analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of the deployment"
    )
    parser.add_argument("--conf", help="a Spark setting", **_key_value_arg_options())
    parser.add_argument(
        "--format",
        choices=TABLE_FORMATS,
        default="parquet",
        help="format of the tables",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=inspect.getdoc(command))
        subparser.set_defaults(command=command)
        for location in locations:
            subparser.add_argument(f"--{location}", required=True, metavar="LOCATION")
        if "topic" in locations or "checkpoints" in locations:
            subparser.add_argument(
                "--topic-option",
                help="an option of the Kafka or file source",
                **_key_value_arg_options(),
            )
        if "checkpoints" in locations:
            subparser.add_argument(
                "--from-start",
                action="store_true",
                help="don't skip the topic's backlog",
            )
            subparser.add_argument(
                "--catch-up", action="store_true", help="end when nothing is left"
            )
            subparser.add_argument(
                "--compact-every",
                type=int,
                default=BATCHES_PER_COMPACTION,
                metavar="BATCHES",
                help="0 for never",
            )
        return subparser

    def add_source_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--topic", metavar="LOCATION")
        source_group.add_argument(
            "--bronze",
            metavar="LOCATION",
            help="follow this table from its first version",
        )
        return subparser

    subparser = add_command(
        "process", process, "topic", "bronze", "silver", "checkpoints"
    )
    subparser.add_argument(
        "--through-bronze",
        action="store_true",
        help="decode once and feed the rest from bronze",
    )

    add_command("ingest", ingest_topic, "topic", "bronze", "checkpoints").add_argument(
        "--quarantine", metavar="LOCATION"
    )
    add_source_args(add_command("stream", stream, "table", "checkpoints")).add_argument(
        "job", choices=STREAM_JOBS
    )
    add_source_args(
        add_command("enrich", enrich, "table", "checkpoints", "catalog", "prices")
    )
    add_command("watch", watch, "topic", "silver", "log", "tallies", "checkpoints")
    add_command("publish", publish, "outbox", "topic")
    add_command("report", report, "bronze", "silver")
    add_command("backfill", backfill, "bronze", "silver")
    add_command("verify", verify, "bronze", "silver")
    add_command("recover", recover, "topic", "bronze")
    add_command("mend", mend, "quarantine", "bronze")
    add_command("history", history, "table").add_argument(
        "--latest", type=int, default=5
    )
    add_command("fold", fold, "table").add_argument(
        "--buckets", type=int, default=lifecycle.ORDER_BUCKETS
    )
    add_command("statuses", statuses, "bronze", "table").add_argument(
        "--after", type=int, metavar="VERSION"
    )
    add_command("compact", compact, "table").add_argument(
        "--by", help="time column to lay the files out by"
    )

    subparser = add_command("repair", repair, "bronze", "silver")
    subparser.add_argument(
        "--date", type=date.fromisoformat, help="repair this UTC event date only"
    )

    live_parser = add_command("live", live_dashboard, "topic", "bronze", "silver")
    live_parser.add_argument("--checkpoints", required=True, metavar="LOCATION")
    for subparser in (
        add_command("dashboard", show_dashboard, "bronze", "silver"),
        live_parser,
    ):
        recent_kwargs = dict(
            choices=dashboard.RECENT_ORDER_CHOICES,
            default=dashboard.DEFAULT_RECENT_ORDERS,
        )
        subparser.add_argument(
            "--recent",
            type=int,
            metavar="5..100",
            help="orders to list",
            **recent_kwargs,
        )
        subparser.add_argument(
            "--minutes",
            type=int,
            help="print only the newest minutes of the revenue line",
        )
        subparser.add_argument(
            "--every", type=int, choices=REFRESH_SECONDS, default=5, metavar="3..30"
        )
        subparser.add_argument(
            "--once", action="store_true", help="refresh once and end"
        )
        subparser.add_argument(
            "--export", metavar="LOCATION", help="also store each panel as a table"
        )

    subparser = add_command("plan", plan, "data")
    subparser.add_argument("name", choices=get_all_plans())
    subparser.add_argument(
        "--output", metavar="LOCATION", help="store the result instead of printing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    format_settings = delta_table.SESSION_SETTINGS if args.format == "delta" else {}
    args.command(
        build_session(master=args.master, settings=format_settings | dict(args.conf)),
        args,
    )


def _key_value_arg_options() -> dict:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    return {
        "action": "append",
        "type": parse_key_value,
        "default": [],
        "metavar": "NAME=VALUE",
    }


def _run_stream(
    spark: SparkSession,
    args: argparse.Namespace,
    name: str,
    start_job: Callable[..., StreamingQuery],
    *tables: Table,
    **options,
) -> None:
    checkpoint = f"{args.checkpoints}/{name}"
    if args.topic is None:
        source = _open_table(spark, args, args.bronze, BRONZE_SCHEMA).stream()
    elif args.from_start:
        source = _open_topic(spark, args).stream()
    else:
        source = _open_topic(spark, args).stream_from_end(checkpoint)
    config = RunConfig(
        checkpoint,
        None if args.catch_up else TABLE_TRIGGER,
        compact_every(args.compact_every, *tables),
    )
    query = start_job(source, config, *tables, **options)
    if args.catch_up:
        await_all(query)
    else:
        supervise([query])


def _iter_dashboards(
    spark: SparkSession, args: argparse.Namespace
) -> Iterator[dashboard.Dashboard]:
    def open_export(name: str, schema: StructType) -> Table:
        return _open_table(spark, args, f"{args.export}/{name}", schema)

    return dashboard.iter_dashboards(
        *_open_bronze_and_silver(spark, args), args.recent, args.export and open_export
    )


def _run_display_loop(
    dashboards: Iterator[dashboard.Dashboard], args: argparse.Namespace
) -> None:
    with suppress(KeyboardInterrupt):
        while True:
            with defer_interrupts():
                if panels := next(dashboards, None):
                    panels.show(args.minutes)
            if args.once or not panels:
                return
            sleep(args.every)


def _open_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    return open_topic(spark, args.topic, dict(args.topic_option))


def _open_table(
    spark: SparkSession, args: argparse.Namespace, location: str, schema: StructType
) -> Table:
    return TABLE_FORMATS[args.format](spark, location, schema)


def _open_bronze_and_silver(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Table, Table]:
    return _open_table(spark, args, args.bronze, BRONZE_SCHEMA), _open_table(
        spark, args, args.silver, SILVER_SCHEMA
    )
