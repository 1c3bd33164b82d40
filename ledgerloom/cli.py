"""Order accounting on Spark: load an order feed, summarize customers and collect receipts.

Addresses and secrets come from the environment, so that they stay out of process listings:
LEDGERLOOM_API_URL, _LOGIN_URL, _API_USER and _API_PASSWORD for the order API, and
LEDGERLOOM_DB_URL (a JDBC url), _DB_USER and _DB_PASSWORD for a SQL database.
"""

from __future__ import annotations

import argparse
import logging
import os
import signal
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.operators.paging import build_latest_page_requests
from ledgerloom.plans import accounting, audits, importer, migration, summary
from ledgerloom.plans.layout import STORED_TABLES, Layout, compact_tables
from ledgerloom.plans.ledger import merge_orders
from ledgerloom.plans.refiling import refile_receipts
from ledgerloom.plans.repair import repair_receipts
from ledgerloom.queries.catalog import QUERIES
from ledgerloom.session import build_session
from ledgerloom.sources.database import Database
from ledgerloom.sources.folder import Folder
from ledgerloom.sources.order_api import OrderApi, PasswordLogin
from ledgerloom.streaming.service import OrderService

Command = Callable[[SparkSession, Namespace], None]


def init(spark: SparkSession, args: Namespace) -> None:
    """Start an installation from Parquet tables, which must stay where they are."""
    at = _layout(spark, args)
    migration.import_from_parquet(spark, at, args.ledger, args.registry, args.failures)


def sync(spark: SparkSession, args: Namespace) -> None:
    """Poll the order API once and load the answers into the ledger."""
    at = _layout(spark, args)
    polls = importer.assign_poll_ids(_requests(spark, args))
    importer.sync_orders(
        spark, polls, _create_order_api(args), at.landing, at.poll_log, at.ledger
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the new snapshots in the landing folder into the ledger."""
    at = _layout(spark, args)
    importer.load_landing(spark, at.landing, at.ledger, lenient=args.lenient)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Load the good records of the snapshots that were quarantined for a bad one."""
    importer.replay_quarantine(spark, _layout(spark, args).ledger)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet batches of flat orders, and deletions, into the ledger."""
    batches = spark.read.schema(schemas.BATCHES).parquet(args.batches)
    deletes = (
        spark.read.schema(schemas.DELETES).parquet(args.deletes)
        if args.deletes
        else None
    )
    merge_orders(spark, _layout(spark, args).ledger, batches, deletes)


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Bring the customer summary level with the ledger."""
    at = _layout(spark, args)
    job = summary.build_summary if args.rebuild else summary.refresh_summary
    job(spark, at.ledger, at.summary)


def collect(spark: SparkSession, args: Namespace) -> None:
    """Run one cycle of the receipt collector."""
    _layout(spark, args).collector(spark).run_cycle()


def repair(spark: SparkSession, args: Namespace) -> None:
    """Download lost and damaged receipts again, and restore those that match their hash."""
    at = _layout(spark, args)
    _write_or_show(
        repair_receipts(audits.damaged_receipts(spark, at), at.receipt_files), args
    )


def refile(spark: SparkSession, args: Namespace) -> None:
    """Move the receipts of orders that changed customer. The collector may not be running."""
    at = _layout(spark, args)
    _write_or_show(
        refile_receipts(spark, at.read(spark, "orders"), at.receipts, at.receipt_files),
        args,
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Load, summarize and collect in turn, and report the result per customer."""
    _write_or_show(accounting.run_accounting(spark, _layout(spark, args)), args)


def serve(spark: SparkSession, args: Namespace) -> None:
    """Poll, load, summarize and collect side by side until stopped."""
    trigger = {"processingTime": f"{args.interval} seconds"}
    at = _layout(spark, args)
    requests = _requests(spark, args)
    stop = Event()
    for request_to_stop in (signal.SIGINT, signal.SIGTERM):
        signal.signal(request_to_stop, lambda *_: stop.set())
    with OrderService(
        at, requests, _create_order_api(args), trigger=trigger
    ) as service:
        service.start()
        service.wait(until=stop)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show or export one of the installation's tables."""
    _write_or_show(_layout(spark, args).read(spark, args.table, args.version), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run an audit or report on the installation."""
    _write_or_show(audits.REPORTS[args.name](spark, _layout(spark, args)), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the tables that collect changes. No other job may be writing."""
    compact_tables(spark, _layout(spark, args), args.buckets)


def import_db(spark: SparkSession, args: Namespace) -> None:
    """Start an installation from the tables of a SQL database."""
    migration.import_from_database(
        spark, _layout(spark, args), _get_database(), args.split_by
    )


def export_db(spark: SparkSession, args: Namespace) -> None:
    """Refill the ledger, registry and summary tables of a SQL database, in one transaction."""
    migration.export_to_database(spark, _layout(spark, args), _get_database())


def sync_db(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet batches into the exported tables of a SQL database, in place."""
    batches = spark.read.schema(schemas.BATCHES).parquet(args.batches)
    migration.sync_database(spark, _get_database(), batches)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, or rehearse a job, on a folder of exported tables."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    args.command(build_session(args.master), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgerloom",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    home, output, polling = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    home.add_argument(
        "home", help="the installation's folder, which all executors must reach"
    )
    home.add_argument(
        "--receipt-folder", help="where receipts are filed, if not below home"
    )
    output.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    polling.add_argument(
        "--payment-method",
        action="append",
        default=[],
        help="also poll this method; repeatable",
    )
    polling.add_argument(
        "--header",
        nargs=2,
        action="append",
        default=[],
        help="a name and a value; repeatable",
    )
    polling.add_argument(
        "--requests", help="JSON lines of request_id and body, to send instead"
    )

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> Callable[..., object]:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    option = add(init, home)
    option("--ledger", required=True, help="the orders")
    option("--registry", help="the receipts that are already registered")
    option("--failures", help="the orders whose download is to be retried")
    add(sync, home, polling)
    option = add(load, home)
    option(
        "--lenient",
        action="store_true",
        help="drop bad records, not their whole snapshots",
    )
    add(replay, home)
    option = add(merge, home)
    option("--batches", required=True, help="the incoming orders")
    option("--deletes", help="the orders to delete")
    option = add(summarize, home)
    option("--rebuild", action="store_true", help="recompute every customer")
    add(collect, home)
    add(repair, home, output)
    add(refile, home, output)
    add(run, home, output)
    option = add(serve, home, polling)
    option(
        "--interval",
        type=int,
        default=20,
        help="seconds between polls and between cycles",
    )
    option = add(show, home, output)
    option("table", choices=STORED_TABLES)
    option("--version", type=int, help="the number of an earlier commit")
    option = add(report, home, output)
    option("name", choices=audits.REPORTS)
    option = add(compact, home)
    option(
        "--buckets",
        type=int,
        help="bucket the orders by key, so that no merge shuffles them",
    )
    option = add(import_db, home)
    option(
        "--split-by",
        default=migration.MYSQL_ORDER_HASH,
        help="SQL that deals rows to tasks",
    )
    add(export_db, home)
    option = add(sync_db)
    option("--batches", required=True, help="the incoming orders")
    option = add(query, output)
    option("name", choices=QUERIES, metavar="name", help="one of: %(choices)s")
    option("data_dir", help="a folder with one <table>.parquet per exported table")
    return parser


def _layout(spark: SparkSession, args: Namespace) -> Layout:
    layout = Layout.below(spark, args.home)
    if args.receipt_folder:
        return replace(layout, receipt_files=Folder.at(spark, args.receipt_folder))
    return layout


def _requests(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.requests:
        return spark.read.json(args.requests, schemas.REQUESTS, mode="FAILFAST")
    return build_latest_page_requests(spark, args.payment_method)


def _create_order_api(args: Namespace) -> OrderApi:
    names = [
        f"LEDGERLOOM_{name}"
        for name in ("API_URL", "LOGIN_URL", "API_USER", "API_PASSWORD")
    ]
    missing = [name for name in names if not os.environ.get(name)]
    if missing:
        raise SystemExit(f"set {', '.join(missing)} in the environment")
    url, *login = (os.environ[name] for name in names)
    return OrderApi(url, PasswordLogin(*login), headers=dict(args.header))


def _get_database() -> Database:
    return Database(
        *(os.getenv(f"LEDGERLOOM_DB_{name}") for name in ("URL", "USER", "PASSWORD"))
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
