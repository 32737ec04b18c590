"""The command line. Each command is a thin call into ``plans`` or ``streaming``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import LEDGER_DATASETS
from tillhouse.operators.audits import CONSTRAINTS, check_constraints
from tillhouse.plans import analyst_reports, dashboard, incremental, refresh
from tillhouse.plans.backfill import MonthlySalesTable
from tillhouse.plans.books import Books
from tillhouse.plans.catalogue import QUERIES
from tillhouse.plans.incremental_refresh import refresh_incrementally
from tillhouse.runtime.session import build_session
from tillhouse.sources.csv_files import SourceError, delivered_datasets, read_sources
from tillhouse.sources.database import Database, DatabaseError
from tillhouse.sources.landing import write_landing_tables, read_landed_in_full
from tillhouse.sources.warehouse import Warehouse, WarehouseError
from tillhouse.streaming.ledger_stream import emit_watermark
from tillhouse.streaming.payments import LiveReconciliation, UnpaidSales
from tillhouse.streaming.quality import QualityMonitor
from tillhouse.streaming.sales import DailyRevenue, SalesIngest
from tillhouse.streaming.stock import StockAlerts

Arguments = argparse.Namespace

LOADS = {
    "sales": incremental.SalesLoad,
    "credit": incremental.CreditLedger,
    "prices": incremental.PriceHistory,
    "reconciliation": incremental.DailyReconciliation,
}
STREAMS = {
    "revenue": DailyRevenue,
    "reconciliation": LiveReconciliation,
    "unpaid": UnpaidSales,
    "quality": QualityMonitor,
}
STREAMS_WITH_PRODUCTS = {"sales": SalesIngest, "stock": StockAlerts}
PARAMETER_TYPES = {int: int, date: date.fromisoformat}


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the warehouse and its report files from the eight CSV sources."""
    return refresh.refresh_from_csv(
        spark, args.csv_dir, args.warehouse, args.single_line_records
    )


def _land(spark: SparkSession, args: Arguments) -> None:
    """Add one night's CSV sources, however few, to the landing tables."""
    datasets = delivered_datasets(spark, args.csv_dir)
    sources = read_sources(
        spark, args.csv_dir, datasets, args.night, args.single_line_records
    )
    write_landing_tables(spark, sources, args.source_dir, args.night)


def _update(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring the warehouse up to date from the nights that it has not seen."""
    warehouse = Warehouse(spark, args.warehouse)
    books = Books(partial(read_landed_in_full, spark, args.source_dir))
    refresh_incrementally(books, warehouse, args.night)
    return refresh.control_totals(warehouse.tables())


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """List the warehouse's folders that no current table uses."""
    print(*Warehouse(spark, args.warehouse).superseded_folders(), sep="\n")


def _nightly(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the warehouse from the landing tables, with retries."""
    warehouse = Warehouse(spark, args.warehouse)
    wait = timedelta(seconds=args.retry_wait)
    return refresh.refresh_nightly(
        args.source_dir, warehouse, args.night, args.retries, wait
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL query over the warehouse's tables."""
    return Warehouse(spark, args.warehouse).sql(args.statement)


def _reports(spark: SparkSession, args: Arguments) -> None:
    """Write the five standard analyst reports."""
    analyst_reports.publish_reports(Warehouse(spark, args.warehouse))


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the seven dashboard panels."""
    return dashboard.publish_dashboard(Warehouse(spark, args.warehouse), args.as_of)[
        "kpi_summary"
    ]


def _check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the violations of the warehouse's constraints."""
    return check_constraints(Warehouse(spark, args.warehouse).tables(*CONSTRAINTS))


def _connect(spark: SparkSession, args: Arguments) -> Database:
    lines = args.options.read_text().splitlines() if args.options else []
    return Database(
        spark, args.url, dict(line.split("=", 1) for line in lines if "=" in line)
    )


def _database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the warehouse into a relational database."""
    return refresh.load_database(
        Warehouse(spark, args.warehouse), _connect(spark, args)
    )


def _ask(spark: SparkSession, args: Arguments) -> DataFrame:
    """Have the relational database answer a SQL query."""
    return _connect(spark, args).sql(args.statement)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Bring an incrementally loaded table up to a night."""
    LOADS[args.table](spark, args.target).run(
        Books.landed(spark, args.source_dir), args.night
    )


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the open months of the monthly sales table with the warehouse's sales."""
    fact_sales = Warehouse(spark, args.warehouse).table("fact_sales")
    table = MonthlySalesTable(spark, args.target)
    table.backfill(fact_sales, args.first_open_month)
    return table.compare_with(fact_sales)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Take in the deliveries in an inbox, once or at an interval."""
    if args.job in STREAMS:
        job = STREAMS[args.job](spark, args.inbox, args.target)
    elif args.warehouse:
        products = Warehouse(spark, args.warehouse).table("dim_product")
        job = STREAMS_WITH_PRODUCTS[args.job](spark, args.inbox, args.target, products)
    else:
        raise SystemExit(f"The {args.job} stream needs --warehouse for its products")
    job.start(args.interval).awaitTermination()


def _close(spark: SparkSession, args: Arguments) -> None:
    """Tell the streams that a ledger has nothing more to deliver up to a night."""
    ledger = next(ledger for ledger in LEDGER_DATASETS if ledger.name == args.ledger)
    emit_watermark(spark, args.inbox, ledger, args.night)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on the landing tables."""
    query = QUERIES[args.name]
    defaults = {
        name: p.default for name, p in list(signature(query).parameters.items())[2:]
    }
    parameters = {}
    for name, _, text in (assignment.partition("=") for assignment in args.parameters):
        if name not in defaults:
            raise SystemExit(
                f"{args.name} takes {', '.join(defaults) or 'no parameters'}"
            )
        parameters[name] = PARAMETER_TYPES.get(type(defaults[name]), str)(text)
    return query(spark, args.source_dir, **parameters)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="A retail warehouse on Apache Spark."
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="otherwise, how many rows to show"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str, **choices: Sequence[str]):
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name, values in choices.items():
            added.add_argument(
                name, choices=values, metavar=name, help=", ".join(values)
            )
        for name in positionals:
            added.add_argument(name)
        return added

    day = {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "yyyy-MM-dd, or today",
    }
    landing = command(_land, "csv_dir", "source_dir")
    landing.add_argument("--night", **day)
    for reading_csv in (command(_refresh, "csv_dir", "warehouse"), landing):
        reading_csv.add_argument(
            "--single-line-records",
            action="store_true",
            help="no field holds a line break, so many tasks may share one file",
        )
    command(_update, "source_dir", "warehouse").add_argument("--night", **day)
    command(_superseded, "warehouse")
    nightly = command(_nightly, "source_dir", "warehouse")
    nightly.add_argument("--night", **day)
    nightly.add_argument("--retries", type=int, default=2)
    nightly.add_argument("--retry-wait", type=float, default=300, help="in seconds")
    command(_sql, "warehouse", "statement")
    command(_reports, "warehouse")
    command(_dashboard, "warehouse").add_argument("--as-of", **day)
    command(_check, "warehouse")
    for connecting in (
        command(_database, "warehouse", "url"),
        command(_ask, "url", "statement"),
    ):
        connecting.add_argument(
            "--options",
            type=Path,
            help="a file of name=value lines, such as user and password",
        )
    command(_load, "source_dir", "target", table=list(LOADS)).add_argument(
        "--night", **day
    )
    command(_backfill, "warehouse", "target", "first_open_month")
    stream = command(_stream, "inbox", "target", job=[*STREAMS, *STREAMS_WITH_PRODUCTS])
    stream.add_argument(
        "--warehouse", help="where the sales and stock streams find their products"
    )
    stream.add_argument(
        "--interval", help="keep running, for example every '5 minutes'"
    )
    closing = command(
        _close, "inbox", ledger=[ledger.name for ledger in LEDGER_DATASETS]
    )
    closing.add_argument("--night", **day)
    command(_query, "source_dir", name=sorted(QUERIES)).add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="such as count=25 or as_of=2026-12-31",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. If it fails, the process ends with a status other than zero."""
    args = _parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except (SourceError, WarehouseError, DatabaseError) as error:
        raise SystemExit(str(error)) from error
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
