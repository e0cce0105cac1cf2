"""The command line: one subcommand for each thing that a scheduler or an operator runs."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits.keys import table_row_counts
from tillhouse.catalog import QUALITY_GATE_NAMES, get_analyses
from tillhouse.functions.calendar import MONTH_NAMES, Calendar
from tillhouse.loads import (
    dimensions,
    facts,
    full,
    initial,
    sales,
    staging,
    stock,
    summaries,
)
from tillhouse.operators.history import ARRIVAL_ORDER
from tillhouse.operators.measures import summarize
from tillhouse.reports import mart, pack, views
from tillhouse.schema import DIMENSIONS, FEEDS, TABLES
from tillhouse.session import build_session
from tillhouse.sources.extracts import READERS
from tillhouse.sources.star import read_table, list_tables
from tillhouse.sources.warehouse import Warehouse, open_star
from tillhouse.streaming.products import stream_product_upserts
from tillhouse.streaming.runner import Arrivals
from tillhouse.streaming.sales import (
    stream_daily_store_kpis,
    stream_sales_load,
    stream_ticket_totals,
)
from tillhouse.streaming.stock import stream_stock_alerts

LOADS = {
    "all": full.run_full_etl,
    "products": dimensions.load_products,
    "customers": dimensions.load_customers,
    "stores": dimensions.load_stores,
    "employees": dimensions.load_staged_employees,
    "sales": sales.load_sales,
}
DIMENSIONS_BY_NAME = {f"{dimension.name}s": dimension for dimension in DIMENSIONS}
SEEDS = {"products": initial.seed_products, "stores": initial.seed_stores}
REFRESHES = {
    "daily_sales": summaries.refresh_daily_sales,
    "monthly_summary": summaries.refresh_monthly_summary,
    "monthly_sketches": summaries.refresh_monthly_sketches,
    "product_history": dimensions.backfill_product_history,
    "stock_snapshot": stock.refresh_stock_snapshot,
}
STREAMS = {
    "sales": stream_sales_load,
    "store_days": stream_daily_store_kpis,
    "tickets": stream_ticket_totals,
    "products": stream_product_upserts,
    "stock_alerts": stream_stock_alerts,
}


def init(spark: SparkSession, args: Namespace) -> object:
    """Create a warehouse and fill its calendar."""
    names = list_tables(spark, args.history) if args.history else []
    history = {name: read_table(spark, args.history, TABLES[name]) for name in names}
    days = Calendar(*args.years, locale=args.locale)
    return table_row_counts(
        spark, initial.bootstrap(spark, args.root, args.as_of, history, days)
    )


def calendar(spark: SparkSession, args: Namespace) -> object:
    """Replace the calendar, for example to add years."""
    days = Calendar(*args.years, locale=args.locale)
    return initial.load_calendar(Warehouse(spark, args.root), days, args.as_of)


def seed(spark: SparkSession, args: Namespace) -> object:
    """Fill an empty dimension from a Parquet catalogue."""
    entries = spark.read.parquet(args.path)
    valid_from = args.valid_from or args.as_of.date()
    return SEEDS[args.dimension](
        Warehouse(spark, args.root), entries, valid_from, args.as_of
    )


def stage(spark: SparkSession, args: Namespace) -> object:
    """Land a delivery of extract files in staging."""
    return staging.stage_files(
        Warehouse(spark, args.root),
        args.feed,
        args.path,
        args.format,
        args.as_of,
        delivery=args.delivery,
        columns=args.columns,
        **dict(args.option),
    )


def load(spark: SparkSession, args: Namespace) -> object:
    """Load what is pending in staging."""
    choices = (
        {"policy": _build_sales_policy(args)} if args.step in ("all", "sales") else {}
    )
    return LOADS[args.step](
        Warehouse(spark, args.root), args.as_of, args.batch_id, **choices
    )


def _build_sales_policy(args: Namespace) -> sales.SalesPolicy:
    return sales.SalesPolicy(args.cost_ratio, args.unknown_key, args.by_sale_date)


def correct(spark: SparkSession, args: Namespace) -> object:
    """Overwrite columns on every version of the members in Parquet files, adding no history."""
    warehouse = Warehouse(spark, args.root)
    rows = spark.read.parquet(args.path)
    dimension = DIMENSIONS_BY_NAME[args.dimension]
    return dimensions.load_dimension_scd1(
        warehouse, dimension, rows, args.columns, args.order_by
    )


def shift(spark: SparkSession, args: Namespace) -> object:
    """Change a column of the members in Parquet files, keeping its former value beside it."""
    warehouse = Warehouse(spark, args.root)
    rows = spark.read.parquet(args.path)
    dimension = DIMENSIONS_BY_NAME[args.dimension]
    return dimensions.load_dimension_scd3(
        warehouse, dimension, rows, args.column, args.order_by
    )


def deliver(spark: SparkSession, args: Namespace) -> object:
    """Load Parquet files of stock counts, a budget or staff records, which bypass staging."""
    warehouse = Warehouse(spark, args.root)
    rows = spark.read.parquet(args.path)
    if args.kind == "inventory":
        return facts.append_inventory(
            warehouse, rows, args.delivery or args.path, args.as_of
        )
    if args.kind == "budget":
        return facts.replace_budget(warehouse, rows, args.as_of)
    return dimensions.load_employees(warehouse, rows, args.as_of)


def refresh(spark: SparkSession, args: Namespace) -> object:
    """Rebuild a stored summary."""
    return REFRESHES[args.table](Warehouse(spark, args.root))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a folder of arriving Parquet files."""
    arrivals = Arrivals(args.path, args.interval, args.files_per_batch)
    choices = {"policy": _build_sales_policy(args)} if args.job == "sales" else {}
    STREAMS[args.job](
        Warehouse(spark, args.root), arrivals, **choices
    ).awaitTermination()


def run(spark: SparkSession, args: Namespace) -> object:
    """Run a report, audit or model."""
    return get_analyses(args.as_of)[args.name](spark, args.root, **args.arguments)


def check(spark: SparkSession, args: Namespace) -> object:
    """Run audits and fail if any has findings, so that a scheduler can hold back the next step."""
    star = open_star(spark, args.root)
    jobs = get_analyses(args.as_of)
    findings = {
        name: jobs[name](spark, star).count()
        for name in args.audits or QUALITY_GATE_NAMES
    }
    summary = "\n".join(f"{name}: {count} findings" for name, count in findings.items())
    if any(findings.values()):
        raise SystemExit(summary)
    return summary


def publish(spark: SparkSession, args: Namespace) -> object:
    """Store the seventeen standing reports for dashboards."""
    return pack.compute_control_totals(
        pack.publish_reports(spark, args.root, args.as_of, args.path)
    )


def export(spark: SparkSession, args: Namespace) -> object:
    """Store every sales line with its attributes for outside tools, and total it by month."""
    exported = mart.export_mart(spark, args.root, args.path)
    return summarize(exported, ["year_month"], "lines", "sales").orderBy("year_month")


def sql(spark: SparkSession, args: Namespace) -> object:
    """Run a Spark SQL query over the warehouse's tables and its two views."""
    warehouse = Warehouse(spark, args.root)
    warehouse.register_tables()
    views.register_views(spark, warehouse)
    return spark.sql(args.query)


Action = Callable[[SparkSession, Namespace], object]
AddArgument = Callable[..., object]

_IDEMPOTENCY_KEY_HELP = (
    "the name under which it is applied only once; default: the path"
)


def build_parser() -> ArgumentParser:
    now = datetime.now()
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "root", help="the warehouse; reports also read a folder of tables"
    )
    common.add_argument(
        "--as-of", type=datetime.fromisoformat, default=now, help="default: now"
    )
    common.add_argument(
        "--output", help="write a resulting table to this new Parquet folder"
    )
    common.add_argument(
        "--show", type=int, default=50, help="how many rows to print otherwise"
    )
    parser = ArgumentParser(
        prog="tillhouse", description="A retail data warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Action) -> AddArgument:
        options = commands.add_parser(
            action.__name__,
            parents=[common],
            help=action.__doc__,
            description=action.__doc__,
        )
        options.set_defaults(action=action)
        return options.add_argument

    _add_maintenance_commands(command)
    _add_load_commands(command)
    _add_query_commands(command, sorted(get_analyses(now)))
    return parser


def _add_maintenance_commands(command: Callable[[Action], AddArgument]) -> None:
    add_to_init = command(init)
    add_to_init("--history", help="a folder of <table>.parquet files to bring in")
    for add in (add_to_init, command(calendar)):
        add("--years", type=int, nargs=2, default=(), metavar=("FIRST", "LAST"))
        add(
            "--locale",
            choices=MONTH_NAMES,
            default="en",
            help="for names of months and weekdays",
        )

    add = command(seed)
    add("dimension", choices=SEEDS)
    add("path")
    add("--valid-from", type=date.fromisoformat, help="default: the as-of date")

    command(refresh)("table", choices=REFRESHES)


def _add_load_commands(command: Callable[[Action], AddArgument]) -> None:
    add = command(stage)
    add("feed", choices=FEEDS)
    add("path")
    add("--format", choices=READERS, default="csv")
    add(
        "--columns",
        nargs="+",
        help="the columns in the files, if not the feed's usual ones",
    )
    reader = (
        "an option of Spark's reader for the format, such as sep ';' or multiLine false"
    )
    add(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help=reader,
    )
    add("--delivery", help=_IDEMPOTENCY_KEY_HELP)

    add = command(load)
    add("step", nargs="?", choices=LOADS, default="all")
    add("--batch-id")
    _add_sales_policy_arguments(add)

    add = command(deliver)
    add("kind", choices=("inventory", "budget", "employees"))
    add("path")
    add("--delivery", help=_IDEMPOTENCY_KEY_HELP)

    add_to_correct = command(correct)
    add_to_shift = command(shift)
    for add in (add_to_correct, add_to_shift):
        add("dimension", choices=DIMENSIONS_BY_NAME)
        add("path")
        add(
            "--order-by",
            nargs="+",
            default=ARRIVAL_ORDER,
            help="a member's last row by these wins",
        )
    add_to_correct("columns", nargs="+")
    add_to_shift("column")

    add = command(stream)
    add("job", choices=STREAMS)
    add("path")
    add(
        "--interval",
        help='keep running, with a batch every so often, such as "1 minute"',
    )
    add("--files-per-batch", type=int)
    _add_sales_policy_arguments(add)


def _add_sales_policy_arguments(add: AddArgument) -> None:
    add(
        "--cost-ratio",
        type=Decimal,
        default=sales.COST_RATIO,
        help="the share booked as cost",
    )
    add(
        "--unknown-key",
        type=int,
        default=sales.UNKNOWN_KEY,
        help="for unknown products or stores",
    )
    add(
        "--by-sale-date",
        action="store_true",
        help="use the versions valid on the day of sale",
    )


def _add_query_commands(
    command: Callable[[Action], AddArgument], names: list[str]
) -> None:
    add = command(run)
    add("name", choices=names, metavar="name", help="%(choices)s")
    add(
        "--arguments",
        type=json.loads,
        default={},
        help='the job\'s own, such as {"n": 5}',
    )

    command(check)(
        "--audits", nargs="+", choices=QUALITY_GATE_NAMES, help="default: all of them"
    )
    command(publish)("path")
    command(export)("path")
    command(sql)("query")


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.action(SparkSession.getActiveSession() or build_session(), args)
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif result:
        print(result)
