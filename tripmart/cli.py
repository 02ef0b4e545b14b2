"""Command-line interface. Run with ``python -m tripmart COMMAND`` or through ``spark-submit``."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmart import catalog
from tripmart.analytics.dashboards import publish_dashboards
from tripmart.plans.end_to_end import STAGES, Warehouse
from tripmart.session import build_session
from tripmart.settings import PAGE_SIZE, REPORTING_PERIOD, SOURCE_LAG, Period
from tripmart.sources.database import Database
from tripmart.sources.feed import Feed, TableFeed
from tripmart.sources.inputs import read_feed
from tripmart.sources.paged_api import ApiFeed

Command = Callable[[Namespace], None]

# Read credentials from environment variables so other users can't see them in the process list.
_CREDENTIAL_ENV_VARS = {"user": "TRIPMART_DB_USER", "password": "TRIPMART_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    options.command(options)


def _run(options: Namespace) -> None:
    """Run all pipeline stages, or only the specified ones."""
    _create_warehouse(options).run(options.stages or STAGES)


def _update(options: Namespace) -> None:
    """Incrementally fetch, load and validate new data, then export the marts."""
    _create_warehouse(options).update(
        options.now, timedelta(days=options.lookback_days)
    )


def _backfill(options: Namespace) -> None:
    """Refetch the period, upsert missing and corrected trips, and report the changes."""
    warehouse = _create_warehouse(options)
    _write_or_show(warehouse.backfill().orderBy("trip_date"), options)


def _load_new_pages(options: Namespace) -> None:
    """Load page files added to or modified in the raw directory since the last load."""
    _create_warehouse(options).load_new_pages()


def _dashboards(options: Namespace) -> None:
    """Export the data for each dashboard chart as a CSV file."""
    warehouse = _create_warehouse(options)
    publish_dashboards(
        warehouse.model, f"{warehouse.root}/dashboards", warehouse.period
    )


def _sql(options: Namespace) -> None:
    """Run a SQL query on the model's six tables."""
    warehouse = _create_warehouse(options)
    warehouse.model.register_views()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _compact(options: Namespace) -> None:
    """Compact the model's small files and print the unused directories."""
    warehouse = _create_warehouse(options)
    tables = list(warehouse.model.tables.values())
    for table in tables:
        table.compact()
    for table in (warehouse.staged, *tables):
        for folder in table.unused_folders():
            print(folder)


def _query(options: Namespace) -> None:
    """Run a built-in query on a data directory."""
    _write_or_show(
        catalog.queries()[options.name](build_session(), options.data), options
    )


def _list(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(catalog.queries().items()):
        print(f"{name:28} {query.__doc__}")


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.save(options.output, options.format, header=True)
    else:
        result.show(options.rows, truncate=False)


def _create_warehouse(options: Namespace) -> Warehouse:
    spark = build_session()
    credentials = {
        key: os.environ[var]
        for key, var in _CREDENTIAL_ENV_VARS.items()
        if var in os.environ
    }
    return Warehouse(
        spark,
        options.root,
        feed=_create_feed(spark, options),
        period=Period(options.first_day, options.last_day),
        page_size=options.page_size,
        database=(
            Database(spark, options.jdbc_url, credentials) if options.jdbc_url else None
        ),
    )


def _create_feed(spark: SparkSession, options: Namespace) -> Feed | None:
    if options.url:
        return ApiFeed(spark, options.url)
    return TableFeed(read_feed(spark, options.data)) if options.data else None


def _build_parser() -> ArgumentParser:
    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--root", required=True, help="folder that holds the warehouse"
    )
    source = warehouse_parser.add_mutually_exclusive_group()
    source.add_argument("--url", help="endpoint of the paged source")
    source.add_argument(
        "--data", help="data folder whose trip_feed table stands in for the source"
    )
    for option in ("first_day", "last_day"):
        warehouse_parser.add_argument(
            f"--{option.replace('_', '-')}",
            type=date.fromisoformat,
            default=getattr(REPORTING_PERIOD, option),
            help="of the period (default: %(default)s)",
        )
    warehouse_parser.add_argument(
        "--page-size", type=int, default=PAGE_SIZE, help="records per page"
    )
    warehouse_parser.add_argument("--jdbc-url", help="database to load as well")

    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for the whole result, instead of showing it"
    )
    output_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    output_parser.add_argument("--rows", type=int, default=20, help="rows to show")

    parser = ArgumentParser(
        prog="tripmart", description="Load, check and analyse taxi trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run, warehouse_parser)
    run_parser.add_argument("stages", nargs="*", choices=STAGES, help="default: all")
    update_parser = add_command("update", _update, warehouse_parser)
    update_parser.add_argument("--lookback-days", type=int, default=SOURCE_LAG.days)
    update_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="last start to fetch"
    )
    add_command("backfill", _backfill, warehouse_parser, output_parser)
    add_command("load-new-pages", _load_new_pages, warehouse_parser)
    add_command("dashboards", _dashboards, warehouse_parser)
    add_command("sql", _sql, warehouse_parser, output_parser).add_argument("statement")
    add_command("compact", _compact, warehouse_parser)
    add_command("list", _list)
    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument("name", choices=catalog.queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    return parser
