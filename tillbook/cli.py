"""The jobs as commands. The exit status is 1 when an input is missing or a check fails."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import discover_queries
from tillbook.changes.loads import apply_loads
from tillbook.errors import TillbookError
from tillbook.plans import etl, scripts
from tillbook.plans.report_pack import save_report_pack
from tillbook.plans.statements import run_statement
from tillbook.reports import bi
from tillbook.schema import LINE_UPDATE_SCHEMA
from tillbook.session import build_session
from tillbook.sources import warehouse
from tillbook.sources.storage import save, save_report
from tillbook.streaming.corrections import OrderTotals, UpsertLines
from tillbook.streaming.intake import CleanLines, IngestFiles
from tillbook.streaming.monitors import HourlyActivity, LiveDashboard, QualityMonitor
from tillbook.synthetic import orders
from tillbook.synthetic.starter import build_starter_lookups

log = logging.getLogger(__name__)

STREAMS = {
    "ingest-files": IngestFiles,
    "clean-lines": CleanLines,
    "upsert-lines": UpsertLines,
    "order-totals": OrderTotals,
    "dashboard": LiveDashboard,
    "hourly-activity": HourlyActivity,
    "quality-monitor": QualityMonitor,
}


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write synthetic order lines as raw CSV."""
    if args.lookups:
        lookups = orders.Lookups.read(spark, args.lookups)
    else:
        lookups = build_starter_lookups(spark, args.accounts, args.seed)
    orders.generate_raw_csv(lookups, args.orders, args.seed, args.raw)


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a folder of raw CSV files into the extract, and profile it."""
    etl.clean_deliveries(spark, args.raw, etl.Paths(args.home))
    etl.profile_extract(spark, etl.Paths(args.home))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the warehouse table with the extract."""
    etl.load_extract(spark, etl.Paths(args.home))


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the four data checks, and fail if any does."""
    etl.assert_checks_passed(etl.check_load(spark, etl.Paths(args.home)))


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, load and check in one run."""
    etl.refresh(spark, args.raw, etl.Paths(args.home))


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the six standard answers."""
    return save_report_pack(_read_current_lines(spark, args), f"{args.home}/answers")


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a read-only SQL query on the current lines, which are called sales."""
    return run_statement(
        _read_current_lines(spark, args), args.statement, dict(args.parameter)
    )


def script(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a UTF-8 file of SQL statements on the table sales, and save every answer."""
    text = Path(args.file).read_text("utf-8-sig")
    for answer in scripts.run_script(
        _read_current_lines(spark, args), text, f"{args.home}/answers"
    ):
        in_order = answer.rows.orderBy(scripts.POSITION_COLUMN).drop(
            scripts.POSITION_COLUMN
        )
        in_order.show(args.show, truncate=60)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enter a copy of the current lines in Spark's catalog, for other tools to query by name."""
    warehouse.publish(
        _read_current_lines(spark, args), args.name, f"{args.home}/published"
    )


def visuals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give the five BI visuals of some years from a published table."""
    return bi.from_catalog(spark, args.name, args.year)


def merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the loads of updates that the current lines do not have yet."""
    table = etl.line_table(spark, etl.Paths(args.home))
    audit = apply_loads(
        table, spark.read.schema(LINE_UPDATE_SCHEMA).parquet(args.updates)
    )
    if args.compact:
        table.compact()
    counts = {
        "keyed_lines": table.expected_rows(),
        "unkeyed_lines": table.unkeyed().count(),
    }
    save_report(spark, args.home, "merge", counts)
    return audit


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the Parquet files that arrive in an inbox."""
    job = STREAMS[args.job](spark, args.inbox, args.home)
    job.start(args.every).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    named = discover_queries()[args.name]
    writes_files = "output" in inspect.signature(named).parameters
    result = named(
        spark, args.data, **({"output": args.output} if writes_files else {})
    )
    return save(result, f"{args.output}/result") if args.output else result


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except TillbookError as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(args.show, truncate=60)
    return 0


def _read_current_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return etl.read_current_lines(spark, etl.Paths(args.home))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    folders = {
        "raw": "folder of raw CSV files",
        "home": "folder for the job's tables and reports",
        "updates": "Parquet table of line updates",
    }

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path, help=folders[path])
        return added

    generating = command(generate, "raw")
    generating.add_argument("--orders", type=int, default=orders.ORDERS)
    generating.add_argument("--seed", type=int, default=42)
    source = generating.add_mutually_exclusive_group()
    source.add_argument(
        "--lookups", help="folder of tables to draw accounts and products from"
    )
    source.add_argument("--accounts", type=int, default=orders.PER_ACCOUNTS)

    command(clean, "raw", "home")
    command(load, "home")
    command(check, "home")
    command(refresh, "raw", "home")
    command(report, "home")

    merging = command(merge, "updates", "home")
    merging.add_argument(
        "--compact", action="store_true", help="rewrite the touched years now"
    )

    querying = command(sql, "home")
    querying.add_argument("statement")
    querying.add_argument("parameter", nargs="*", type=_parameter, metavar="NAME=VALUE")

    command(script, "home").add_argument("file")
    serving = command(visuals)
    serving.add_argument("year", nargs="*", type=int, help="default: all lines")
    for named in (command(publish, "home"), serving):
        named.add_argument(
            "--name", default="sales", help="the table's name in the catalog"
        )

    streaming = command(stream)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("inbox", help="folder in which the files arrive")
    streaming.add_argument("home", help=folders["home"])
    streaming.add_argument(
        "--every", help="batch interval, like '1 minute'; default: until idle"
    )

    naming = command(query)
    naming.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    naming.add_argument("data", help="folder of Parquet tables")
    naming.add_argument(
        "--output", help="folder for the result and whatever the query stores"
    )
    return parser


def _parameter(text: str) -> tuple[str, int | Decimal | str]:
    """Plain numbers are bound as numbers. Anything else, like the code 00501, is bound as text."""
    name, _, value = text.partition("=")
    if not re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?", value):
        return name, value
    return name, Decimal(value) if "." in value else int(value)
