"""Build, check and analyse a product-catalogue warehouse.

The exit status is 0 on success, 1 when data checks fail, and 2 when the input cannot be used.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrine.analytics.reports import summarize_warehouse
from vitrine.changes.current import CurrentCatalog
from vitrine.domain import BRANDS, FACTS
from vitrine.plans import incremental, quarantine
from vitrine.plans.daily import DailyLoad
from vitrine.plans.extract import extract
from vitrine.plans.folder import refresh_from_folder
from vitrine.plans.gate import enforce_quality_gate
from vitrine.plans.master import consolidate_exports
from vitrine.plans.refresh import (
    RefreshFailedError,
    RefreshReport,
    refresh,
    refresh_from_csv,
)
from vitrine.plans.reopen import register_warehouse
from vitrine.quality.checks import QualityGateError
from vitrine.quality.rules import run_rules
from vitrine.quality.suite import run_standard_suite
from vitrine.queries import find_queries
from vitrine.session import build_session
from vitrine.sources.dataset import read_parquet
from vitrine.storage.warehouse import Warehouse
from vitrine.streaming.clean_updates import CleanUpdatesJob
from vitrine.streaming.feed_quality import FeedQualityJob
from vitrine.streaming.file_ingest import FileIngestJob
from vitrine.streaming.live_catalog import BrandStats, LiveCatalogJob, TopProducts
from vitrine.transform.cleaning import MissingColumnsError

log = logging.getLogger(__name__)

CHECKS_FAILED, BAD_INPUT = 1, 2
_ROWS_SHOWN = 50

_STREAMING_JOBS = {
    "files": FileIngestJob,
    "updates": CleanUpdatesJob,
    "catalog": lambda landing, wh: LiveCatalogJob(
        landing, wh, [BrandStats(wh), TopProducts(wh)]
    ),
    "feed-quality": FeedQualityJob,
}

# Jobs that read one Parquet input and write a warehouse table.
_TABLE_JOBS = {
    "quarantine": quarantine.quarantine_rejected_rows,
    "violations": quarantine.record_violations,
    "publish": quarantine.publish_sound_loads,
    "brand-keys": incremental.upsert_brand_keys,
    "price-history": incremental.store_price_history,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vitrine").setLevel(logging.INFO)
    if "input" in args or "root" in args:
        args.spark = spark or build_session()
    if "root" in args:
        args.warehouse = Warehouse(args.spark, args.root, args.prefix)
    try:
        args.run(args)
    except (QualityGateError, RefreshFailedError) as error:
        log.error("%s", error)
        return CHECKS_FAILED
    except (FileNotFoundError, MissingColumnsError) as error:
        log.error("%s", error)
        return BAD_INPUT
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="vitrine", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        *,
        help_from=None,
        has_input=True,
        has_warehouse=True,
    ) -> ArgumentParser:
        summary = _get_doc_summary(help_from or handler)
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        if has_input:
            command.add_argument(
                "--input", required=True, help="file or folder to read"
            )
        if has_warehouse:
            command.add_argument(
                "--warehouse", dest="root", required=True, help="its folder"
            )
            command.add_argument(
                "--prefix", default="", help="prefix of its database names"
            )
        return command

    strict_kwargs = {
        "action": "store_true",
        "help": "also fail when a check cannot run",
    }
    command = add_command("refresh", _refresh)
    command.add_argument("--format", choices=["csv", "parquet"], default="csv")
    command.add_argument("--strict", **strict_kwargs)
    add_command("refresh-folder", _refresh_folder)
    command = add_command("daily", _daily)
    command.add_argument(
        "--date", type=date.fromisoformat, help="run it, whether or not it is due"
    )
    command.add_argument(
        "--until", type=date.fromisoformat, help="the last date to run"
    )
    command = add_command("master", _master, has_input=False)
    command.add_argument(
        "exports", nargs="+", help="Parquet exports, from the oldest to the newest"
    )
    add_command("extract", _extract, has_warehouse=False)
    command = add_command("check", _check, has_input=False)
    command.add_argument(
        "--facts", help="Parquet table to check, instead of the warehouse's"
    )
    command.add_argument(
        "--rules", help="Parquet table of rules, instead of the standard checks"
    )
    command.add_argument("--strict", **strict_kwargs)
    add_command("merge", _merge).add_argument(
        "--start-from", help="Parquet export to start the table from"
    )
    for name, job in _TABLE_JOBS.items():
        add_command(name, _run_table_job, help_from=job)
    command = add_command("stream", _stream)
    command.add_argument("job", choices=_STREAMING_JOBS)
    command.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    add_command("sql", _sql, has_input=False).add_argument("statement")
    add_command("superseded", _superseded, has_input=False)
    add_command("queries", _list_queries, has_input=False, has_warehouse=False)
    command = add_command("query", _query, has_warehouse=False)
    command.add_argument("name", choices=sorted(find_queries()), metavar="name")
    command.add_argument("--output", help="new folder for the whole result, as Parquet")
    return parser


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0]


def _show(title: str, df: DataFrame) -> None:
    print(f"\n{title}")
    df.show(_ROWS_SHOWN, truncate=False)


def _show_refresh(report: RefreshReport, warehouse: Warehouse) -> None:
    for title, df in report.reports.items():
        _show(title, df)
    _show("warehouse", summarize_warehouse(warehouse.read(FACTS)))
    _show("run", report.summary())


def _refresh(args: Namespace) -> None:
    """Rebuild the warehouse from an export, publish views, run quality checks and print reports."""
    try:
        if args.format == "csv":
            report = refresh_from_csv(args.input, args.warehouse, strict=args.strict)
        else:
            raw_df = read_parquet(args.spark, args.input)
            report = refresh(raw_df, args.warehouse, strict=args.strict)
    except RefreshFailedError as error:
        _show_refresh(error.report, args.warehouse)
        raise
    _show_refresh(report, args.warehouse)


def _refresh_folder(args: Namespace) -> None:
    """Rebuild the warehouse from supplier CSV files and print a per-file report."""
    _show("files", refresh_from_folder(args.input, args.warehouse))


def _daily(args: Namespace) -> None:
    """Load a Parquet table of supplier files by day, backfilling any pending dates."""
    job = DailyLoad(read_parquet(args.spark, args.input), args.warehouse)
    runs_df = (
        job.run(args.date, args.until)
        if args.date
        else job.catch_up(args.until or date.max)
    )
    _show("runs", runs_df.orderBy("run_date", ascending=False))


def _master(args: Namespace) -> None:
    """Consolidate exports into one master record per product, with a cross-reference."""
    exports = {path: read_parquet(args.spark, path) for path in args.exports}
    _show("master", consolidate_exports(exports, args.warehouse))


def _extract(args: Namespace) -> None:
    """Validate and profile CSV files without loading them."""
    extraction = extract(args.spark, args.input)
    _show("files", extraction.profile)
    _show("columns", extraction.columns.orderBy("file", "column_no"))


def _check(args: Namespace) -> None:
    """Run quality checks on the fact table, print the report, then fail if any check failed."""
    fact_table = args.warehouse.table(FACTS)
    facts_df = read_parquet(args.spark, args.facts) if args.facts else fact_table.read()
    if args.rules:
        report = run_rules(read_parquet(args.spark, args.rules), facts_df)
    else:
        report = run_standard_suite(facts_df, args.warehouse.table(BRANDS).read())
    _show("checks", report.details())
    _show("summary", report.summary())
    enforce_quality_gate(report, args.warehouse, strict=args.strict)


def _merge(args: Namespace) -> None:
    """Merge a Parquet change feed into the table of current products."""
    catalog = CurrentCatalog(args.warehouse)
    updates_df = read_parquet(args.spark, args.input)
    if args.start_from:
        catalog.start_from(read_parquet(args.spark, args.start_from))
    _show("changes", catalog.merge(updates_df))


def _run_table_job(args: Namespace) -> None:
    job = _TABLE_JOBS[args.command]
    _show(args.command, job(read_parquet(args.spark, args.input), args.warehouse))


def _stream(args: Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    job = _STREAMING_JOBS[args.job](args.input, args.warehouse)
    if args.interval:
        job.start(args.interval)
        args.spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _sql(args: Namespace) -> None:
    """Run a SQL statement on the warehouse's tables and views."""
    register_warehouse(args.warehouse)
    _show("result", args.spark.sql(args.statement))


def _superseded(args: Namespace) -> None:
    """List the folders of old table versions, which a retention job may remove."""
    for folder in args.warehouse.superseded_folders():
        print(folder)


def _list_queries(_: Namespace) -> None:
    """List the built-in queries with their descriptions."""
    for name, query in find_queries().items():
        print(f"{name:28}{_get_doc_summary(query)}")


def _query(args: Namespace) -> None:
    """Run a built-in query on a folder of Parquet tables."""
    result_df = find_queries()[args.name](args.spark, args.input)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(args.name, result_df)
