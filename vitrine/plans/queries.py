"""Trial runs of the batch jobs on a dataset, each in an empty warehouse on scratch storage."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.changes.current import CurrentCatalog
from vitrine.functions.times import utc_date
from vitrine.plans import incremental, quarantine
from vitrine.plans.daily import DailyLoad
from vitrine.plans.gate import CHECK_SUMMARY, enforce_quality_gate
from vitrine.plans.master import consolidate_exports
from vitrine.plans.refresh import load_star
from vitrine.plans.views import describe_views, publish_models
from vitrine.quality.checks import QualityGateError
from vitrine.quality.rules import run_rules
from vitrine.session import create_small_dataframe
from vitrine.sources.dataset import read_table
from vitrine.storage.warehouse import TableExistsError, scratch_warehouse


def layered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and `stored_brands` into their layers and return the row counts."""
    with scratch_warehouse(spark) as warehouse:
        star_tables, _ = load_star(
            read_table(spark, data_dir, "raw_products"), warehouse
        )
        warehouse.store("stored_brands", read_table(spark, data_dir, "stored_brands"))
        return warehouse.row_counts([*star_tables, "stored_brands"])


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, publish its five views and return their row counts."""
    with scratch_warehouse(spark) as warehouse:
        load_star(read_table(spark, data_dir, "raw_products"), warehouse)
        return describe_views(warehouse, publish_models(warehouse))


def table_create_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous export, then try to overwrite it with the latest, `replace` off then on."""
    attempts = [
        ("prior_products", False),
        ("raw_products", False),
        ("raw_products", True),
    ]
    outcomes = []
    with scratch_warehouse(spark) as warehouse:
        for attempt, (export, replace) in enumerate(attempts, start=1):
            outcome = "replaced" if warehouse.table("export").exists() else "created"
            try:
                warehouse.store(
                    "export", read_table(spark, data_dir, export), replace=replace
                )
            except TableExistsError:
                outcome = "refused"
            outcomes.append((attempt, outcome, warehouse.read("export").count()))
    return create_small_dataframe(
        spark, outcomes, "attempt bigint, outcome string, nb_lignes bigint"
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected during cleaning and return them with their rejection reasons."""
    with scratch_warehouse(spark) as warehouse:
        raw = read_table(spark, data_dir, "raw_products")
        rejected_df = quarantine.quarantine_rejected_rows(raw, warehouse)
        return rejected_df.select(
            "row_id", "reason", "duplicate_of", "brand", "name", "price", "rank"
        )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored facts against the declared rules and return the gate's saved summary."""
    rules = read_table(spark, data_dir, "quality_rules")
    report = run_rules(rules, read_table(spark, data_dir, "stored_facts"))
    with scratch_warehouse(spark) as warehouse:
        with suppress(QualityGateError):
            enforce_quality_gate(report, warehouse)
        return warehouse.report(CHECK_SUMMARY).read()


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the fact rows that violate each standard check, so that their loads can be traced."""
    with scratch_warehouse(spark) as warehouse:
        return quarantine.record_violations(
            read_table(spark, data_dir, "stored_facts"), warehouse
        )


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid fact loads, quarantine the rest and return each load's status."""
    with scratch_warehouse(spark) as warehouse:
        facts = read_table(spark, data_dir, "stored_facts")
        return quarantine.publish_sound_loads(facts, warehouse)


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the catalog from the latest export, merge the change feed and return the products."""
    with scratch_warehouse(spark) as warehouse:
        catalog = CurrentCatalog(warehouse)
        catalog.start_from(read_table(spark, data_dir, "raw_products"))
        catalog.merge(read_table(spark, data_dir, "product_updates"))
        return catalog.products().drop("changed_at")


def brand_key_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the latest export's new brands, leaving existing keys unchanged."""
    with scratch_warehouse(spark) as warehouse:
        raw = read_table(spark, data_dir, "raw_products")
        existing_keys = read_table(spark, data_dir, "stored_brands")
        return incremental.upsert_brand_keys(raw, warehouse, existing_keys)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each product's price history from the change feed, with validity periods."""
    with scratch_warehouse(spark) as warehouse:
        feed = read_table(spark, data_dir, "product_updates")
        return incremental.store_price_history(feed, warehouse)


def daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first day's files, backfill the rest, rerun the first day and return the run log."""
    files = read_table(spark, data_dir, "catalog_files")
    first_day = files.agg(F.min(utc_date("received_at"))).first()[0] or date.min
    with scratch_warehouse(spark) as warehouse:
        daily_load = DailyLoad(files, warehouse)
        daily_load.run(first_day)
        daily_load.catch_up()
        return daily_load.run(first_day)


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the prior, latest and next exports into one row per product, filling missing values."""
    names = ("prior_products", "raw_products", "next_products")
    with scratch_warehouse(spark) as warehouse:
        return consolidate_exports(
            {name: read_table(spark, data_dir, name) for name in names}, warehouse
        )
