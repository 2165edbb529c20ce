"""Queries that profile a dataset's exports and validate its stored tables."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.quality import audits, profiling, suite
from vitrine.quality.checks import QualityReport
from vitrine.quality.rules import run_rules
from vitrine.sources.dataset import read_products, read_table


def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export's row count, duplicate count and per-field null counts."""
    return profiling.profile(read_table(spark, data_dir, "raw_products")).details()


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw field's distinct count without shuffling the export's rows."""
    return profiling.estimate_distinct(read_table(spark, data_dir, "raw_products"))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each field's null rate and distinct values since the previous export."""
    old_df, new_df = (
        read_table(spark, data_dir, name) for name in ("prior_products", "raw_products")
    )
    return profiling.measure_drift(old_df, new_df)


def unparsable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparsable price and rating values that cleaning silently treats as missing."""
    return profiling.find_unparsable_numbers(
        read_table(spark, data_dir, "raw_products")
    )


def _standard_report(spark: SparkSession, data_dir: str) -> QualityReport:
    facts_df = read_table(spark, data_dir, "stored_facts")
    return suite.run_standard_suite(
        facts_df, read_table(spark, data_dir, "stored_brands")
    )


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the ten standard checks on the stored facts and brands."""
    return _standard_report(spark, data_dir).details()


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals, pass rate and overall status of the ten standard checks."""
    return _standard_report(spark, data_dir).summary()


def check_with_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user-defined rule on the stored facts, applying its own error tolerance."""
    rules_df = read_table(spark, data_dir, "quality_rules")
    return run_rules(rules_df, read_table(spark, data_dir, "stored_facts")).details(
        "rule_id"
    )


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count and error rate per standard row check and load date."""
    facts_df = read_table(spark, data_dir, "stored_facts")
    return suite.violations_by_day(facts_df, suite.standard_row_checks())


def check_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that still have duplicate rows after cleaning."""
    products_df = read_products(spark, data_dir, "row_id", "brand", "name", "price")
    return audits.find_duplicate_products(products_df)


def check_brand_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the stored facts and the brand dimension."""
    facts_df = read_table(spark, data_dir, "stored_facts")
    return audits.find_brand_key_violations(
        facts_df, read_table(spark, data_dir, "stored_brands")
    )


def derived_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts with an incorrect segment, premium flag or popularity, with expected values."""
    return audits.find_derived_column_mismatches(
        read_table(spark, data_dir, "stored_facts")
    )


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants that duplicate a brand in the dimension, with the canonical form."""
    return audits.find_spelling_variants(read_products(spark, data_dir, "brand"))
