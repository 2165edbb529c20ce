"""Queries that clean, enrich and model a dataset's latest export, `raw_products`."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.domain import BRANDS, CATEGORIES, FACTS, MEASURES, PRODUCT_FIELDS
from vitrine.sources.dataset import read_products, read_table
from vitrine.storage.scratch import materialize
from vitrine.transform import cleaning, star
from vitrine.transform.corrections import find_corrections
from vitrine.transform.enrichment import enrich
from vitrine.transform.repairs import find_repairable


def clean_products(
    spark: SparkSession, data_dir: str, *, screen: bool = False
) -> DataFrame:
    """Return the export's valid, deduplicated rows, with text trimmed and numbers parsed."""
    return cleaning.clean(read_table(spark, data_dir, "raw_products"), screen=screen)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each distinct row, with its occurrence count."""
    return cleaning.deduplicate_with_counts(read_table(spark, data_dir, "raw_products"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning rule and the rows remaining after it."""
    return cleaning.funnel(read_table(spark, data_dir, "raw_products"))


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the derived columns for every raw row, including rows that cleaning would reject."""
    raw = read_table(spark, data_dir, "raw_products")
    return enrich(cleaning.cast_numeric_columns(raw)).drop(*PRODUCT_FIELDS)


def build_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table of cleaned rows with all source and derived columns."""
    return enrich(clean_products(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four tables of the star schema, and return the fact table."""
    return star.build_star(read_table(spark, data_dir, "raw_products"))[FACTS]


def build_brand_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's product count, mean price, mean rating and surrogate key."""
    return star.build_brands(read_products(spark, data_dir, "brand", *MEASURES))


def build_category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each category a surrogate key in order of first appearance."""
    # Duplicates cannot change where a category first appears, so skip deduplication.
    valid_df = cleaning.clean_records(read_table(spark, data_dir, "raw_products"))
    return star.build_categories(valid_df)


def build_keyed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned row with its brand and category surrogate keys."""
    columns = ("row_id", "brand", "label", "name", *MEASURES)
    products = materialize(read_products(spark, data_dir, *columns))
    tables = star.derive_tables(products)
    keyed_df = star.with_surrogate_keys(products, tables[BRANDS], tables[CATEGORIES])
    return keyed_df.select("row_id", "marque_id", "categorie_id", "name", *MEASURES)


def find_brand_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand spelling variants and typos, each with its most likely correction."""
    return find_corrections(read_products(spark, data_dir, "brand"), "brand")


def find_category_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category spelling variants and typos, each with its most likely correction."""
    return find_corrections(read_products(spark, data_dir, "label"), "label")


def find_repairable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows rejected for formats such as `$25` or `4,5`, with repaired price and rating."""
    return find_repairable(read_table(spark, data_dir, "raw_products"))
