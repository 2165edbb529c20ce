"""The star schema: a staging table, the brand and category dimensions, and the fact table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.domain import BRANDS, CATEGORIES, FACT_COLUMNS, FACTS, STAGING
from vitrine.functions.rounding import RoundingMode, rounded_mean_sql
from vitrine.operators.joins import join_lookup
from vitrine.operators.ordering import with_row_number, with_running_total
from vitrine.session import run_concurrently
from vitrine.storage.scratch import materialize
from vitrine.transform.cleaning import clean
from vitrine.transform.enrichment import enrich

# Brand means round half to even, while the reports round half away from zero.
BRAND_ROUNDING_MODE = RoundingMode.TO_EVEN


def summarize_brands(products: DataFrame, *, as_double: bool = False) -> DataFrame:
    """Return product count and mean price and rating per `marque`, rounded as decimal or double."""
    return products.groupBy(F.col("brand").alias("marque")).agg(
        F.count("*").alias("nb_produits"),
        F.expr(
            rounded_mean_sql("price", BRAND_ROUNDING_MODE, as_double=as_double)
        ).alias("prix_moyen"),
        F.expr(
            rounded_mean_sql("rank", BRAND_ROUNDING_MODE, as_double=as_double)
        ).alias("score_moyen"),
    )


def build_brands(products: DataFrame) -> DataFrame:
    """Build the brand dimension, keyed 1 to N in code point order. Means are rounded as doubles."""
    return with_row_number(
        summarize_brands(products, as_double=True), "marque_id", ["marque"]
    )


def build_categories(products: DataFrame) -> DataFrame:
    """Build the category dimension, keyed 1 to N in order of first appearance."""
    first_seen_df = products.groupBy(F.col("label").alias("categorie")).agg(
        F.min("row_id").alias("first_row_id")
    )
    return with_row_number(first_seen_df, "categorie_id", ["first_row_id"]).drop(
        "first_row_id"
    )


def build_facts(products: DataFrame) -> DataFrame:
    """Build the fact table from the fact columns present in `products`."""
    return products.select([name for name in FACT_COLUMNS if name in products.columns])


def get_table_builders(staging_df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Return builders, keyed by name, for the tables derivable from materialized staging data."""
    builders = {BRANDS: build_brands, CATEGORIES: build_categories, FACTS: build_facts}
    if "label" not in staging_df.columns:
        del builders[CATEGORIES]
    return {name: partial(build, staging_df) for name, build in builders.items()}


def derive_tables(staging_df: DataFrame) -> dict[str, DataFrame]:
    """Build the dimension and fact tables concurrently from a materialized staging table."""
    builders = get_table_builders(staging_df)
    tables = run_concurrently(staging_df.sparkSession, *builders.values())
    return dict(zip(builders, tables, strict=True))


def build_star(raw: DataFrame) -> dict[str, DataFrame]:
    """Run only the transform stage, cleaning the export once and returning all tables by name."""
    staging_df = materialize(enrich(clean(raw)))
    return {STAGING: staging_df, **derive_tables(staging_df)}


def with_surrogate_keys(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add each product's `marque_id` and `categorie_id`, or null if the dimension has no match."""
    brand_keys_df = brands.select(F.col("marque").alias("brand"), "marque_id")
    category_keys_df = categories.select(
        F.col("categorie").alias("label"), "categorie_id"
    )
    with_categories_df = join_lookup(products, category_keys_df, ["label"], "left")
    return join_lookup(with_categories_df, brand_keys_df, ["brand"], "left")


def extend_brand_keys(existing_keys_df: DataFrame, products: DataFrame) -> DataFrame:
    """Return a stable surrogate key for every brand in `existing_keys_df` or `products`.

    An existing brand keeps its lowest key, even when it has no products and is marked `retired`.
    `new` brands get sequential keys after the highest key ever assigned, in code point order.
    """
    max_key = existing_keys_df.agg(F.max("marque_id")).first()[0] or 0
    existing_brands_df = existing_keys_df.groupBy("marque").agg(
        F.min("marque_id").alias("issued_id")
    )
    counts_df = products.groupBy(F.col("brand").alias("marque")).agg(
        F.count("*").alias("nb_listed")
    )
    is_new = F.isnull("issued_id")
    brands = with_running_total(
        existing_brands_df.join(counts_df, "marque", "full"),
        "new_no",
        is_new.cast("int"),
        ["marque"],
    )
    status = (
        F.when(is_new, "new").when(F.isnull("nb_listed"), "retired").otherwise("kept")
    )
    return brands.select(
        "marque",
        F.coalesce("issued_id", F.col("new_no") + max_key).alias("marque_id"),
        status.alias("status"),
        F.coalesce("nb_listed", F.lit(0)).alias("nb_produits"),
    )
