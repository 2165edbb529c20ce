"""Analytic queries over a dataset's latest export. Each cleans only the columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.analytics import brands, categories, ingredients, models, prices, reports
from vitrine.analytics.alternatives import find_alternatives
from vitrine.analytics.tiers import fit_tiers
from vitrine.analytics.variants import find_variants, compute_price_ratios
from vitrine.domain import MEASURES, SKIN_FLAGS
from vitrine.sources.dataset import read_products, read_table
from vitrine.storage.scratch import materialize
from vitrine.transform.cleaning import clean_records
from vitrine.transform.corrections import apply_corrections, find_corrections
from vitrine.transform.star import summarize_brands

_LISTING_COLUMNS = ("name", "brand", "label", *MEASURES, "segment_prix")


def staging_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored facts that have a name, price and rating, using warehouse column names."""
    return models.CLEAN_STAGING(read_table(spark, data_dir, "stored_facts"))


def brand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's price positioning and its ranks by rating and by product count."""
    products = read_products(spark, data_dir, "brand", *MEASURES)
    return models.BRAND_RANKING(materialize(summarize_brands(products)))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's product count, price range, means and share of premium products."""
    return models.CATEGORY_STATS(
        read_products(spark, data_dir, "label", *MEASURES, "est_premium")
    )


def corrected_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category statistics after mapping misspelled categories to their canonical names."""
    products = materialize(
        read_products(spark, data_dir, "label", *MEASURES, "est_premium")
    )
    corrections = find_corrections(products, "label")
    return models.CATEGORY_STATS(apply_corrections(products, "label", corrections))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated products per category, breaking ties by lowest price."""
    return models.TOP_PRODUCTS(read_products(spark, data_dir, *_LISTING_COLUMNS))


def value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as a bargain, a justified premium, overpriced or standard."""
    return models.VALUE_MATRIX(read_products(spark, data_dir, *_LISTING_COLUMNS))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated brands."""
    return reports.get_top_rated_brands(
        summarize_brands(read_products(spark, data_dir, "brand", *MEASURES))
    )


def categories_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by descending mean rating."""
    return reports.rank_categories(
        read_products(spark, data_dir, "label", *MEASURES, "est_premium")
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count, mean price and mean rating per price segment."""
    return reports.summarize_segments(
        read_products(spark, data_dir, "segment_prix", *MEASURES)
    )


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the catalogue."""
    products = read_products(
        spark, data_dir, "brand", "label", *MEASURES, "nb_ingredients"
    )
    return reports.summarize_warehouse(products)


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and means by brand, category and price segment, with all subtotals."""
    columns = ("brand", "label", "segment_prix", "est_premium", *MEASURES)
    return categories.cube(read_products(spark, data_dir, *columns))


def category_leading_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five brands with the most products in each category."""
    return categories.get_top_brands(
        read_products(spark, data_dir, "brand", "label", "rank")
    )


def skin_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product coverage per category and skin type."""
    return categories.compute_skin_coverage(
        read_products(spark, data_dir, "label", *MEASURES, *SKIN_FLAGS)
    )


def brand_value_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's price positioning and product count per value class."""
    return brands.summarize_value_classes(
        read_products(spark, data_dir, "brand", *MEASURES)
    )


def adjusted_brand_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand ratings adjusted for category effects."""
    return brands.adjust_ratings(
        read_products(spark, data_dir, "brand", "label", "rank")
    )


def price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price and rating percent ranks within its category."""
    products = read_products(spark, data_dir, "row_id", "label", *MEASURES)
    return prices.compute_percent_ranks(products)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices more than an order of magnitude from their category's median."""
    return prices.find_outliers(
        read_products(spark, data_dir, "row_id", "label", "price")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per category, to compare with the fixed segment boundaries."""
    return prices.approximate_percentiles(
        read_products(spark, data_dir, "label", "price")
    )


def price_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between price and rating per category."""
    return prices.correlate_price_and_rating(
        read_products(spark, data_dir, "label", *MEASURES)
    )


def fitted_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the four price segments to each category's price distribution."""
    return fit_tiers(read_products(spark, data_dir, "label", "price"))


def unbeaten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's Pareto-optimal products by price and rating."""
    columns = ("row_id", "label", "brand", "name", *MEASURES)
    return prices.find_pareto_front(read_products(spark, data_dir, *columns))


def product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match minis, refills and other variants to their base products."""
    return find_variants(clean_records(read_table(spark, data_dir, "raw_products")))


def variant_price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical ratio of variant price to base price per variant type."""
    return compute_price_ratios(product_variants(spark, data_dir))


def ingredient_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product-to-ingredient bridge table."""
    return ingredients.build_bridge_table(
        read_products(spark, data_dir, "row_id", "ingredients")
    )


def ingredient_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts and the mean product price and rating per ingredient."""
    products = read_products(
        spark, data_dir, "ingredients", "brand", "label", *MEASURES
    )
    return ingredients.summarize_usage(products)


def approx_common_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ingredients present in at least 1% of products, with approximate counts."""
    return ingredients.find_heavy_hitters(read_products(spark, data_dir, "ingredients"))


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ingredient combinations present in at least 2% of products."""
    return ingredients.find_frequent_itemsets(
        read_products(spark, data_dir, "ingredients")
    )


def ingredient_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules between ingredients, with their confidence and lift."""
    return ingredients.find_association_rules(
        read_products(spark, data_dir, "ingredients")
    )


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find cheaper ones from other brands with nearly the same ingredients."""
    products = read_products(
        spark, data_dir, "row_id", "label", "brand", "price", "ingredients"
    )
    return find_alternatives(products)
