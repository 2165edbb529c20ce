"""Queries that train a model on a dataset's latest export and score the same products."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.learning.category import suggest_categories
from vitrine.learning.examples import EVALUATION_SCHEMA
from vitrine.learning.formula_families import (
    assign_families,
    compare_categories,
    with_family_stats,
)
from vitrine.learning.price import estimate_prices
from vitrine.learning.sensitive_skin import estimate_sensitive_skin
from vitrine.session import map_concurrently, create_small_dataframe
from vitrine.storage.scratch import materialize
from vitrine.transform.queries import clean_products


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, mainly to fill in missing categories."""
    return suggest_categories(clean_products(spark, data_dir, screen=True)).rows


def predict_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected prices to detect under- and overpricing that fixed thresholds miss."""
    return estimate_prices(clean_products(spark, data_dir)).rows


def predict_sensitive_skin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each product suits sensitive skin, to fill in missing flags."""
    return estimate_sensitive_skin(clean_products(spark, data_dir)).rows


def prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out metrics for the three predictive models and their baselines."""
    products = materialize(clean_products(spark, data_dir))
    models = (suggest_categories, estimate_prices, estimate_sensitive_skin)
    evaluations = map_concurrently(
        spark, lambda predict: predict(products).evaluation, models
    )
    return create_small_dataframe(spark, evaluations, EVALUATION_SCHEMA)


def formula_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's formula family, with the family's price and rating statistics."""
    return with_family_stats(
        assign_families(clean_products(spark, data_dir, screen=True))
    )


def formula_group_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price and rating statistics per formula family and declared category."""
    return compare_categories(
        assign_families(clean_products(spark, data_dir, screen=True))
    )
