"""Estimates each product's expected price.

A lasso regression predicts log price from category, name and ingredients. Brand cardinality is too
high for a feature, so each brand's markup is computed as its mean residual and joined back.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.analytics.prices import has_finite_price
from vitrine.functions.ingredients import ingredient_set
from vitrine.learning.examples import (
    PREDICTION_PLACES,
    Evaluation,
    Prediction,
    make_examples,
    tokenize_name,
)
from vitrine.operators.joins import join_lookup
from vitrine.storage.scratch import materialize

# The lasso keeps features whose correlation with price reaches this multiple of 1 / sqrt(rows).
_LASSO_PENALTY = 1.3
_MAX_ITERATIONS = 15

# Pseudo-count of zero-markup products, which shrinks each brand's markup towards zero.
_BRAND_PRIOR_ROWS = 0.5

# Log-price estimates are clipped so their exponential stays finite and positive.
_MAX_LOG_PRICE = 700


def estimate_prices(products: DataFrame) -> Prediction:
    """Return `expected_price` and `price_ratio` (actual / expected) where the price is finite."""
    # Words and ingredients never contain a comma, so the category token cannot collide with them.
    category_token = F.array(F.concat(F.lit("label,"), F.lower("label")))
    tokens = F.concat(category_token, tokenize_name(), ingredient_set())
    priced = products.where(has_finite_price()).withColumn("log_price", F.log("price"))
    examples = make_examples(
        priced, tokens, F.lit(True), ["brand", "price", "log_price"]
    )
    scored = materialize(_fit_predict_lasso(examples).drop("features"))

    log_estimate = F.round(F.col("prediction") + F.col("mark_up"), PREDICTION_PLACES)
    expected_price = F.exp(
        F.greatest(F.least(log_estimate, F.lit(_MAX_LOG_PRICE)), F.lit(-_MAX_LOG_PRICE))
    )
    predictions = _with_brand_markup(scored).select(
        "row_id",
        "price",
        expected_price.alias("expected_price"),
        (F.col("price") / expected_price).alias("price_ratio"),
        "held_out",
    )
    return Prediction(predictions, _evaluate(predictions, scored.where("is_training")))


def _fit_predict_lasso(examples: DataFrame) -> DataFrame:
    training = examples.where("is_training")
    nb_rows = training.count()
    if nb_rows == 0:
        return examples.withColumn("prediction", F.lit(0.0))
    lasso = LinearRegression(
        labelCol="log_price",
        elasticNetParam=1.0,
        regParam=_LASSO_PENALTY / math.sqrt(nb_rows),
        maxIter=_MAX_ITERATIONS,
    )
    return lasso.fit(training).transform(examples)


def _with_brand_markup(scored: DataFrame) -> DataFrame:
    """Add `mark_up`, computed leave-one-out for training rows so outliers remain detectable."""
    residual = F.expr("if(is_training, log_price - prediction, 0)")
    weight = F.col("is_training").cast("int")
    brand_stats = scored.groupBy("brand").agg(
        F.sum(residual).alias("total"), F.sum(weight).alias("n")
    )
    markup = (F.col("total") - residual) / (F.col("n") - weight + _BRAND_PRIOR_ROWS)
    return join_lookup(scored, brand_stats, ["brand"]).withColumn("mark_up", markup)


def _evaluate(predictions: DataFrame, training: DataFrame) -> Evaluation:
    """Compute mean absolute log error against a baseline of the median training price."""
    median = training.agg(F.percentile_approx("price", 0.5)).first()[0]
    metrics = predictions.where("held_out").agg(
        F.count("*"),
        F.avg(F.abs(F.log("price_ratio"))),
        F.avg(F.abs(F.log(F.col("price") / F.lit(median)))),
    )
    return Evaluation("price", "mean_absolute_log_error", *metrics.first())
