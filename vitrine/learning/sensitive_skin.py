"""Predicts sensitive-skin suitability from a product's ingredients using logistic regression."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.ingredients import ingredient_set
from vitrine.learning.examples import (
    PREDICTION_PLACES,
    Evaluation,
    Prediction,
    make_examples,
)
from vitrine.storage.scratch import materialize, new_scratch_path

# L2 penalty on the summed loss, so regularization weakens as the training set grows.
_RIDGE_PENALTY = 5.0
_MAX_ITERATIONS = 15
_BASELINE_AUC = 0.5


def estimate_sensitive_skin(products: DataFrame) -> Prediction:
    """Predict the `probability` that `sensitive` is 1, training on products where it is 0 or 1."""
    is_labelled = F.col("sensitive").isin(0, 1)
    examples = make_examples(products, ingredient_set(), is_labelled, ["sensitive"])
    predictions = materialize(
        _score(examples).select("row_id", "sensitive", "probability", "held_out")
    )
    return Prediction(predictions, _evaluate(predictions.where("held_out")))


def _score(examples: DataFrame) -> DataFrame:
    training = examples.where("is_training")
    nb_rows, positive_rate = training.agg(F.count("*"), F.avg("sensitive")).first()
    if positive_rate in (None, 0, 1):
        return examples.withColumn(
            "probability",
            F.lit(_BASELINE_AUC if positive_rate is None else positive_rate),
        )
    regression = LogisticRegression(
        labelCol="sensitive",
        regParam=_RIDGE_PENALTY / nb_rows,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    # A newly fitted model captures its session in every task closure, which Spark 4.1 cannot
    # serialize once the session has observed any metrics. Save and reload to keep only the weights.
    path = new_scratch_path(examples.sparkSession, "model")
    regression.fit(training).save(path)
    scored = LogisticRegressionModel.load(path).transform(examples)
    probability = F.round(vector_to_array(F.col("probability"))[1], PREDICTION_PLACES)
    return scored.withColumn("probability", probability)


def _evaluate(held_out: DataFrame) -> Evaluation:
    """Compute ROC AUC, counting ties as half, against a random baseline."""
    label_counts = held_out.groupBy("probability").agg(
        F.expr("double(count_if(sensitive = 1)) AS suited"),
        F.expr("count_if(sensitive = 0) AS unsuited"),
    )
    # An unpartitioned window is safe: rounded probabilities have at most 10,001 distinct values.
    negatives_below = (
        F.sum("unsuited").over(Window.orderBy("probability")) - F.col("unsuited") / 2
    )
    metrics = label_counts.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(bigint(sum(suited + unsuited)), 0)",
        "try_divide(sum(suited * outranked), sum(suited) * sum(unsuited))",
    )
    return Evaluation("sensitive", "area_under_roc", *metrics.first(), _BASELINE_AUC)
