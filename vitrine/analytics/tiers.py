"""Per-category price tiers: k-means on log prices, initialized from the fixed segments.

The fit needs only the count of each distinct price. Prices are quoted in cents, so even a huge
category usually has few distinct values, and all its iterations can run in a single task.
Categories with too many distinct prices for one task use a distributed fit instead.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.analytics.prices import has_finite_price
from vitrine.domain import PRICE_SEGMENTS
from vitrine.operators.joins import LookupJoin, join_lookup
from vitrine.session import ROWS_PER_TASK
from vitrine.storage.scratch import materialize

# A log price this close to the midpoint of two centroids is a tie, assigned to the lower tier.
_TIE_TOLERANCE = 1e-12

_CENTROID_SQL = "sum(count * ln(price)) / sum(count)"


def fit_tiers(products: DataFrame) -> DataFrame:
    """Fit each category's tiers and return their size, price range and geometric mean price.

    Each tier keeps the number (1 to 4) of its initial segment. Empty tiers are dropped.
    """
    initial_tier = (
        sum((F.col("price") >= edge).cast("bigint") for edge in PRICE_SEGMENTS.edges)
        + 1
    )
    priced = products.where(has_finite_price()).withColumnRenamed("label", "categorie")
    counts = priced.groupBy("categorie", "price").count()
    prices = materialize(counts.withColumn("tier", initial_tier))

    is_large = F.count("*") > ROWS_PER_TASK.get(products.sparkSession)
    sizes = prices.groupBy("categorie").agg(is_large.alias("is_large"))
    large = sizes.where("is_large").select("categorie")
    if large.isEmpty():
        fitted = _fit_with_pandas(prices)
    else:
        fitted = _fit_with_pandas(
            join_lookup(prices, large, ["categorie"], "left_anti")
        ).unionByName(
            _fit_distributed(join_lookup(prices, large, ["categorie"], "left_semi"))
        )
    return fitted.groupBy("categorie", "tier").agg(
        F.sum("count").alias("nb_produits"),
        F.min("price").alias("prix_min"),
        F.max("price").alias("prix_max"),
        F.exp(F.expr(_CENTROID_SQL)).alias("typical_price"),
    )


def _fit_with_pandas(prices: DataFrame) -> DataFrame:
    def fit_category(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("price")
        log_prices = np.log(pdf["price"].to_numpy())
        counts = pdf["count"].to_numpy()
        tiers = pdf["tier"].to_numpy()
        while True:
            sizes = np.bincount(tiers, counts)
            nonempty = np.flatnonzero(sizes)
            centroids = (
                np.bincount(tiers, counts * log_prices)[nonempty] / sizes[nonempty]
            )
            new_tiers = nonempty[
                np.searchsorted(
                    (centroids[:-1] + centroids[1:]) / 2 + _TIE_TOLERANCE, log_prices
                )
            ]
            if np.array_equal(new_tiers, tiers):
                return pdf.assign(tier=tiers)
            tiers = new_tiers

    return prices.groupBy("categorie").applyInPandas(fit_category, prices.schema)


def _compute_centroids(prices: DataFrame) -> DataFrame:
    """Return one row per category, with a sorted array of up to four tier centroids and sizes."""
    tiers = prices.groupBy("categorie", "tier").agg(
        F.expr(_CENTROID_SQL).alias("centre"), F.sum("count").alias("size")
    )
    sorted_tiers = F.sort_array(F.collect_list(F.struct("tier", "centre", "size")))
    return materialize(tiers.groupBy("categorie").agg(sorted_tiers.alias("tiers")))


def _fit_distributed(prices: DataFrame) -> DataFrame:
    nearest_tier = F.expr(
        "element_at(filter(tiers, (upper, at) -> at = 0 OR "
        f"ln(price) > (get(tiers, at - 1).centre + upper.centre) / 2 + {_TIE_TOLERANCE}), -1).tier"
    )
    centroids = _compute_centroids(prices)
    category_join = LookupJoin(prices, ["categorie"], centroids)
    while True:
        fitted = (
            category_join.join(centroids).withColumn("tier", nearest_tier).drop("tiers")
        )
        previous = centroids
        centroids = _compute_centroids(fitted)
        # Tiers are contiguous price ranges, so unchanged sizes mean that the fit has converged.
        size_columns = ("categorie", "tiers.tier", "tiers.size")
        if (
            centroids.select(*size_columns)
            .exceptAll(previous.select(*size_columns))
            .isEmpty()
        ):
            return fitted
