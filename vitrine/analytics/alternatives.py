"""Find cheaper products from other brands with similar ingredients.

Products with the same category and ingredients are deduplicated into one *formula* before the
search. MinHash LSH generates candidate formula pairs, which are filtered by exact similarity and
then expanded to product pairs. No bucket is capped or skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ingredients import ingredient_hashes, similarity
from vitrine.functions.text import fingerprint
from vitrine.operators.joins import LookupJoin
from vitrine.operators.minhash import Banding
from vitrine.operators.pairs import join_on_mismatch, tiled_join
from vitrine.operators.shared_keys import find_duplicate_keys
from vitrine.storage.scratch import materialize

MIN_SIMILARITY = 0.8
MIN_INGREDIENTS = 5


def find_alternatives(
    products: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_ingredients: int = MIN_INGREDIENTS,
) -> DataFrame:
    """Pair products with similar, cheaper products from other brands in the same category.

    `similarity` is the Jaccard similarity of the ingredient sets. There are no false positives.
    The false negative rate is 0.5% at the threshold and much lower above it.
    """
    eligible_products = materialize(
        products.select(
            "row_id", "label", "brand", "price", ingredient_hashes().alias("members")
        )
        .withColumn("formula", fingerprint("label", "members"))
        .withColumn("size", F.size("members"))
    ).where(F.col("size") >= max(min_ingredients, 1))

    formulas = _distinct_formulas(eligible_products)
    similar_pairs = _verify(
        _find_candidate_pairs(formulas, min_similarity), formulas, min_similarity
    )
    self_matches = formulas.where("sole_brand IS NULL AND sole_price IS NULL")
    formula_pairs = materialize(
        similar_pairs.union(self_matches.select("formula", "formula", F.lit(1.0)))
    )
    return _expand_to_product_pairs(
        eligible_products.select("formula", "row_id", "brand", "price"), formula_pairs
    )


def _with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix all columns except `join_keys` with `other_` for the right side of a self-join."""
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _distinct_formulas(products: DataFrame) -> DataFrame:
    """Return one row per formula.

    `sole_brand` and `sole_price` are null unless all of the formula's products share that value.
    """

    def single_value_or_null(column: Column) -> Column:
        return F.when(F.min(column) == F.max(column), F.min(column))

    return materialize(
        products.groupBy("formula", "label", "members", "size").agg(
            F.min("row_id").alias("id"),
            single_value_or_null(F.xxhash64("brand")).alias("sole_brand"),
            single_value_or_null(F.col("price")).alias("sole_price"),
        )
    )


def _find_shared_buckets(formulas: DataFrame, min_similarity: float) -> DataFrame:
    """Return one row per formula and LSH `bucket`, excluding singleton buckets (the majority)."""
    nb_formulas = formulas.count()
    banding = Banding.choose(nb_formulas, min_similarity)
    bucket_keys = formulas.withColumn("bands", banding.buckets("members")).selectExpr(
        "id", "transform(bands, band -> xxhash64(label, band)) AS keys"
    )
    collisions = find_duplicate_keys(
        bucket_keys, nb_formulas * banding.bands
    ).withColumnRenamed("key", "bucket")
    return materialize(
        collisions.join(formulas.select("id", "size", "sole_brand", "sole_price"), "id")
    )


def _find_candidate_pairs(formulas: DataFrame, min_similarity: float) -> DataFrame:
    """Return distinct `(id, other_id)` pairs of formulas that share an LSH bucket.

    Pairs ruled out by brand, price or ingredient count are pruned.
    """
    entries = _find_shared_buckets(formulas, min_similarity)
    mismatch_columns = [
        ("sole_brand", "other_sole_brand"),
        ("sole_price", "other_sole_price"),
    ]
    size_ratio = F.least("size", "other_size") / F.greatest("size", "other_size")
    return materialize(
        join_on_mismatch(
            entries, _with_other_prefix(entries, "bucket"), ["bucket"], mismatch_columns
        )
        .where((F.col("id") < F.col("other_id")) & (size_ratio >= min_similarity))
        .select("id", "other_id")
        .distinct()
    )


def _verify(
    candidates: DataFrame, formulas: DataFrame, min_similarity: float
) -> DataFrame:
    """Return `(formula, other_formula, similarity)` for candidates that meet `min_similarity`."""
    ids = candidates.select(F.explode(F.array("id", "other_id")).alias("id")).distinct()
    ingredient_sets = materialize(
        formulas.join(ids, "id").select("id", "formula", "label", "members")
    )
    pairs = LookupJoin(candidates, ["id"], ingredient_sets).join(ingredient_sets)
    pairs = LookupJoin(pairs, ["other_id"], ingredient_sets).join(
        _with_other_prefix(ingredient_sets)
    )
    return (
        pairs.withColumn("similarity", similarity("members", "other_members"))
        .where(
            (F.col("label") == F.col("other_label"))
            & (F.col("similarity") >= min_similarity)
        )
        .select("formula", "other_formula", "similarity")
    )


def _expand_to_product_pairs(
    products: DataFrame, formula_pairs: DataFrame
) -> DataFrame:
    joined = materialize(tiled_join(products, formula_pairs, ["formula"]))
    mismatch_columns = [("brand", "other_brand"), ("price", "other_price")]
    pairs = join_on_mismatch(
        joined, _with_other_prefix(products), ["other_formula"], mismatch_columns
    )
    # Two different formulas yield each product pair once; a self-match yields it twice.
    return pairs.where("price > other_price OR formula != other_formula").selectExpr(
        "if(price > other_price, row_id, other_row_id) AS row_id",
        "if(price > other_price, other_row_id, row_id) AS alternative_row_id",
        "greatest(price, other_price) AS price",
        "least(price, other_price) AS alternative_price",
        "similarity",
    )
