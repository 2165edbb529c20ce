"""Ingredient usage and co-occurrence analyses."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ingredients import split_ingredients, ingredient_set
from vitrine.operators.itemsets import frequent_itemsets
from vitrine.operators.joins import join_lookup
from vitrine.session import ROWS_PER_TASK, shuffle_partitions
from vitrine.storage.scratch import materialize

MIN_SUPPORT = Fraction(2, 100)
COMMON_SHARE = 0.01

_MIN_USES_PER_TASK = 1000

# The error bound of a frequent-items sketch is this factor * input size / number of counters.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_SHARDS = 32
_INITIAL_SKETCH_COUNTERS = 8192
_MAX_SKETCH_COUNTERS = 1_000_000


def build_bridge_table(products: DataFrame) -> DataFrame:
    """Return one row per product and distinct ingredient, with its first position in the list."""
    # Sorting makes duplicates adjacent and orders them by position, so deduplication needs no shuffle.
    indexed = F.transform(
        split_ingredients(),
        lambda item, index: F.struct(
            item.alias("ingredient"), (index + 1).alias("list_place")
        ),
    )
    return (
        products.select("row_id", F.sort_array(indexed).alias("entries"))
        .select("*", F.posexplode_outer("entries").alias("at", "entry"))
        .where("entry.ingredient != coalesce(get(entries, at - 1).ingredient, '')")
        .selectExpr(
            "row_id", "entry.ingredient", "bigint(entry.list_place) AS list_place"
        )
    )


def summarize_usage(products: DataFrame) -> DataFrame:
    """Return product, brand and category counts and the mean price and rating per ingredient."""
    baskets = products.select(
        "brand", "label", "price", "rank", ingredient_set().alias("items")
    )
    baskets = materialize(baskets.withColumn("id", F.monotonically_increasing_id()))
    exploded = baskets.withColumn("ingredient", F.explode("items"))
    category_totals = exploded.groupBy("ingredient", "label").agg(
        F.count("*").alias("n"),
        F.sum("price").alias("price"),
        F.sum("rank").alias("rank"),
    )

    # Unsalted brands are counted within their partition. Only salted brands are reshuffled by name.
    brand_uses = _partition_uses_by_brand(baskets).distinct()
    brands = brand_uses.groupBy(
        "ingredient", F.expr("if(part >= 0, brand, NULL) AS large")
    ).agg(F.count("brand").alias("nb_parts"))
    brands = brands.selectExpr(
        "ingredient", "if(large IS NULL, nb_parts, 1) AS nb_brands"
    )

    def sum_over_categories(column: str) -> Column:
        return F.sum(F.when(F.isnotnull("label"), F.col(column)))

    partial_totals = category_totals.unionByName(brands, allowMissingColumns=True)
    return partial_totals.groupBy("ingredient").agg(
        sum_over_categories("n").alias("nb_produits"),
        F.sum("nb_brands").alias("nb_marques"),
        F.count("label").alias("nb_categories"),
        (sum_over_categories("price") / sum_over_categories("n")).alias("prix_moyen"),
        (sum_over_categories("rank") / sum_over_categories("n")).alias("score_moyen"),
    )


def _partition_uses_by_brand(baskets: DataFrame) -> DataFrame:
    """Explode to one row per product and `ingredient`, partitioned by `brand` and `part`.

    `part` is a salt that bounds partition size. Brands too large for one task get salts starting
    at 0, and all others get -1.
    """
    spark = baskets.sparkSession
    limit = max(ROWS_PER_TASK.get(spark), _MIN_USES_PER_TASK)
    baskets = baskets.withColumn("key", F.xxhash64("brand"))
    sizes = materialize(baskets.groupBy("key").agg(F.sum(F.size("items")).alias("n")))
    nb_uses = sizes.agg(F.sum("n")).first()[0] or 0
    skewed = sizes.where(F.col("n") > limit).select(
        "key", F.ceil(F.col("n") / limit).alias("parts")
    )
    salt = F.expr("coalesce(pmod(xxhash64(id), parts), -1)")
    return (
        baskets.join(F.broadcast(skewed), "key", "left")
        .withColumn("part", salt)
        .repartition(
            max(math.ceil(nb_uses / limit), shuffle_partitions(spark)), "brand", "part"
        )
        .select("brand", "part", F.explode("items").alias("ingredient"))
    )


def find_frequent_itemsets(
    products: DataFrame, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Find the sets of two or more ingredients present in at least `min_support` of products."""
    itemsets, nb_products = _mine_itemsets(products, min_support)
    return itemsets.where("size(items) > 1").select(
        F.array_join("items", ",").alias("ingredient_set"),
        F.size("items").cast("bigint").alias("set_size"),
        F.col("count").alias("nb_produits"),
        (F.col("count") / nb_products).alias("support"),
    )


def find_association_rules(
    products: DataFrame, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Derive a rule `given` -> `ingredient` for each item of each frequent itemset.

    `confidence` is the fraction of products with the antecedent (`given`, the other items) that
    also contain the consequent (`ingredient`). `lift` is confidence divided by the consequent's
    support, so 1 means that the two are independent.
    """
    itemsets, nb_products = _mine_itemsets(products, min_support)
    consequents = itemsets.where("size(items) = 1").selectExpr(
        "items[0] AS ingredient", "count AS nb_with"
    )
    antecedents = itemsets.selectExpr(
        "array_join(items, ',') AS given", "count AS nb_given"
    )
    rules = (
        itemsets.where("size(items) > 1")
        .withColumn("ingredient", F.explode("items"))
        .withColumn("given", F.expr("array_join(array_remove(items, ingredient), ',')"))
        .join(antecedents, "given")
    )
    confidence = F.col("count") / F.col("nb_given")
    return join_lookup(rules, consequents, ["ingredient"]).select(
        "given",
        "ingredient",
        F.col("count").alias("nb_produits"),
        confidence.alias("confidence"),
        (confidence * nb_products / F.col("nb_with")).alias("lift"),
    )


def _mine_itemsets(products: DataFrame, min_support: Fraction) -> tuple[DataFrame, int]:
    """Return the frequent itemsets, including singletons, and the product count."""
    baskets = materialize(products.select(ingredient_set().alias("items")))
    nb_products = max(baskets.count(), 1)
    return frequent_itemsets(baskets, math.ceil(min_support * nb_products)), nb_products


def find_heavy_hitters(
    products: DataFrame,
    share: float = COMMON_SHARE,
    counters: int = _INITIAL_SKETCH_COUNTERS,
) -> DataFrame:
    """Find the ingredients present in at least `share` of products, using fixed-size sketches.

    The count error is at most 10% of the threshold, so nothing below 80% of it is reported.
    The same pass checks whether `counters` per sketch is enough to guarantee this bound. If the
    ingredient lists are too long, it is retried with more counters.
    """
    exploded = products.select(
        F.posexplode_outer(ingredient_set()).alias("at", "ingredient")
    )
    shards = _SKETCH_SHARDS
    while True:
        sketches = materialize(
            exploded.groupBy(
                F.pmod(F.xxhash64("ingredient"), F.lit(shards)).alias("shard")
            ).agg(
                F.expr(f"approx_top_k(ingredient, {counters}, {counters})").alias(
                    "top"
                ),
                F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("nb_products"),
                F.count("ingredient").alias("nb_uses"),
            )
        )
        sizes = sketches.agg(F.sum("nb_products"), F.max("nb_uses"))
        nb_products, max_shard_size = sizes.fillna(0).first()
        error_margin = share * nb_products / 10
        if _SKETCH_ERROR_FACTOR * max_shard_size <= error_margin * counters:
            break
        required_counters = math.ceil(
            _SKETCH_ERROR_FACTOR * max_shard_size / error_margin
        )
        shards *= math.ceil(required_counters / _MAX_SKETCH_COUNTERS)
        counters = min(required_counters, _MAX_SKETCH_COUNTERS)
    return (
        sketches.select(F.inline("top"))
        .where(
            F.isnotnull("item") & (F.col("count") >= share * nb_products - error_margin)
        )
        .selectExpr("item AS ingredient", "count AS approx_products")
    )
