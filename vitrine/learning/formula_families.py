"""Clusters products into families by formula similarity, independently of category.

Candidate pairs that share enough rare ingredients are compared exactly, so no similar pair is
missed at any scale. These pairs are the edges of the graph from which families are built. A family
that spans categories shows how near-identical formulas are priced and rated under each label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.analytics.prices import has_finite_price
from vitrine.functions.ingredients import ingredient_hashes, similarity
from vitrine.functions.text import fingerprint
from vitrine.operators.components import connected_components
from vitrine.operators.joins import LookupJoin, join_lookup
from vitrine.operators.similar_sets import similar_pairs
from vitrine.storage.scratch import (
    materialize,
    materialize_compressed,
    materialize_result,
)

# Shorter ingredient lists are mostly placeholders such as "See the box".
MIN_INGREDIENTS = 3

# Thresholds on the Jaccard similarity of two formulas' ingredient sets.
LINK_SIMILARITY = 0.6
CORE_SIMILARITY = 0.4


def assign_families(products: DataFrame) -> DataFrame:
    """Assign each product a `family_id`, `family_name` and `similarity` to the family's core.

    The core is the formula with the highest degree, and every member has at least
    `CORE_SIMILARITY` to it. A family takes the `row_id` and name of the core's first product.
    An unmatched formula forms its own family. Only products with too few ingredients have none.
    """
    return materialize_result(
        products.sparkSession, lambda: _assign_product_families(products)
    )


def _assign_product_families(products: DataFrame) -> DataFrame:
    columns = ["row_id", F.col("label").alias("categorie"), "price", "rank", "name"]
    hashed = materialize_compressed(
        products.select(*columns, ingredient_hashes().alias("members"))
    )
    hashed = hashed.withColumn("has_formula", F.size("members") >= MIN_INGREDIENTS)
    families = materialize_result(
        products.sparkSession, lambda: _find_shared_families(hashed)
    )

    keyed = hashed.withColumn("formula", fingerprint("members")).drop("members")
    joined = LookupJoin(keyed, ["formula"], families).join(families, "left")
    is_core = F.col("has_formula") & F.isnull("family_id")
    defaults = {
        "family_id": F.col("row_id"),
        "family_name": F.col("name"),
        "similarity": F.lit(1.0),
    }
    filled = {
        name: F.when(is_core, value).otherwise(F.col(name))
        for name, value in defaults.items()
    }
    return joined.withColumns(filled).drop("formula", "name", "has_formula")


def _find_shared_families(products: DataFrame) -> DataFrame:
    """Return the family of each `formula` that has multiple products or is not its own core."""
    formulas = materialize_compressed(
        products.where("has_formula")
        .groupBy("members")
        .agg(
            F.min("row_id").alias("id"),
            F.min_by("name", "row_id").alias("name"),
            F.count("*").alias("nb_products"),
        )
    )
    edges = materialize(_find_similar_pairs(formulas))
    vertices = materialize(join_lookup(formulas, edges.select("id").distinct(), ["id"]))
    non_cores = _with_similarity(
        _choose_cores(edges, vertices).where("id != other"), vertices
    )

    formula_key = fingerprint("members").alias("formula")
    non_cores = materialize(
        non_cores.select("id", formula_key, "other", "other_name", "similarity")
    )
    shared_formulas = formulas.where("nb_products > 1").select(
        "id", formula_key, "name"
    )
    return (
        shared_formulas.join(non_cores.select("id"), "id", "left_anti")
        .selectExpr(
            "formula", "id AS family_id", "name AS family_name", "1D AS similarity"
        )
        .union(non_cores.drop("id"))
    )


def _with_similarity(pairs: DataFrame, formulas: DataFrame) -> DataFrame:
    """Join both formulas onto each (`id`, `other`) pair and add their `similarity`."""
    others = formulas.selectExpr(
        "id AS other", "members AS other_members", "name AS other_name"
    )
    pairs = (
        LookupJoin(materialize(pairs), ["other"], others)
        .join(others)
        .join(formulas, "id")
    )
    return pairs.withColumn("similarity", similarity("members", "other_members"))


def _find_similar_pairs(formulas: DataFrame) -> DataFrame:
    """Return all (`id`, `other`) pairs that meet `LINK_SIMILARITY`, in both directions."""
    edges = similar_pairs(formulas, LINK_SIMILARITY)
    return edges.selectExpr("stack(2, id, other, other, id) AS (id, other)")


def _choose_cores(edges: DataFrame, formulas: DataFrame) -> DataFrame:
    """Map the `id` of each formula in `edges` to the id of its family's core, as `other`."""
    degrees = edges.groupBy("id").agg(F.count("*").alias("nb_links"))
    components = connected_components(edges).toDF("id", "component")
    cores = components.join(degrees, "id").groupBy("component")
    cores = cores.agg(F.expr("min_by(id, struct(-nb_links, id)) AS other"))
    scored = _with_similarity(join_lookup(components, cores, ["component"]), formulas)
    assigned = materialize(
        scored.where(F.col("similarity") >= CORE_SIMILARITY).select("id", "other")
    )

    # Transitively connected formulas can fall below the core similarity threshold. Assign each
    # of them to the lowest id among itself and its unassigned neighbours.
    unassigned_edges = edges.union(components.select("id", "id"))
    for endpoint in ("id", "other"):
        unassigned_edges = unassigned_edges.join(
            assigned.select(F.col("id").alias(endpoint)), endpoint, "left_anti"
        )
    return assigned.union(unassigned_edges.groupBy("id").min("other"))


def compare_categories(products: DataFrame) -> DataFrame:
    """Aggregate count, mean price and mean rating per family, overall and by declared category.

    Prices use the geometric mean to limit the effect of outliers such as mistyped prices.
    """

    def build_aggregates(prefix: str) -> list[Column]:
        return [
            F.count("*").alias(f"{prefix}_products"),
            F.exp(F.avg(F.when(has_finite_price(), F.log("price")))).alias(
                f"{prefix}_price"
            ),
            F.avg("rank").alias(f"{prefix}_score"),
        ]

    assigned = products.where("family_id IS NOT NULL")
    family_stats = assigned.groupBy("family_id", "family_name").agg(
        *build_aggregates("family")
    )
    category_stats = assigned.groupBy("family_id", "categorie").agg(
        *build_aggregates("category")
    )
    return family_stats.join(category_stats, "family_id")


def with_family_stats(products: DataFrame) -> DataFrame:
    """Add each product's family statistics, both overall and within the product's category."""
    stats = compare_categories(products).drop("family_name")
    join_keys = ["family_id", "categorie"]
    joined = join_lookup(products, stats, join_keys, "left")
    return joined.select(*products.columns, *stats.drop(*join_keys).columns)
