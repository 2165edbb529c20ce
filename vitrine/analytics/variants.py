"""Detection of minis, refills and other variants listed as separate products.

Variants distort a brand's mean price without reflecting its positioning, so it helps to
identify them and measure how they are priced.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.analytics.prices import has_finite_price
from vitrine.domain import PRODUCT_KEY
from vitrine.operators.joins import LookupJoin
from vitrine.storage.scratch import materialize


def find_variants(products: DataFrame) -> DataFrame:
    """Find products whose name is a same-brand product's name plus a one-word `variant` suffix.

    Products are deduplicated by key, keeping the first finite price.
    """
    first_price = F.min_by("price", "row_id").alias("price")
    deduped = materialize(
        products.where(has_finite_price()).groupBy(*PRODUCT_KEY).agg(first_price)
    )

    last_word = F.substring_index("name", " ", -1)
    name_prefix = F.left("name", F.length("name") - F.length(last_word))
    candidates = deduped.withColumns(
        {"base_name": F.rtrim(name_prefix, F.lit(" ,-")), "variant": F.lower(last_word)}
    ).where("base_name != ''")
    base_products = deduped.toDF("brand", "base_name", "base_price")
    return (
        LookupJoin(candidates, ["brand", "base_name"], base_products)
        .join(base_products)
        .select(*PRODUCT_KEY, "base_name", "variant", "price", "base_price")
    )


def compute_price_ratios(variants: DataFrame) -> DataFrame:
    """Compute the product count and geometric mean of price / base price per variant type."""
    return variants.groupBy("variant").agg(
        F.count("*").alias("nb_produits"),
        F.exp(F.avg(F.log("price") - F.log("base_price"))).alias("price_ratio"),
    )
