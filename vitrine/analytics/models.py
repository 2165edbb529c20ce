"""The five analytic models.

Each is written once, in Spark SQL, and serves both as a warehouse view and as a DataFrame function.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from vitrine.domain import (
    BRAND_POSITIONS,
    BRANDS,
    DEFAULT_VALUE_CLASS,
    FACTS,
    STAGING,
    TOP_N,
    VALUE_CLASSES,
)
from vitrine.functions.bands import first_match_sql
from vitrine.functions.rounding import (
    RoundingMode,
    rounded_double_sql,
    rounded_mean_sql,
)

REPORT_ROUNDING_MODE = RoundingMode.AWAY_FROM_ZERO
RANKING_ORDER_SQL = "rank DESC, price NULLS LAST, name, brand"
VALUE_CLASS_SQL = first_match_sql(VALUE_CLASSES.items(), DEFAULT_VALUE_CLASS)


@dataclass(frozen=True)
class Model:
    """A SQL query over one warehouse table, referenced by the `{source}` placeholder."""

    view: str
    source: str
    query: str

    def __call__(self, source: DataFrame) -> DataFrame:
        """Run the query on any DataFrame with the source table's schema."""
        # Pass a copy: PySpark uncaches the argument when it drops the temporary view made for it.
        return source.sparkSession.sql(self.query, source=source.select("*"))


CLEAN_STAGING = Model(
    "staging.stg_produits_clean",
    STAGING,
    """
    SELECT name AS nom_produit, brand AS marque, label AS categorie, price AS prix, rank AS score,
           segment_prix, nanvl(score_popularite, NULL) AS score_popularite, est_premium,
           nb_ingredients
    FROM {source}
    WHERE name IS NOT NULL AND price != double('NaN') AND rank != double('NaN')
    """,
)

# Ranking brands directly would sort them all in a single partition. Rank the distinct values
# instead, which have low cardinality: at most 501 rounded ratings and sqrt(2N) sizes for N products.
BRAND_RANKING = Model(
    "mart.analyse_marques",
    BRANDS,
    f"""
    WITH by_score AS (
        SELECT score_moyen AS score,
               1 + sum(count(*)) OVER (ORDER BY score_moyen DESC) - count(*) AS rang_score
        FROM {{source}}
        GROUP BY score_moyen
    ), by_size AS (
        SELECT nb_produits AS size,
               1 + sum(count(*)) OVER (ORDER BY nb_produits DESC) - count(*) AS rang_catalogue
        FROM {{source}}
        GROUP BY nb_produits
    )
    SELECT /*+ BROADCAST(by_score, by_size) */
           marque, nb_produits, prix_moyen, score_moyen,
           {BRAND_POSITIONS.sql("prix_moyen")} AS positionnement, rang_score, rang_catalogue
    FROM {{source}}
    JOIN by_score ON score <=> score_moyen
    JOIN by_size ON size <=> nb_produits
    ORDER BY score_moyen DESC, marque
    """,
)

CATEGORY_STATS = Model(
    "mart.analyse_categories",
    FACTS,
    f"""
    SELECT label AS categorie,
           count(*) AS nb_produits,
           {rounded_mean_sql("price", REPORT_ROUNDING_MODE, as_double=True)} AS prix_moyen,
           {rounded_mean_sql("rank", REPORT_ROUNDING_MODE, as_double=True)} AS score_moyen,
           {rounded_double_sql("min(price)", REPORT_ROUNDING_MODE)} AS prix_min,
           {rounded_double_sql("max(price)", REPORT_ROUNDING_MODE)} AS prix_max,
           count_if(est_premium = 1) AS nb_produits_premium,
           {rounded_double_sql("count_if(est_premium = 1) * 100D / count(*)", REPORT_ROUNDING_MODE, 1)}
               AS pct_premium
    FROM {{source}}
    GROUP BY label
    ORDER BY score_moyen DESC, categorie
    """,
)

# Spark also pushes the `row_number` limit down to each map task, so only a few rows per task and
# category are shuffled, regardless of category size.
TOP_PRODUCTS = Model(
    "mart.top_produits_par_categorie",
    FACTS,
    f"""
    SELECT label AS categorie, name AS produit, brand AS marque, price AS prix, rank AS score,
           segment_prix, bigint(place) AS rang_dans_categorie
    FROM (
        SELECT *, row_number() OVER (PARTITION BY label ORDER BY {RANKING_ORDER_SQL}) AS place
        FROM {{source}}
    )
    WHERE place <= {TOP_N}
    ORDER BY categorie, rang_dans_categorie
    """,
)

# The sort key includes name and brand so that a skewed (rating, price) pair can span partitions.
VALUE_MATRIX = Model(
    "mart.matrice_prix_score",
    FACTS,
    f"""
    SELECT name AS produit, brand AS marque, label AS categorie, price AS prix, rank AS score,
           segment_prix, {VALUE_CLASS_SQL} AS profil_rapport_qualite_prix
    FROM {{source}}
    ORDER BY score DESC, prix NULLS LAST, produit, marque
    """,
)

MODELS = (CLEAN_STAGING, BRAND_RANKING, CATEGORY_STATS, TOP_PRODUCTS, VALUE_MATRIX)
