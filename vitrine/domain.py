"""Domain constants for the catalogue: field names, table names and business thresholds."""

from vitrine.functions.bands import Bands

# Fields of a product record. `rank` is a customer rating, higher is better.
EXPECTED_FIELDS = ("label", "brand", "name", "price", "rank", "ingredients")
SKIN_FLAGS = ("combination", "dry", "normal", "oily", "sensitive")
PRODUCT_FIELDS = (*EXPECTED_FIELDS, *SKIN_FLAGS)
REQUIRED_FIELDS = ("name", "brand", "price", "rank")
PRODUCT_KEY = ("brand", "name")
MEASURES = ("price", "rank")

# Mapping from field name to CSV header.
CSV_HEADERS = {field: field.capitalize() for field in PRODUCT_FIELDS}

# Star schema tables.
STAGING = "stg_produits"
BRANDS = "dim_marques"
CATEGORIES = "dim_categories"
FACTS = "fait_produits"

FACT_COLUMNS = (
    "name",
    "brand",
    "label",
    "price",
    "rank",
    "segment_prix",
    "score_popularite",
    "est_premium",
    "nb_ingredients",
    "nb_types_peau_compatibles",
)

# Sentinel for a missing category label or ingredient list.
MISSING_TEXT = "nan"

MAX_RATING = 5

# The four price scales below serve different reports and deliberately use different thresholds.
PREMIUM_PRICE_THRESHOLD = 60
PRICE_LEVELS = ("budget", "milieu_de_gamme", "premium", "luxe")
PRICE_SEGMENTS = Bands(edges=(15, 40, 80), labels=PRICE_LEVELS, missing="inconnu")
BRAND_POSITIONS = Bands(edges=(20, 50, 100), labels=PRICE_LEVELS)

# Value-for-money classes, as mutually exclusive SQL conditions on a product.
VALUE_CLASSES = {
    "bonne_affaire": "rank >= 4 AND price < 30",
    "premium_justifie": "rank >= 4 AND price >= 60",
    "surpaye": "rank < 3 AND price >= 60",
}
DEFAULT_VALUE_CLASS = "standard"

# Number of entries in top-N rankings.
TOP_N = 5
