WITH grouped_rows AS (SELECT brand AS grp, * FROM {{transform/clean_products}})
SELECT *, rank() OVER by_score AS rang_score, rank() OVER by_size AS rang_catalogue
FROM {{analytics/brand_positions}}
WINDOW by_score AS (ORDER BY score_moyen DESC), by_size AS (ORDER BY nb_produits DESC)
