WITH n AS (FROM {{analytics/brand_ranking}}),
o AS (WITH raw_products AS (FROM prior_products) FROM {{analytics/brand_ranking}})
SELECT marque, o.score_moyen AS old_score, n.score_moyen AS new_score,
       o.rang_score AS old_place, n.rang_score AS new_place, old_place - new_place AS places_gained
FROM o
FULL JOIN n USING (marque)
