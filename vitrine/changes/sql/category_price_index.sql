WITH n AS (FROM {{changes/first_listings}}),
o AS (WITH raw_products AS (FROM prior_products) FROM {{changes/first_listings}})
SELECT n.label AS categorie, count(*) AS nb_produits,
       count(*) FILTER (n.price > o.price) AS nb_dearer,
       count(*) FILTER (n.price < o.price) AS nb_cheaper,
       geomean(n.price / o.price) AS price_index
FROM o
JOIN n USING (brand, name)
WHERE isfinite(o.price) AND isfinite(n.price)
GROUP BY n.label
