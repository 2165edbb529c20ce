WITH n AS (FROM {{changes/first_listings}}),
o AS (WITH raw_products AS (FROM prior_products) FROM {{changes/first_listings}})
SELECT coalesce(o.segment_prix, 'absent') AS old_segment,
       coalesce(n.segment_prix, 'absent') AS new_segment,
       count(*) AS nb_produits,
       count(*) FILTER (n.price > o.price) AS nb_dearer,
       count(*) FILTER (n.price < o.price) AS nb_cheaper
FROM o
FULL JOIN n USING (brand, name)
GROUP BY ALL
