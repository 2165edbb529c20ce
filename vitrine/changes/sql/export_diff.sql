WITH n AS (FROM {{changes/first_listings}}),
o AS (WITH raw_products AS (FROM prior_products) FROM {{changes/first_listings}})
SELECT brand, name,
       CASE WHEN o.row_id IS NULL THEN 'added'
            WHEN n.row_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.price AS old_price, n.price AS new_price, o.rank AS old_rank, n.rank AS new_rank
FROM o
FULL JOIN n USING (brand, name)
WHERE (o.label, o.price, o.rank, o.ingredients, o.combination, o.dry, o.normal, o.oily, o.sensitive)
      IS DISTINCT FROM
      (n.label, n.price, n.rank, n.ingredients, n.combination, n.dry, n.normal, n.oily, n.sensitive)
