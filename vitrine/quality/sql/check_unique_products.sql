SELECT brand, name, count(*) AS nb_rows, min(row_id) AS first_row_id,
       count(DISTINCT price) AS nb_prices, min(price) AS prix_min, max(price) AS prix_max
FROM {{transform/clean_products}}
GROUP BY brand, name
HAVING nb_rows > 1
