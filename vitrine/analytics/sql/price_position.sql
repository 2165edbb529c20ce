SELECT row_id, label AS categorie, price, rank,
       percent_rank() OVER (PARTITION BY label ORDER BY price) AS price_percentile,
       percent_rank() OVER (PARTITION BY label ORDER BY rank) AS rank_percentile
FROM {{transform/clean_products}}
