SELECT variant, count(*) AS nb_produits, geomean(price / base_price) AS price_ratio
FROM {{analytics/product_variants}}
GROUP BY variant
