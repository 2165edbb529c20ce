SELECT row_id, dense_rank() OVER (ORDER BY brand) AS marque_id, categorie_id, name, price, rank
FROM {{transform/clean_products}}
JOIN {{transform/category_dimension}} ON label = categorie
