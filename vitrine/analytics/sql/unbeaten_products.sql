WITH products AS (
    SELECT row_id, label, brand, name, price, rank FROM {{transform/clean_products}}
)
FROM products p
WHERE NOT EXISTS (
    FROM products rival
    WHERE rival.label = p.label AND rival.price <= p.price AND rival.rank >= p.rank
      AND (rival.price < p.price OR rival.rank > p.rank)
)
