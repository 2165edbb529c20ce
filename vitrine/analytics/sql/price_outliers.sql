WITH placed AS (
    SELECT *, row_number() OVER (category ORDER BY price) AS place, count(*) OVER category AS n
    FROM {{transform/clean_products}}
    WINDOW category AS (PARTITION BY label)
), medians AS (
    SELECT label, avg(price) AS median_price
    FROM placed
    WHERE 2 * place BETWEEN n AND n + 2
    GROUP BY label
)
SELECT row_id, label AS categorie, price, median_price,
       if(price > median_price, 'high', 'low') AS direction
FROM placed
JOIN medians USING (label)
WHERE price > round(10 * median_price, 9) OR round(10 * price, 9) < round(median_price, 9)
