WITH periods AS (
    SELECT (valid_from AT TIME ZONE 'UTC')::DATE AS first_day,
           coalesce((valid_to AT TIME ZONE 'UTC')::DATE, 'infinity') AS last_day,
           CASE WHEN price >= 80 THEN 'luxe'
                WHEN price >= 40 THEN 'premium'
                WHEN price >= 15 THEN 'milieu_de_gamme'
                ELSE 'budget' END AS segment_prix
    FROM {{plans/price_history}}
), days AS (
    SELECT DISTINCT (changed_at AT TIME ZONE 'UTC')::DATE AS day FROM product_updates
)
SELECT day, segment_prix,
       count(*) FILTER (day < last_day) - count(*) FILTER (day > first_day) AS net_change,
       count(*) FILTER (day < last_day) AS nb_produits
FROM days
JOIN periods ON day BETWEEN first_day AND last_day
GROUP BY day, segment_prix
HAVING net_change != 0
