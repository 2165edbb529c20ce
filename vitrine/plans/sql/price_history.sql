WITH states AS (
    SELECT brand, name, changed_at, if(op = 'upsert', price, NULL) AS price
    FROM {{changes/judged_updates}}
    WHERE status = 'accepted'
    QUALIFY update_id = max(update_id) OVER (PARTITION BY brand, name, changed_at)
), changes AS (
    FROM states
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY brand, name ORDER BY changed_at)
)
SELECT brand, name, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY brand, name ORDER BY changed_at) AS valid_to, price
FROM changes
QUALIFY price IS NOT NULL
