-- Per `grp` of `grouped_rows`: the exact means under both rules for halves, in whole numbers,
-- and the unrounded means as doubles.
WITH totals AS (
    SELECT grp, measure, count(*) AS n, bool_or(isinf(value)) AS infinite,
           sum((try_cast(value::VARCHAR AS DECIMAL(26, 9)) * 1000000000)::HUGEINT) AS nanos
    FROM (SELECT grp, price, rank FROM grouped_rows) UNPIVOT (value FOR measure IN (price, rank))
    GROUP BY ALL
), cents AS (
    SELECT *, (nanos + n * 5000000) // (n * 10000000) AS up,
           nanos % (n * 20000000) = n * 5000000 AS tie_above_even
    FROM totals
), means AS (
    SELECT grp, measure, n,
           if(infinite, 'inf'::DOUBLE, (nanos || 'e-9')::DOUBLE / n) AS unrounded,
           if(infinite, 'inf'::DOUBLE, up / 100) AS away,
           if(infinite, 'inf'::DOUBLE, (up - tie_above_even::INT) / 100) AS even
    FROM cents
)
SELECT grp, max(n) AS nb_produits,
       max(unrounded) FILTER (measure = 'price') AS price_double,
       max(unrounded) FILTER (measure = 'rank') AS rank_double,
       max(away) FILTER (measure = 'price') AS price_away,
       max(even) FILTER (measure = 'price') AS price_even,
       max(away) FILTER (measure = 'rank') AS rank_away,
       max(even) FILTER (measure = 'rank') AS rank_even
FROM means
GROUP BY grp
