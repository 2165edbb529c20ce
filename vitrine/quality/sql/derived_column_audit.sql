WITH priced_rows AS (
    SELECT fact_id, price, rank, segment_prix AS segment, est_premium AS premium,
           score_popularite AS popularity,
           '' AS ingredients, 0 AS combination, 0 AS dry, 0 AS normal, 0 AS oily, 0 AS sensitive
    FROM {{quality/facts_without_nan}}
)
SELECT fact_id, segment_prix AS expected_segment, est_premium AS expected_premium,
       score_popularite AS expected_popularity,
       segment IS DISTINCT FROM segment_prix AS segment_wrong,
       premium IS DISTINCT FROM est_premium AS premium_wrong,
       popularity IS DISTINCT FROM score_popularite
           AND coalesce(abs(popularity - score_popularite) > 1e-6, true) AS popularity_wrong
FROM {{transform/derived_columns}}
WHERE segment_wrong OR premium_wrong OR popularity_wrong
