WITH steps(step_no, step) AS (
    VALUES (0, 'raw'), (1, 'duplicate'), (2, 'missing_key'), (3, 'invalid_price'),
           (4, 'invalid_rank')
)
SELECT step_no::BIGINT AS step_no, step, count(reason) AS nb_removed,
       ((SELECT count(*) FROM raw_products) - sum(count(reason)) OVER (ORDER BY step_no))::BIGINT
           AS nb_left
FROM steps
LEFT JOIN {{plans/rejected_rows}} ON reason = step
GROUP BY steps.step_no, step
