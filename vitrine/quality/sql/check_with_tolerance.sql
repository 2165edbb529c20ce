WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{quality/facts_without_nan}})
    UNPIVOT INCLUDE NULLS (cell FOR target_column IN (COLUMNS(*)))
), runnable AS (
    SELECT quality_rules.*
    FROM quality_rules
    JOIN (DESCRIBE stored_facts) ON column_name = target_column
    WHERE kind = 'not_null'
       OR kind = 'range' AND column_type IN ('BIGINT', 'DOUBLE')
       OR kind = 'accepted_values' AND column_type = 'VARCHAR'
), counts AS (
    SELECT rule_id, count(cells.target_column) FILTER (CASE kind
        WHEN 'not_null' THEN cell IS NULL
        WHEN 'range' THEN try_cast(cell AS DOUBLE) < min_value
                       OR try_cast(cell AS DOUBLE) > max_value
        ELSE cell IS NOT NULL AND NOT coalesce(list_contains(accepted, cell), false)
    END) AS n
    FROM runnable
    LEFT JOIN cells USING (target_column)
    GROUP BY rule_id
)
SELECT rule_id, test,
       CASE WHEN n IS NULL THEN 'ERROR' WHEN n > coalesce(max_errors, 0) THEN 'FAIL' ELSE 'PASS' END
           AS statut,
       coalesce(n, -1) AS nb_erreurs
FROM quality_rules
LEFT JOIN counts USING (rule_id)
