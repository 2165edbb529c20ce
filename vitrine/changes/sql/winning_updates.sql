-- The accepted update that decides each product's state, with its derived columns.
WITH priced_rows AS (FROM {{changes/judged_updates}} WHERE status = 'accepted')
FROM {{transform/derived_columns}}
QUALIFY row_number() OVER (PARTITION BY brand, name ORDER BY changed_at DESC, update_id DESC) = 1
