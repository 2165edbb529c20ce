-- One row per cell of `raw_products`, nulls included.
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM raw_products)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
