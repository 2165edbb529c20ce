WITH dated AS (
    SELECT file_id, DATE '1970-01-01' + floor(epoch(received_at) / 86400)::INT AS run_date
    FROM catalog_files
), records AS (
    FROM {{sources/csv_records}} JOIN dated USING (file_id)
    WHERE list_has_all(header, ['Name', 'Brand', 'Price', 'Rank'])
), raw_products AS (
    SELECT {run_date: run_date, file_id: file_id, record_no: record_no} AS row_id,
           cells[list_position(header, 'Label')] AS label,
           cells[list_position(header, 'Brand')] AS brand,
           cells[list_position(header, 'Name')] AS name,
           cells[list_position(header, 'Price')] AS price,
           cells[list_position(header, 'Rank')] AS rank,
           cells[list_position(header, 'Ingredients')] AS ingredients,
           cells[list_position(header, 'Combination')] AS combination,
           cells[list_position(header, 'Dry')] AS dry,
           cells[list_position(header, 'Normal')] AS normal,
           cells[list_position(header, 'Oily')] AS oily,
           cells[list_position(header, 'Sensitive')] AS sensitive
    FROM records
    WHERE record_no > 0 AND len(cells) <= len(header)
), facts AS (
    SELECT row_id.run_date AS run_date, brand FROM {{transform/clean_products}}
), days AS (
    SELECT run_date, count(*) AS nb_files,
           count(*) FILTER (file_id NOT IN (SELECT file_id FROM records)) AS nb_rejected
    FROM dated
    GROUP BY run_date
), debuts AS (
    SELECT min(run_date) AS run_date FROM facts GROUP BY brand
)
SELECT *,
       (SELECT count(*) FROM records WHERE run_date = days.run_date AND record_no > 0) AS nb_records,
       (SELECT count(*) FROM facts WHERE run_date = days.run_date) AS nb_loaded,
       (SELECT count(*) FROM debuts WHERE run_date = days.run_date) AS nb_new_brands,
       (SELECT count(*) FROM facts WHERE run_date <= days.run_date) AS nb_produits
FROM days
