SELECT column_name, count(*) - count(cell) AS nb_manquants, count(*) AS nb_lignes,
       count(*) OVER () AS nb_colonnes,
       count(*) - (SELECT count(*) FROM {{transform/dedup_rows}}) AS doublons,
       (sum(count(*) - count(cell)) OVER ())::BIGINT AS total_manquants
FROM {{quality/raw_cells}}
GROUP BY column_name
