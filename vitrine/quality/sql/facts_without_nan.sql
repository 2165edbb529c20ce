SELECT * REPLACE (
    if(isnan(price), NULL, price) AS price,
    if(isnan(rank), NULL, rank) AS rank,
    if(isnan(score_popularite), NULL, score_popularite) AS score_popularite
)
FROM stored_facts
