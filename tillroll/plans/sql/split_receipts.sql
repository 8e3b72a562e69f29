-- Receipts whose lines were loaded on two or more UTC dates.
SELECT trans_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT CAST(timezone('UTC', loaded_at) AS DATE)) AS BIGINT) AS n_load_dates,
       timezone('UTC', min(loaded_at)) AS first_loaded_at,
       timezone('UTC', max(loaded_at)) AS last_loaded_at,
       timezone('UTC', min(sold_at)) AS sold_at
FROM trans WHERE trans_id IS NOT NULL GROUP BY trans_id
HAVING count(DISTINCT CAST(timezone('UTC', loaded_at) AS DATE)) >= 2
