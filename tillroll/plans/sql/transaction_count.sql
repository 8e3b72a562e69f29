-- N: distinct non-null transaction ids.
SELECT CAST(count(DISTINCT trans_id) AS BIGINT) AS n_transactions FROM trans
