-- Groups of lines equal in every column (nulls equal) holding two or more lines.
SELECT trans_id, item_id, store_id, timezone('UTC', sold_at) AS sold_at,
       timezone('UTC', loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS n_copies
FROM trans GROUP BY trans_id, item_id, store_id, sold_at, loaded_at HAVING count(*) >= 2
