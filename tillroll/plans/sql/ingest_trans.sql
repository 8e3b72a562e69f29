-- One clean row per (transaction, item) of lines with a transaction id.
WITH receipts AS (SELECT trans_id, min(store_id) AS store_id, min(sold_at) AS sold_at
                  FROM trans WHERE trans_id IS NOT NULL GROUP BY trans_id)
SELECT t.trans_id, t.item_id, r.store_id, timezone('UTC', r.sold_at) AS sold_at,
       timezone('UTC', min(t.loaded_at)) AS first_loaded_at,
       CAST(count(*) AS BIGINT) AS n_lines
FROM trans t JOIN receipts r USING (trans_id)
GROUP BY t.trans_id, t.item_id, r.store_id, r.sold_at
