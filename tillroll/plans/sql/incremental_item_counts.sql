-- Per-item totals over all loaded lines with a transaction id: distinct receipts,
-- copy-free lines and the latest load time.
WITH usable AS (SELECT DISTINCT * FROM trans WHERE trans_id IS NOT NULL AND item_id IS NOT NULL)
SELECT item_id, CAST(count(DISTINCT trans_id) AS BIGINT) AS support_count,
       CAST(count(*) AS BIGINT) AS n_lines, timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM usable GROUP BY item_id
