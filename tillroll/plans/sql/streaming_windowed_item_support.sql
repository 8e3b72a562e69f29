-- Per UTC sale day and item, counting lines loaded at most 48 hours after the day ended.
WITH usable AS (
  SELECT CAST(timezone('UTC', sold_at) AS DATE) AS sale_date, item_id, trans_id, loaded_at
  FROM trans WHERE trans_id IS NOT NULL AND item_id IS NOT NULL)
SELECT sale_date, item_id, CAST(count(DISTINCT trans_id) AS BIGINT) AS support_count
FROM usable
WHERE timezone('UTC', loaded_at) <= CAST(sale_date AS TIMESTAMP) + INTERVAL 3 DAY
GROUP BY ALL
