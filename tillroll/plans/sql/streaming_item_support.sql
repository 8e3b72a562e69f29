-- Per UTC sale date and item: distinct receipts and copy-free lines.
WITH usable AS (SELECT DISTINCT * FROM trans WHERE trans_id IS NOT NULL AND item_id IS NOT NULL)
SELECT CAST(timezone('UTC', sold_at) AS DATE) AS sale_date, item_id,
       CAST(count(DISTINCT trans_id) AS BIGINT) AS support_count, CAST(count(*) AS BIGINT) AS n_lines
FROM usable GROUP BY ALL
