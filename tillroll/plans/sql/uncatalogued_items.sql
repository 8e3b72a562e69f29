-- Items sold but not in the catalog.
SELECT item_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT trans_id) AS BIGINT) AS n_transactions,
       timezone('UTC', min(sold_at)) AS first_sold_at, timezone('UTC', max(sold_at)) AS last_sold_at
FROM trans
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item_catalog WHERE item_id IS NOT NULL)
GROUP BY item_id
