-- Items in at least 10 percent of transactions, compared on counts.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL)
SELECT [item_id] AS items, CAST(1 AS BIGINT) AS set_size,
       CAST(count(*) AS BIGINT) AS support_count,
       ((2000 * count(*) + n.n) // (2 * n.n)) / 10.0 AS support_pct
FROM held, n GROUP BY item_id, n.n
HAVING 100 * count(*) >= 10 * n.n
