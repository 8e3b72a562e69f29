-- Items on lines numbering at least 10 percent of N, counting every line.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans)
SELECT [item_id] AS items, CAST(1 AS BIGINT) AS set_size,
       CAST(count(*) AS BIGINT) AS support_count,
       ((2000 * count(*) + n.n) // (2 * n.n)) / 10.0 AS support_pct
FROM trans, n WHERE item_id IS NOT NULL GROUP BY item_id, n.n
HAVING 100 * count(*) >= 10 * n.n
