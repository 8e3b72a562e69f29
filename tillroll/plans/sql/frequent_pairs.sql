-- Single items and pairs held by at least 1 percent of transactions.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
c1 AS (SELECT item_id, count(*) AS c FROM held GROUP BY item_id),
f1 AS (SELECT c1.* FROM c1, n WHERE 100 * c >= 1 * n.n),
h1 AS (SELECT held.* FROM held JOIN f1 USING (item_id)),
c2 AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS c
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       GROUP BY a.item_id, b.item_id),
sets AS (SELECT [item_id] AS items, 1 AS k, c FROM f1
         UNION ALL SELECT [a, b], 2, c FROM c2)
SELECT items, CAST(k AS BIGINT) AS set_size, CAST(c AS BIGINT) AS support_count,
       ((2000 * c + n.n) // (2 * n.n)) / 10.0 AS support_pct
FROM sets, n WHERE 100 * c >= 1 * n.n
