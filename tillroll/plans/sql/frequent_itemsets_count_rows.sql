-- Frequent catalogued sets of 1 to 3 items at s = 1; single items are counted by lines.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL
           AND item_id IN (SELECT item_id FROM item_catalog)),
c1 AS (SELECT item_id, count(*) AS c FROM held GROUP BY item_id),
h1 AS (SELECT held.* FROM held JOIN c1 USING (item_id), n WHERE 100 * c >= n.n),
c2 AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS c
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       GROUP BY ALL HAVING 100 * count(*) >= (SELECT n FROM n)),
t2 AS (SELECT a.trans_id, a.item_id AS a, b.item_id AS b
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       WHERE (a.item_id, b.item_id) IN (SELECT (a, b) FROM c2)),
c3 AS (SELECT t2.a, t2.b, h.item_id AS c, count(*) AS n3
       FROM t2 JOIN h1 h ON h.trans_id = t2.trans_id AND h.item_id > t2.b
       GROUP BY ALL HAVING 100 * count(*) >= (SELECT n FROM n)),
lines AS (SELECT item_id, count(*) AS c FROM trans
          WHERE item_id IN (SELECT item_id FROM item_catalog) GROUP BY item_id),
sets AS (SELECT [item_id] AS items, c FROM lines, n WHERE 100 * c >= n.n
         UNION ALL SELECT [a, b], c FROM c2
         UNION ALL SELECT [a, b, c], n3 FROM c3)
SELECT items, CAST(len(items) AS BIGINT) AS set_size, CAST(c AS BIGINT) AS support_count,
       ((2000 * c + n.n) // (2 * n.n)) / 10.0 AS support_pct
FROM sets, n
