-- Frequent sets of 1-2 items (s = 1) numbered by size, then members; one row per member.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
c1 AS (SELECT item_id, count(*) AS c FROM held GROUP BY item_id),
f1 AS (SELECT c1.* FROM c1, n WHERE 100 * c >= n.n),
h1 AS (SELECT held.* FROM held JOIN f1 USING (item_id)),
c2 AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS c
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       GROUP BY ALL HAVING 100 * count(*) >= (SELECT n FROM n)),
sets AS (SELECT [item_id] AS items, c FROM f1 UNION ALL SELECT [a, b], c FROM c2),
itemsets AS (SELECT items, CAST(len(items) AS BIGINT) AS set_size, CAST(c AS BIGINT) AS support_count,
                    ((2000 * c + n.n) // (2 * n.n)) / 10.0 AS support_pct FROM sets, n),
numbered AS (SELECT items, support_pct, row_number() OVER (ORDER BY len(items), items) AS set_id
             FROM itemsets)
SELECT CAST(set_id AS BIGINT) AS set_id, unnest(items) AS item_id, support_pct FROM numbered
