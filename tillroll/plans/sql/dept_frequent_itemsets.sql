-- Frequent sets of 1 to 3 departments (s = 5), departments from the latest catalog rows.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
dept AS (SELECT item_id, dept FROM (
           SELECT item_id, dept,
                  row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rn
           FROM item_catalog WHERE item_id IS NOT NULL) WHERE rn = 1 AND dept IS NOT NULL),
held AS (SELECT DISTINCT t.trans_id, d.dept AS item FROM trans t JOIN dept d USING (item_id)
         WHERE t.trans_id IS NOT NULL),
c1 AS (SELECT item, count(*) AS c FROM held GROUP BY item),
f1 AS (SELECT c1.* FROM c1, n WHERE 100 * c >= 5 * n.n),
h1 AS (SELECT held.* FROM held JOIN f1 USING (item)),
c2 AS (SELECT a.item AS a, b.item AS b, count(*) AS c
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item < b.item
       GROUP BY ALL HAVING 100 * count(*) >= 5 * (SELECT n FROM n)),
t2 AS (SELECT a.trans_id, a.item AS a, b.item AS b
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item < b.item
       WHERE (a.item, b.item) IN (SELECT (a, b) FROM c2)),
c3 AS (SELECT t2.a, t2.b, h.item AS c, count(*) AS n3
       FROM t2 JOIN h1 h ON h.trans_id = t2.trans_id AND h.item > t2.b
       GROUP BY ALL HAVING 100 * count(*) >= 5 * (SELECT n FROM n)),
sets AS (SELECT [item] AS items, c FROM f1
         UNION ALL SELECT [a, b], c FROM c2
         UNION ALL SELECT [a, b, c], n3 FROM c3)
SELECT items AS depts, CAST(len(items) AS BIGINT) AS set_size, CAST(c AS BIGINT) AS support_count,
       ((2000 * c + n.n) // (2 * n.n)) / 10.0 AS support_pct
FROM sets, n
