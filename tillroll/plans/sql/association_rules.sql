-- Rules X -> y with 1 to 3 antecedent items at support 0.5 and confidence 50:
-- frequent sets of up to 4 items, each split into (set minus y) -> y.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
c1 AS (SELECT item_id, count(*) AS c FROM held GROUP BY item_id),
f1 AS (SELECT c1.* FROM c1, n WHERE 200 * c >= n.n),
h1 AS (SELECT held.* FROM held JOIN f1 USING (item_id)),
c2 AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS c
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       GROUP BY ALL HAVING 200 * count(*) >= (SELECT n FROM n)),
t2 AS (SELECT a.trans_id, a.item_id AS a, b.item_id AS b
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       WHERE (a.item_id, b.item_id) IN (SELECT (a, b) FROM c2)),
t3 AS (SELECT t2.trans_id, t2.a, t2.b, h.item_id AS c
       FROM t2 JOIN h1 h ON h.trans_id = t2.trans_id AND h.item_id > t2.b),
c3 AS (SELECT a, b, c, count(*) AS n3 FROM t3 GROUP BY ALL
       HAVING 200 * count(*) >= (SELECT n FROM n)),
t3f AS (SELECT t3.* FROM t3 JOIN c3 USING (a, b, c)),
c4 AS (SELECT t3f.a, t3f.b, t3f.c, h.item_id AS d, count(*) AS n4
       FROM t3f JOIN h1 h ON h.trans_id = t3f.trans_id AND h.item_id > t3f.c
       GROUP BY ALL HAVING 200 * count(*) >= (SELECT n FROM n)),
sets AS (SELECT [item_id] AS items, c FROM f1
         UNION ALL SELECT [a, b], c FROM c2
         UNION ALL SELECT [a, b, c], n3 FROM c3
         UNION ALL SELECT [a, b, c, d], n4 FROM c4),
split AS (SELECT list_filter(s.items, lambda x: x <> y.y) AS antecedent, y.y AS consequent,
                 s.c AS support_count
          FROM sets s, LATERAL (SELECT unnest(s.items) AS y) y
          WHERE len(s.items) >= 2)
SELECT sp.antecedent, sp.consequent, CAST(sp.support_count AS BIGINT) AS support_count,
       CAST(a.c AS BIGINT) AS antecedent_count,
       ((2000 * sp.support_count + n.n) // (2 * n.n)) / 10.0 AS support_pct,
       ((2000 * sp.support_count + a.c) // (2 * a.c)) / 10.0 AS confidence_pct
FROM split sp JOIN sets a ON a.items = sp.antecedent, n
WHERE 100 * sp.support_count >= 50 * a.c
