-- Rules at s = 0.5, K = 3, c = 30 with a lift of 1.2 that no simpler rule matches.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL
           AND item_id IN (SELECT item_id FROM item_catalog)),
c1 AS (SELECT item_id, count(*) AS c FROM held GROUP BY item_id),
h1 AS (SELECT held.* FROM held JOIN c1 USING (item_id), n WHERE 200 * c >= n.n),
c2 AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS c
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       GROUP BY ALL HAVING 200 * count(*) >= (SELECT n FROM n)),
t2 AS (SELECT a.trans_id, a.item_id AS a, b.item_id AS b
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       WHERE (a.item_id, b.item_id) IN (SELECT (a, b) FROM c2)),
c3 AS (SELECT t2.a, t2.b, h.item_id AS c, count(*) AS n3
       FROM t2 JOIN h1 h ON h.trans_id = t2.trans_id AND h.item_id > t2.b
       GROUP BY ALL HAVING 200 * count(*) >= (SELECT n FROM n)),
t3 AS (SELECT t2.trans_id, t2.a, t2.b, h.item_id AS c
       FROM t2 JOIN h1 h ON h.trans_id = t2.trans_id AND h.item_id > t2.b
       WHERE (t2.a, t2.b, h.item_id) IN (SELECT (a, b, c) FROM c3)),
c4 AS (SELECT t3.a, t3.b, t3.c, h.item_id AS d, count(*) AS n4
       FROM t3 JOIN h1 h ON h.trans_id = t3.trans_id AND h.item_id > t3.c
       GROUP BY ALL HAVING 200 * count(*) >= (SELECT n FROM n)),
sets AS (SELECT [item_id] AS items, c FROM c1, n WHERE 200 * c >= n.n
         UNION ALL SELECT [a, b], c FROM c2
         UNION ALL SELECT [a, b, c], n3 FROM c3
         UNION ALL SELECT [a, b, c, d], n4 FROM c4),
split AS (SELECT list_filter(s.items, lambda x: x <> u.y) AS x, u.y, s.c
          FROM sets s, LATERAL (SELECT unnest(s.items) AS y) u WHERE len(s.items) > 1),
rules AS (SELECT split.x, split.y, split.c, sets.c AS cx FROM split JOIN sets ON sets.items = split.x),
good AS (SELECT r.*, y1.c AS cy FROM rules r JOIN c1 y1 ON y1.item_id = r.y, n
         WHERE 100 * r.c >= 30 * r.cx AND 10 * r.c * n.n >= 12 * r.cx * y1.c)
SELECT x AS antecedent, y AS consequent, CAST(c AS BIGINT) AS support_count,
       ((2000 * c + n.n) // (2 * n.n)) / 10.0 AS support_pct,
       ((2000 * c + cx) // (2 * cx)) / 10.0 AS confidence_pct,
       c * n.n / (cx::DOUBLE * cy) AS lift
FROM good g, n
WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE r.y = g.y AND len(r.x) < len(g.x) AND list_has_all(g.x, r.x) AND r.c * g.cx >= g.c * r.cx)
