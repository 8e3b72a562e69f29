-- Numbers of sets and rules at each pair of thresholds.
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
sets AS (SELECT [item_id] AS items, c FROM c1, n WHERE 100 * c >= n.n
         UNION ALL SELECT [a, b], c FROM c2
         UNION ALL SELECT [a, b, c], n3 FROM c3),
split AS (SELECT list_filter(s.items, lambda x: x <> u.y) AS x, u.y, s.c
          FROM sets s, LATERAL (SELECT unnest(s.items) AS y) u WHERE len(s.items) > 1),
rules AS (SELECT split.x, split.y, split.c, sets.c AS cx FROM split JOIN sets ON sets.items = split.x),
choices AS (SELECT s, c FROM (VALUES (1), (2), (5), (10), (50), (101)) a(s), (VALUES (10), (30), (50), (70), (90)) b(c))
SELECT choices.s AS min_support, choices.c AS min_confidence,
       (SELECT count(*) FROM sets, n WHERE len(items) = 1 AND 100 * sets.c >= choices.s * n.n) AS n_items,
       (SELECT count(*) FROM sets, n WHERE len(items) = 2 AND 100 * sets.c >= choices.s * n.n) AS n_pairs,
       (SELECT count(*) FROM sets, n WHERE len(items) = 3 AND 100 * sets.c >= choices.s * n.n) AS n_triples,
       (SELECT count(*) FROM rules, n
        WHERE 100 * rules.c >= choices.s * n.n AND 100 * rules.c >= choices.c * rules.cx) AS n_rules
FROM choices
