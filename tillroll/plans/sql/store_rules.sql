-- Single-antecedent rules within each store (s = 2, c = 40 of that store's counts).
WITH member AS (SELECT DISTINCT trans_id, store_id FROM trans
                WHERE trans_id IS NOT NULL AND store_id IS NOT NULL),
sizes AS (SELECT store_id, count(*) AS n FROM member GROUP BY store_id),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
sh AS (SELECT m.store_id, h.trans_id, h.item_id FROM held h JOIN member m USING (trans_id)),
c1 AS (SELECT store_id, item_id, count(*) AS c FROM sh GROUP BY ALL),
f1 AS (SELECT c1.* FROM c1 JOIN sizes USING (store_id) WHERE 100 * c >= 2 * n),
h1 AS (SELECT sh.* FROM sh JOIN f1 USING (store_id, item_id)),
c2 AS (SELECT a.store_id, a.item_id AS x, b.item_id AS y, count(*) AS c
       FROM h1 a JOIN h1 b ON a.store_id = b.store_id AND a.trans_id = b.trans_id
                           AND a.item_id <> b.item_id
       GROUP BY ALL)
SELECT p.store_id, [p.x] AS antecedent, p.y AS consequent, CAST(p.c AS BIGINT) AS support_count,
       CAST(f.c AS BIGINT) AS antecedent_count,
       ((2000 * p.c + z.n) // (2 * z.n)) / 10.0 AS support_pct,
       ((2000 * p.c + f.c) // (2 * f.c)) / 10.0 AS confidence_pct
FROM c2 p JOIN f1 f ON f.store_id = p.store_id AND f.item_id = p.x
JOIN sizes z ON z.store_id = p.store_id
WHERE 100 * p.c >= 2 * z.n AND 100 * p.c >= 40 * f.c
