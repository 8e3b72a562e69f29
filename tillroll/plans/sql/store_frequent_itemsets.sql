-- Frequent single items and pairs within each store (s = 2 of that store's transactions).
WITH member AS (SELECT DISTINCT trans_id, store_id FROM trans
                WHERE trans_id IS NOT NULL AND store_id IS NOT NULL),
sizes AS (SELECT store_id, count(*) AS n FROM member GROUP BY store_id),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
sh AS (SELECT m.store_id, h.trans_id, h.item_id FROM held h JOIN member m USING (trans_id)),
c1 AS (SELECT store_id, item_id, count(*) AS c FROM sh GROUP BY ALL),
f1 AS (SELECT c1.* FROM c1 JOIN sizes USING (store_id) WHERE 100 * c >= 2 * n),
h1 AS (SELECT sh.* FROM sh JOIN f1 USING (store_id, item_id)),
c2 AS (SELECT a.store_id, a.item_id AS a, b.item_id AS b, count(*) AS c
       FROM h1 a JOIN h1 b ON a.store_id = b.store_id AND a.trans_id = b.trans_id
                           AND a.item_id < b.item_id
       GROUP BY ALL),
sets AS (SELECT store_id, [item_id] AS items, c FROM f1
         UNION ALL SELECT store_id, [a, b], c FROM c2)
SELECT s.store_id, s.items, CAST(len(s.items) AS BIGINT) AS set_size,
       CAST(s.c AS BIGINT) AS support_count, CAST(z.n AS BIGINT) AS n_store_transactions,
       ((2000 * s.c + z.n) // (2 * z.n)) / 10.0 AS support_pct
FROM sets s JOIN sizes z USING (store_id) WHERE 100 * s.c >= 2 * z.n
