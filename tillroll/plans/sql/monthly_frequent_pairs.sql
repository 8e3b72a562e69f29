-- Frequent single items and pairs per UTC month of each receipt's first sale (s = 1).
WITH member AS (SELECT trans_id, date_trunc('month', CAST(timezone('UTC', min(sold_at)) AS DATE)) AS month
                FROM trans WHERE trans_id IS NOT NULL GROUP BY trans_id),
sizes AS (SELECT month, count(*) AS n FROM member GROUP BY month),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
sh AS (SELECT m.month, h.trans_id, h.item_id FROM held h JOIN member m USING (trans_id)),
c1 AS (SELECT month, item_id, count(*) AS c FROM sh GROUP BY ALL),
f1 AS (SELECT c1.* FROM c1 JOIN sizes USING (month) WHERE 100 * c >= n),
h1 AS (SELECT sh.* FROM sh JOIN f1 USING (month, item_id)),
c2 AS (SELECT a.month, a.item_id AS a, b.item_id AS b, count(*) AS c
       FROM h1 a JOIN h1 b ON a.month = b.month AND a.trans_id = b.trans_id
                           AND a.item_id < b.item_id
       GROUP BY ALL),
sets AS (SELECT month, [item_id] AS items, c FROM f1
         UNION ALL SELECT month, [a, b], c FROM c2)
SELECT CAST(s.month AS DATE) AS month, s.items, CAST(len(s.items) AS BIGINT) AS set_size,
       CAST(s.c AS BIGINT) AS support_count, CAST(z.n AS BIGINT) AS n_month_transactions,
       ((2000 * s.c + z.n) // (2 * z.n)) / 10.0 AS support_pct
FROM sets s JOIN sizes z USING (month) WHERE 100 * s.c >= z.n
