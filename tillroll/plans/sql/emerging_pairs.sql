-- Pairs frequent (s = 1) in exactly one of: receipts first sold before 2026-06-01 UTC, or after.
WITH first AS (SELECT trans_id, min(sold_at) AS first_sold FROM trans
               WHERE trans_id IS NOT NULL GROUP BY trans_id),
period AS (SELECT trans_id, CASE WHEN first_sold >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
                                 THEN 2 ELSE 1 END AS p FROM first),
sizes AS (SELECT p, count(*) AS n FROM period GROUP BY p),
held AS (SELECT DISTINCT t.trans_id, t.item_id, pr.p FROM trans t JOIN period pr USING (trans_id)
         WHERE t.item_id IS NOT NULL),
c2 AS (SELECT a.p, a.item_id AS item_a, b.item_id AS item_b, count(*) AS c
       FROM held a JOIN held b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       GROUP BY ALL),
freq AS (SELECT c2.* FROM c2 JOIN sizes USING (p) WHERE 100 * c >= n),
once AS (SELECT item_a, item_b, max(p) AS p FROM freq GROUP BY ALL HAVING count(*) = 1),
pct AS (SELECT c2.p, item_a, item_b, ((2000 * c + n) // (2 * n)) / 10.0 AS pct
        FROM c2 JOIN sizes USING (p))
SELECT o.item_a, o.item_b, CASE WHEN o.p = 2 THEN 'new' ELSE 'gone' END AS status,
       coalesce(p1.pct, 0.0) AS p1_support_pct, coalesce(p2.pct, 0.0) AS p2_support_pct
FROM once o
LEFT JOIN pct p1 ON p1.p = 1 AND p1.item_a = o.item_a AND p1.item_b = o.item_b
LEFT JOIN pct p2 ON p2.p = 2 AND p2.item_a = o.item_a AND p2.item_b = o.item_b
