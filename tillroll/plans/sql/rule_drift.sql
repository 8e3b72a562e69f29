-- Single-antecedent catalogued rules mined before 2026-04-01 UTC (s = 1, c = 30)
-- and rescored on the transactions from then on.
WITH first AS (SELECT trans_id, min(sold_at) AS first_sold FROM trans
               WHERE trans_id IS NOT NULL GROUP BY trans_id),
period AS (SELECT trans_id, CASE WHEN first_sold < TIMESTAMPTZ '2026-04-01 00:00:00+00'
                                 THEN 1 ELSE 2 END AS p FROM first),
sizes AS (SELECT p, count(*) AS n FROM period GROUP BY p),
held AS (SELECT DISTINCT t.trans_id, t.item_id, pr.p FROM trans t JOIN period pr USING (trans_id)
         WHERE t.item_id IS NOT NULL AND t.item_id IN (SELECT item_id FROM item_catalog)),
c1 AS (SELECT p, item_id, count(*) AS c FROM held GROUP BY ALL),
c2 AS (SELECT a.p, a.item_id AS x, b.item_id AS y, count(*) AS c
       FROM held a JOIN held b ON a.trans_id = b.trans_id AND a.item_id <> b.item_id
       GROUP BY ALL),
n1 AS (SELECT n FROM sizes WHERE p = 1),
n2 AS (SELECT coalesce(max(n), 0) AS n FROM sizes WHERE p = 2),
mined AS (SELECT r.x, r.y, r.c, a.c AS ac FROM c2 r JOIN c1 a ON a.p = 1 AND a.item_id = r.x
          WHERE r.p = 1 AND 100 * r.c >= (SELECT n FROM n1) AND 100 * r.c >= 30 * a.c)
SELECT m.x AS antecedent, m.y AS consequent,
       CAST(m.c AS BIGINT) AS p1_support_count, CAST(m.ac AS BIGINT) AS p1_antecedent_count,
       ((2000 * m.c + (SELECT n FROM n1)) // (2 * (SELECT n FROM n1))) / 10.0 AS p1_support_pct,
       ((2000 * m.c + m.ac) // (2 * m.ac)) / 10.0 AS p1_confidence_pct,
       CAST(coalesce(r2.c, 0) AS BIGINT) AS p2_support_count,
       CAST(coalesce(a2.c, 0) AS BIGINT) AS p2_antecedent_count,
       CASE WHEN (SELECT n FROM n2) > 0 THEN
         ((2000 * coalesce(r2.c, 0) + (SELECT n FROM n2)) // (2 * (SELECT n FROM n2))) / 10.0 END
         AS p2_support_pct,
       CASE WHEN coalesce(a2.c, 0) > 0 THEN
         ((2000 * coalesce(r2.c, 0) + a2.c) // (2 * a2.c)) / 10.0 END AS p2_confidence_pct
FROM mined m
LEFT JOIN c2 r2 ON r2.p = 2 AND r2.x = m.x AND r2.y = m.y
LEFT JOIN c1 a2 ON a2.p = 2 AND a2.item_id = m.x
