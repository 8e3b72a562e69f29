-- Pairs held together by at least five transactions, with single counts.
WITH held AS (SELECT DISTINCT trans_id, item_id FROM trans
              WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
c1 AS (SELECT item_id, count(*) AS c FROM held GROUP BY item_id),
pairs AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS c
          FROM held a JOIN held b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
          GROUP BY ALL HAVING count(*) >= 5)
SELECT p.item_a, p.item_b, CAST(p.c AS BIGINT) AS n_both,
       CAST(ca.c AS BIGINT) AS n_a, CAST(cb.c AS BIGINT) AS n_b
FROM pairs p JOIN c1 ca ON ca.item_id = p.item_a JOIN c1 cb ON cb.item_id = p.item_b
