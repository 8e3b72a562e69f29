-- Pairs held together by at least 1 percent of all transactions.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
pairs AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS c
          FROM held a JOIN held b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
          GROUP BY ALL)
SELECT item_a, item_b, CAST(c AS BIGINT) AS support_count,
       ((2000 * c + n.n) // (2 * n.n)) / 10.0 AS support_pct
FROM pairs, n WHERE 100 * c >= n.n
