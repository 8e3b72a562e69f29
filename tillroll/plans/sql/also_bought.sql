-- For each item, the ten items bought with it that have the largest cosine.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL
           AND item_id IN (SELECT item_id FROM item_catalog)),
counts AS (SELECT item_id, count(*) AS c FROM held GROUP BY item_id),
pairs AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS c
          FROM held a JOIN held b ON a.trans_id = b.trans_id AND a.item_id <> b.item_id
          GROUP BY ALL HAVING count(*) >= 5),
near AS (SELECT a, b, pairs.c AS c, x.c AS ca, y.c AS cb
         FROM pairs JOIN counts x ON x.item_id = a JOIN counts y ON y.item_id = b, n
         WHERE 2 * pairs.c * n.n >= 3 * x.c * y.c),
ranked AS (SELECT *, row_number() OVER (
             PARTITION BY a ORDER BY (c::HUGEINT * c * 1000000000000000000) // cb DESC,
               ((c::HUGEINT * c * 1000000000000000000) % cb * 1000000000000000000) // cb DESC, b) AS rank
           FROM near)
SELECT a AS item_id, CAST(rank AS INTEGER) AS rank, b AS neighbour_id, CAST(c AS BIGINT) AS n_both,
       c / sqrt(ca * cb) AS similarity
FROM ranked WHERE rank <= 10
