-- Items linked by being bought together at least twice as often as chance gives
-- and in at least 0.1% of transactions; groups are the ends of all chains of links.
WITH RECURSIVE n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL
           AND item_id IN (SELECT item_id FROM item_catalog)),
c1 AS (SELECT item_id, count(*) AS c FROM held GROUP BY item_id),
c2 AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS c
       FROM held a JOIN held b ON a.trans_id = b.trans_id AND a.item_id <> b.item_id
       GROUP BY ALL),
links AS (SELECT c2.a, c2.b FROM c2 JOIN c1 x ON x.item_id = c2.a JOIN c1 y ON y.item_id = c2.b, n
          WHERE 1000 * c2.c >= n.n AND CAST(c2.c AS HUGEINT) * n.n >= CAST(2 AS HUGEINT) * x.c * y.c),
reached AS (SELECT a, b FROM links
            UNION
            SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT a AS item_id, min(b) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.a = reached.a) AS n_links
FROM reached GROUP BY a
