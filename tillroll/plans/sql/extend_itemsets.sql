-- Frequent catalogued sets of 1-2 items plus the bundle sets reaching 1 percent.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL
           AND item_id IN (SELECT item_id FROM item_catalog)),
c1 AS (SELECT item_id, count(*) AS c FROM held GROUP BY item_id),
f1 AS (SELECT c1.* FROM c1, n WHERE 100 * c >= n.n),
h1 AS (SELECT held.* FROM held JOIN f1 USING (item_id)),
c2 AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS c
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       GROUP BY ALL HAVING 100 * count(*) >= (SELECT n FROM n)),
known AS (SELECT [item_id] AS items, c FROM f1 UNION ALL SELECT [a, b], c FROM c2),
candidates AS (
  SELECT DISTINCT list_sort([f1.item_id, c2.a, c2.b]) AS items
  FROM f1, c2 WHERE f1.item_id <> c2.a AND f1.item_id <> c2.b
  UNION
  SELECT DISTINCT list_sort(list_distinct([p.a, p.b, q.a, q.b])) AS items
  FROM c2 p JOIN c2 q ON (p.a, p.b) < (q.a, q.b)
  WHERE len(list_distinct([p.a, p.b, q.a, q.b])) = 3),
all_held AS (SELECT DISTINCT trans_id, item_id FROM trans
             WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
bsets AS (SELECT DISTINCT list_sort(list_distinct(items)) AS items FROM bundles
          WHERE items IS NOT NULL AND len(list_distinct(items)) > 0),
new_sets AS (SELECT items FROM bsets WHERE items NOT IN (SELECT items FROM known)),
members AS (SELECT items, unnest(items) AS item_id FROM new_sets),
hits AS (SELECT m.items, h.trans_id FROM members m JOIN all_held h USING (item_id)
         GROUP BY m.items, h.trans_id HAVING count(*) = len(m.items)),
counts AS (SELECT items, count(*) AS c FROM hits GROUP BY items),
everything AS (SELECT items, c FROM known
               UNION ALL SELECT items, c FROM counts WHERE 100 * c >= (SELECT n FROM n))
SELECT items, CAST(len(items) AS BIGINT) AS set_size, CAST(c AS BIGINT) AS support_count,
       ((2000 * c + n.n) // (2 * n.n)) / 10.0 AS support_pct
FROM everything, n
