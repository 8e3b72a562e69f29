-- Frequent sets of 1-2 items (s = 1) with names and a report line.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
c1 AS (SELECT item_id, count(*) AS c FROM held GROUP BY item_id),
f1 AS (SELECT c1.* FROM c1, n WHERE 100 * c >= n.n),
h1 AS (SELECT held.* FROM held JOIN f1 USING (item_id)),
c2 AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS c
       FROM h1 a JOIN h1 b ON a.trans_id = b.trans_id AND a.item_id < b.item_id
       GROUP BY ALL HAVING 100 * count(*) >= (SELECT n FROM n)),
sets AS (SELECT [item_id] AS items, c FROM f1 UNION ALL SELECT [a, b], c FROM c2),
itemsets AS (SELECT items, CAST(len(items) AS BIGINT) AS set_size, CAST(c AS BIGINT) AS support_count,
                    ((2000 * c + n.n) // (2 * n.n)) / 10.0 AS support_pct FROM sets, n),
names AS (
  SELECT item_id, item_name FROM (
    SELECT item_id, item_name,
           row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rn
    FROM item_catalog WHERE item_id IS NOT NULL) WHERE rn = 1),
named AS (
  SELECT s.items,
         list(coalesce(nm.item_name, CAST(x.item_id AS VARCHAR)) ORDER BY x.pos) AS item_names
  FROM itemsets s, LATERAL (SELECT unnest(s.items) AS item_id, generate_subscripts(s.items, 1) AS pos) x
  LEFT JOIN names nm ON nm.item_id = x.item_id
  GROUP BY s.items)
SELECT s.*, nd.item_names,
       '{ ' || array_to_string(nd.item_names, ', ') || ' } ... ' || printf('%.1f', s.support_pct) || '%' AS line
FROM itemsets s JOIN named nd USING (items)
