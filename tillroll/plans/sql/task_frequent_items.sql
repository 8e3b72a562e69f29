-- Task 1: catalogued items in at least 5 percent of transactions, with a report line.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL
           AND item_id IN (SELECT item_id FROM item_catalog)),
c1 AS (SELECT item_id, count(*) AS c FROM held GROUP BY item_id),
names AS (
  SELECT item_id, item_name FROM (
    SELECT item_id, item_name,
           row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rn
    FROM item_catalog WHERE item_id IS NOT NULL) WHERE rn = 1),
itemsets AS (SELECT item_id, [item_id] AS items, CAST(1 AS BIGINT) AS set_size,
                    CAST(c AS BIGINT) AS support_count,
                    ((2000 * c + n.n) // (2 * n.n)) / 10.0 AS support_pct
             FROM c1, n WHERE 100 * c >= 5 * n.n)
SELECT s.items, s.set_size, s.support_count, s.support_pct,
       '{ ' || coalesce(nm.item_name, CAST(s.item_id AS VARCHAR)) || ' } ... '
       || printf('%.1f', s.support_pct) || '%' AS line
FROM itemsets s LEFT JOIN names nm USING (item_id)
