-- Support of each distinct bundle set, zero included.
WITH n AS (SELECT count(DISTINCT trans_id) AS n FROM trans),
sets AS (SELECT DISTINCT list_sort(list_distinct(items)) AS items FROM bundles
         WHERE items IS NOT NULL AND len(list_distinct(items)) > 0),
held AS (SELECT DISTINCT trans_id, item_id FROM trans
         WHERE trans_id IS NOT NULL AND item_id IS NOT NULL),
members AS (SELECT items, unnest(items) AS item_id FROM sets),
hits AS (SELECT m.items, h.trans_id FROM members m JOIN held h USING (item_id)
         GROUP BY m.items, h.trans_id HAVING count(*) = len(m.items)),
counts AS (SELECT items, count(*) AS c FROM hits GROUP BY items)
SELECT s.items, CAST(len(s.items) AS BIGINT) AS set_size,
       CAST(coalesce(c.c, 0) AS BIGINT) AS support_count,
       ((2000 * coalesce(c.c, 0) + n.n) // (2 * n.n)) / 10.0 AS support_pct
FROM sets s LEFT JOIN counts c USING (items), n
